"""Stretches of text that repeat a few words over and over.

A run is a stretch of words with a period: words that far apart are equal, and no
neighbouring word continues it.  Every run holds copies of a Lyndon word, one
that is smaller than all its endings, and in one of two opposite orders of the
vocabulary that word is the longest such word at its place.  The first phase
of a grouping suffix sorter finds these words directly: it treats groups of
places from the greatest to the smallest and hands each place's word on to the nearest
smaller place before it.  Where equal words follow each other, the run is
extended to both sides as far as its period holds.

Only words near which three-word windows occur three times can lie in a run of
four periods, so the rest of a text is skipped.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.llm.tokens import take_runs

MIN_WORDS = 6
MIN_PERIODS = 4  # the skipping above relies on four periods or more
RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(text: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``text``.

    Groups hold the places whose words are equal as far as known.  When a group
    is treated, its words are final, and the word of the nearest place before
    that belongs to a smaller group grows by them.
    """
    ranks = {c: r for r, c in enumerate(sorted(set(text)))}
    group, length = [ranks[c] for c in text], [1] * len(ranks)
    members: list[list[int]] = [[] for _ in ranks]
    for i, g in enumerate(group):
        members[g].append(i)
    above, below = list(range(1, len(ranks) + 1)), list(range(-1, len(ranks) - 1))
    done, left, out = [False] * len(text), list(range(-1, len(text) - 1)), [0] * len(text)
    current = len(ranks) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        size = length[current]
        for i in own:
            done[i], out[i] = True, size
        followers: Counter = Counter()
        for i in own:
            j = left[i]
            while j >= 0 and done[j]:
                j = left[j]
            # Later searches take the short way.
            k = i
            while left[k] != j:
                left[k], k = j, left[k]
            if j >= 0:
                followers[j] += 1
        grown: dict[tuple[int, int], list[int]] = {}
        for j, times in followers.items():
            grown.setdefault((times, group[j]), []).append(j)
        # Words followed by more copies are greater, so they go in first, right above their old group.
        for times, old in sorted(grown, reverse=True):
            new, places = len(members), grown[times, old]
            members.append(places)
            length.append(length[old] + times * size)
            above.append(above[old])
            below.append(old)
            if above[old] < len(below):
                below[above[old]] = new
            above[old] = new
            for j in places:
                group[j] = new
        current = below[current]
    return out


def common(text: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on are equal, forwards (1) or backwards (-1)."""
    most = len(text) - b if step > 0 else a + 1
    done, size = 0, 32
    while done < most:
        n = min(size, most - done)
        first, second = a + step * done, b + step * done
        if step > 0:
            differ = text[first:first + n] != text[second:second + n]
        else:
            differ = (text[first - n + 1:first + 1] != text[second - n + 1:second + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + n, size * 2
    return done


def runs_of(text: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of one stretch of word numbers."""
    found, reach = [], {}
    for order in (text, -text):
        length = np.array(lyndon_lengths(order.tolist()))
        place = np.flatnonzero(np.arange(len(text)) + 3 * length <= len(text))
        p = length[place]
        again = ((length[place + p] == p) & (length[place + 2 * p] == p) & (text[place] == text[place + p])
                 & (text[place] == text[place + 2 * p]) & (text[place + p - 1] == text[place + 2 * p - 1]))
        for i, period in zip(place[again].tolist(), p[again].tolist()):
            if any(a <= i < b for a, b in reach.get(period, ())):
                continue
            start = i - common(text, i - 1, i - 1 + period, -1)
            end = i + period + common(text, i, i + period, 1)
            if end - start >= 2 * period:
                reach.setdefault(period, []).append((start, end))
            if end - start >= max(min_words, min_periods * period):
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def suspects(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches of words that may hold runs, each within one text."""
    if len(ids) < MIN_WORDS:
        return np.zeros((2, 0), np.int64)
    codes = ids.astype(np.uint64)
    windows = W.in_groups(W.mixed(W.mixed(codes[:-2]) + codes[1:-1]) + codes[2:], text[2:])
    _, back, many = np.unique(windows, return_inverse=True, return_counts=True)
    often = (many[back] >= MIN_PERIODS - 1) & (text[2:] == text[:-2])
    starts, ends = W.runs(np.append(often, False))
    long = ends - starts >= MIN_WORDS - 2
    return starts[long], ends[long] + 2


def repetitions(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The runs of every row of ``docs(doc_id, text)`` and its text without the repeats.

    A run has at least ``min_words`` words and ``min_periods`` (four or more) periods.  ``collapsed``
    keeps the first period of each run, and joins the words that are left by single spaces.
    Case counts.  Null texts and texts without words have no runs and an empty ``collapsed``.
    """
    if min_periods < MIN_PERIODS or min_words < MIN_WORDS:
        raise ValueError(f"runs have at least {MIN_PERIODS} periods and {MIN_WORDS} words")

    def run(batches):
        for part in W.slices(batches):
            data, at = W.joined(part.column(1))
            starts, ends = W.runs(~W.WHITE[data])
            first = np.searchsorted(starts, at)
            text = np.repeat(np.arange(len(part)), np.diff(first))
            ids = W.numbered(W.word_list(take_runs(data, starts, ends - starts), ends - starts))[1]
            found: list[list[dict]] = [[] for _ in range(len(part))]
            kept = np.ones(len(starts), bool)
            for a, b in zip(*(x.tolist() for x in suspects(ids, text))):
                for start, length, period in runs_of(ids[a:b], min_words, min_periods):
                    kept[a + start + period:a + start + length] = False
                    found[text[a]].append({"start": a + start - int(first[text[a]]), "length": length, "period": period})
            # A word is followed by white space or its text's line feed, which becomes the space.
            sizes = ends[kept] - starts[kept] + 1
            out = take_runs(data, starts[kept], sizes)
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            out[cuts[1:] - 1] = 32
            bounds = cuts[np.searchsorted(starts[kept], at)].tolist()
            words = out.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0),
                "runs": pa.array(found, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                "collapsed": pa.array([words[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string"))


def repetition_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run and checksums of the runs and the collapsed text.

    Of equally long runs the first counts, then that with the smallest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                              (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.floor(F.col("best.length") * 1000 / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
