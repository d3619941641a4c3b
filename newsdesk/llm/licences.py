"""Licence notices and SPDX expressions in whole texts.

An Aho-Corasick automaton finds all phrases in one pass over the words of a
text.  Behind an SPDX tag stands an expression such as
``(MIT OR Apache-2.0) AND BSD-3-Clause``; a shunting-yard parser puts it in
postfix order and evaluates how freely the text may be used.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.sources.tables import table_path

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SPDX_TAG = "spdx license identifier"
# Further notices.
MORE_PHRASES = {
    "apache license": "apache-2.0", "mit license": "mit", "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd", "bsd license": "bsd", "isc license": "isc",
    "mozilla public license": "mpl", "lesser general public license": "lgpl", "affero general public license": "agpl",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0": "cc0",
    "creative commons attribution": "cc-by", "public domain": "public-domain", "no part of this publication": "reserved",
}
# How freely a text under a licence may be used, from 0 (not at all) to 1.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache-2.0": 0.9, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.6, "gpl": 0.5, "agpl": 0.4, "cc-by-nd": 0.3, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5
BINDS = {"or": 1, "and": 2, "with": 3}

_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_PART = re.compile(r"[()]|[a-z0-9.+-]+")
_VERSION = re.compile(r"-v?[0-9][0-9.]*(-only|-or-later|-clause)?\+?$")


def family(licence: str) -> str:
    """The label of an SPDX identifier: itself if known, else without its version."""
    plain = _VERSION.sub("", licence)
    return licence if licence in FREEDOM or plain not in FREEDOM else plain


def postfix(expression: str) -> list[str]:
    """The lower-case expression in postfix order; ``with`` binds most, ``or`` least.

    It ends where it stops being an expression, so words after it don't count.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = False  # whether the last part was an operand or a closed bracket
    for part in _PART.findall(expression):
        if part in BINDS and operand:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[part]:
                out.append(waiting.pop())
            waiting.append(part)
            operand = False
        elif part == "(" and not operand:
            waiting.append(part)
        elif part == ")" and operand and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif part not in BINDS and part not in "()" and not operand:
            out.append(part)
            operand = True
        else:
            break
    if not operand and waiting:  # an operator or bracket without what belongs to it
        while waiting and waiting[-1] == "(":
            waiting.pop()
        waiting = waiting[:-1]
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[float | None, list[str]]:
    """Freedom that the expression leaves, and the labels of the licences it knows.

    ``or`` leaves the choice of the freer licence, ``and`` binds to the
    stricter one, and an exception named by ``with`` lifts half of the limits.
    The freedom is null if there is no expression.
    """
    stack: list[tuple[float, list[str]]] = []
    for part in postfix(expression.lower()):
        if part not in BINDS:
            label = family(part)
            stack.append((FREEDOM.get(label, UNKNOWN), [label] if label in FREEDOM else []))
            continue
        if len(stack) < 2:
            break
        (b, right), (a, left) = stack.pop(), stack.pop()
        if part == "with":
            stack.append(((1 + a) / 2, left))
        else:
            stack.append((max(a, b) if part == "or" else min(a, b), left + right))
    return stack[-1] if stack else (None, [])


@lru_cache(maxsize=1)
def phrases():
    """The automaton over all phrases, one character per byte."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    known = [*BASE_PHRASES.items(), *MORE_PHRASES.items(), (SPDX_TAG, "")]
    for i, (phrase, _) in enumerate(known):
        automaton.add_word(phrase, (i, len(phrase)))
    automaton.make_automaton()
    return automaton, [label for _, label in known]


def scan(texts: pa.Array) -> dict[str, list]:
    """The columns of :func:`scan_licences` for each text."""
    data, at = W.joined(texts)
    word = _WORD[data]
    starts, ends = W.runs(word)
    # Words in lower case with one space between them, and a line feed between texts.
    keep = word.copy()
    keep[ends] = True
    keep[at[1:] - 1] = True
    plain = np.where(word, _FOLD[data], 32).astype(np.uint8)
    plain[at[1:] - 1] = 10
    line, place = plain[keep].tobytes(), np.flatnonzero(keep)
    automaton, labels = phrases()
    found = [(end - n + 1, end + 1, i) for end, (i, n) in automaton.iter(line.decode("latin-1"))]
    begin, end, which = np.array(found, np.int64).reshape(-1, 3).T
    # Both ends of a phrase must be ends of words.
    solid = np.append(_WORD[np.frombuffer(line, np.uint8)], [False, False])
    whole = ~solid[end] & ~solid[begin - 1]
    begin, end, which = place[begin[whole]], place[end[whole]], which[whole]
    text_of = np.searchsorted(at, begin, side="right") - 1
    first = np.searchsorted(starts, at)
    index = np.searchsorted(starts, begin) - first[text_of]

    n = len(texts)
    base = which < len(BASE_PHRASES)
    n_base = np.bincount(text_of[base], minlength=n)
    words: dict[int, list[int]] = {}
    base_labels: list[set] = [set() for _ in range(n)]
    all_labels: list[set] = [set() for _ in range(n)]
    freedom: list[list[float]] = [[] for _ in range(n)]
    for t, i, w, e in zip(text_of.tolist(), index.tolist(), which.tolist(), end.tolist()):
        if w < len(BASE_PHRASES):
            words.setdefault(t, []).append(i)
            base_labels[t].add(labels[w])
        if labels[w]:
            all_labels[t].add(labels[w])
            freedom[t].append(FREEDOM[labels[w]])
        else:
            stop = int(e + np.argmax(data[e:int(at[t + 1])] == 10))
            free, named = evaluate(data[e:stop].tobytes().decode("latin-1"))
            if free is not None:
                all_labels[t].update(named)
                freedom[t].append(free)
    return {"n_words": np.diff(first), "n_base": n_base,
            "first_word": [min(words[t]) if t in words else None for t in range(n)],
            "last_word": [max(words[t]) if t in words else None for t in range(n)],
            "base_labels": [",".join(sorted(x)) for x in base_labels], "labels": [",".join(sorted(x)) for x in all_labels],
            "score": [min(x) if x else UNKNOWN for x in freedom]}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in every row of ``docs(doc_id, text)``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the base phrases; ``labels`` adds those of further notices and of
    SPDX expressions.  ``score`` is the freedom that the strictest notice
    leaves, 0.5 if there is none.  A null text is empty; labels are then empty
    strings and word numbers null.  Repeated rows give repeated rows.
    """
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")

    def run(batches):
        for part in W.slices(batches):
            found = scan(part.column(1))
            kinds = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0)} | {
                k: pa.array(v, kinds.get(k, pa.int64())) for k, v in found.items()})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def scan_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(spark.read.parquet(table_path(tables_dir, "documents")))
