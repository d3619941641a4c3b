"""Fast exact tokenisation of whole texts inside Spark tasks.

A tokeniser splits a text into words before it merges characters, so equal
words always give equal ids.  A task therefore encodes every distinct word
once, keeps its ids in a bounded cache and puts the texts together from it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from newsdesk.llm import words as W


def vocabulary(name_or_path: str) -> str:
    """Content of a tokeniser file; a bare name is looked up in ``TOKENIZER_DIR``.

    The driver reads the file (a few megabytes) and the tasks get its content,
    so executors need no copy of it.
    """
    path = name_or_path
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s:s + n]`` for every start and length, one after another."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class UnitCache:
    """Ids of text units, found by the unit's hash and encoded when first seen.

    It is emptied when it would exceed ``most`` units, which costs time and
    changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], most: int = 500_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        """Forget all units, so that the worker's memory is free for other tasks."""
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        return at, known

    def units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each unit its place in ``starts`` and ``lengths`` of the cache."""
        unique, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._find(unique)
        if len(self.keys) + np.count_nonzero(~known) > self.most:
            self.clear()
            at, known = self._find(unique)
        if not known.all():
            new = ~known
            raw, where = data.tobytes(), first[new]
            ids = self.encode([raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum()))
            slots = len(self.starts) + np.arange(len(ids))
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat])
            self.keys = np.insert(self.keys, at[new], unique[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at, _ = self._find(unique)
        return self.slots[at][back]

    def ids(self, slots: np.ndarray) -> np.ndarray:
        return take_runs(self.flat, self.starts[slots], self.lengths[slots])


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_STOP = np.isin(np.arange(256), list(b",.!?;:"))


class WordEncoder:
    """Encodes texts as a tokenizers file that drops white space and folds case does.

    Units end at white space and between a Latin letter and a stop such as a
    comma; the tokeniser never joins characters across either.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.cache = UnitCache(self._encode)

    def _encode(self, units: list[bytes]) -> list[list[int]]:
        texts = [x.decode("utf-8", "replace") for x in units]
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts and where each text's ids start (one more entry than texts)."""
        data, at = W.joined(texts)
        word, letter, stop = ~W.WHITE[data], _LETTER[data], _STOP[data]
        cut = np.flatnonzero((letter[1:] & stop[:-1]) | (stop[1:] & letter[:-1])) + 1
        starts, ends = W.runs(word)
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        # The strings of special tokens are matched with their case.
        special = np.any((data[1:] == ord("|")) & (data[:-1] == ord("<")))
        hashes = W.span_hashes(data, starts, ends, W.BYTE_CODES if special else W.FOLDED_CODES)
        slots = self.cache.units(data, starts, ends, hashes)
        before = np.concatenate([[0], np.cumsum(self.cache.lengths[slots])])
        return self.cache.ids(slots), before[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    """One encoder, and so one cache, for all tasks of a Python worker."""
    return WordEncoder(content)
