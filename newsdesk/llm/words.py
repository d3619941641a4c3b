"""Words, lines and their hashes for whole Arrow batches of texts.

Python functions inside Spark tasks use these helpers to treat a few
megabytes of text at once with numpy.  A batch of texts becomes one byte
array in which a line feed follows every text, so no word or line reaches
into the next text; documents are then ranges of that array.

Words and lines are identified by 64-bit hashes.  Among ``n`` different
words about ``n * n / 2**65`` pairs share a hash: none for a billion words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
BLOCK_BYTES = 1 << 19  # as much is hashed at once

# Bytes that end a word: space, and tab to carriage return.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_STEP = 0x9E3779B97F4A7C15


def _byte_codes() -> np.ndarray:
    """A random odd 64-bit code for each byte value."""
    return np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_CODES = _byte_codes()
# The same codes with A-Z taken as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


def slices(batches, text_col: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``max_bytes`` of text.

    Every row is kept; a text longer than the limit forms a run of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text_col))), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        row, done = 0, 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(row, stop - row)
            row, done = stop, int(ends[stop - 1])
    give_back()


def give_back() -> None:
    """Return freed memory to the system, as the worker may wait idle beside others from now on."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, giving back the memory of all its variables when a task ends."""
    def task(batches):
        try:
            yield from run(batches)
        finally:
            give_back()

    return task


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a line feed after each; and where each starts.

    The second array has one entry more than there are texts.  Null texts are empty.
    """
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lines = pc.binary_join_element_wise(filled, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    starts = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1, lines.offset * 8)
    data = np.frombuffer(lines.buffers()[2], np.uint8, starts[-1] - starts[0], starts[0])
    return data, starts - starts[0]


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values; the last value must be false."""
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        change = np.concatenate([[0], change])
    return change[::2], change[1::2]


def word_list(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Words from their bytes, one after another."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def numbered(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words and the place of each word among them."""
    found = words.dictionary_encode()
    return found.dictionary, np.asarray(found.indices).astype(np.int64)


@lru_cache(maxsize=1)
def _powers(n: int = 2 * BLOCK_BYTES + 1) -> tuple[np.ndarray, np.ndarray]:
    """``_STEP ** i`` and its inverse modulo ``2 ** 64`` for ``i < n``."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The sum of each span's byte codes, each times ``_STEP`` to the power of its place in the span."""
    up, down = _powers()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand.

    The bytes are hashed in blocks, so texts of any length take the same memory
    beyond their own.
    """
    if len(data) <= 2 * BLOCK_BYTES:
        return mixed(_span_sums(data, starts, ends, codes))
    sums, block = np.zeros(len(starts), np.uint64), starts // BLOCK_BYTES
    long = ends - starts > BLOCK_BYTES
    order = np.argsort(np.where(long, -1, block), kind="stable")
    cuts = np.searchsorted(np.where(long, -1, block)[order], np.arange(len(data) // BLOCK_BYTES + 2))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        own, begin = order[cuts[b]:cuts[b + 1]], b * BLOCK_BYTES
        sums[own] = _span_sums(data[begin:begin + 2 * BLOCK_BYTES], starts[own] - begin, ends[own] - begin, codes)
    for i in np.flatnonzero(long).tolist():
        total, a = 0, int(starts[i])
        for begin in range(a, int(ends[i]), BLOCK_BYTES):
            part = data[begin:min(begin + BLOCK_BYTES, int(ends[i]))]
            total += int(_span_sums(part, np.array([0]), np.array([len(part)]), codes)[0]) * pow(_STEP, begin - a, 1 << 64)
        sums[i] = total % (1 << 64)
    return mixed(sums)


def owners(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The text that each place of the byte array belongs to, for ascending places."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(places, starts)))


def count_by_text(starts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many of the marked bytes each text has."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def in_groups(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """A 64-bit key of each (group, value) pair."""
    return mixed(values + (groups.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))
