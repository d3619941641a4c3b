"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A word's merges are found on a contiguous array: the ids of its parts stand
side by side with the rank of each adjacent pair.  Each step scans for the
lowest rank, deletes the boundary between the two parts and refreshes the
ranks beside it, until no pair has a rank.  All new words of one length in a
batch are merged together, one word per row.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.llm.tokens import UnitCache, take_runs, vocabulary
from newsdesk.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
# How the public vocabulary's tokeniser splits text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space that is not ASCII, or that ASCII text rarely has.
OTHER_WHITE = r"[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SHORT_WORD = 64
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Merge table of a byte-level vocabulary, and its tokens as bytes."""

    def __init__(self, content: str):
        file = json.loads(content)
        vocab, letters = file["model"]["vocab"], byte_letters()
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(tokens) + 1
        lengths = np.array([len(tokens.get(i, b"")) for i in range(self.size)], np.int64)
        self.token_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.token_lengths, self.token_starts = lengths, np.cumsum(lengths) - lengths
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [x.split(" ") if isinstance(x, str) else x for x in file["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.split = regex.compile(SPLIT)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of adjacent parts; the lower is merged first."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)

    def merge_rows(self, parts: np.ndarray) -> list[np.ndarray]:
        """Merge words of equal length, one per row of ``parts``."""
        out: list[np.ndarray] = [None] * len(parts)
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if parts.shape[1] == 1:
                lowest = np.full(len(rows), NO_RANK)
            else:
                at = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(rows)), at]
            done = lowest == NO_RANK
            for i, word in zip(rows[done].tolist(), parts[done]):
                out[i] = word
            rows, parts = rows[~done], parts[~done]
            if not len(rows):
                break
            at, lowest, line = at[~done], lowest[~done], np.arange(len(rows))
            parts[line, at] = self.merged[lowest]
            keep = np.ones(parts.shape, bool)
            keep[line, at + 1] = False
            parts = parts[keep].reshape(len(rows), -1)
            ranks = ranks[~done]
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for side in (at - 1, at):
                ok = (side >= 0) & (side < ranks.shape[1])
                ranks[line[ok], side[ok]] = self.rank(parts[line[ok], side[ok]], parts[line[ok], side[ok] + 1])
        return out

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word, all places of its lowest-ranking pair in one step.

        A pair made by a merge ranks behind that merge, so the order of merges
        is the same as one by one.
        """
        while len(parts) > 1:
            ranks = self.rank(parts[:-1], parts[1:])
            lowest = ranks.min()
            if lowest == NO_RANK:
                break
            at = np.flatnonzero(ranks == lowest)
            # In a run of overlapping places every second one is merged.
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            first = np.searchsorted(run, run)
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            parts[at] = self.merged[lowest]
            parts = np.delete(parts, at + 1)
        return parts

    def encode_units(self, units: list[bytes]) -> list[list[int]]:
        """Ids of units that :class:`ByteEncoder` cut, each split into words first."""
        words, owner = [], []
        for i, unit in enumerate(units):
            for word in self.split.findall(unit.decode("utf-8", "surrogatepass")):
                words.append(word.encode("utf-8", "surrogatepass"))
                owner.append(i)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids: list = [None] * len(words)
        for n in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == n).tolist()
            parts = self.byte_ids[np.frombuffer(b"".join(words[i] for i in same), np.uint8)].reshape(len(same), n)
            merged = self.merge_rows(parts) if n <= SHORT_WORD else [self.merge_long(x.copy()) for x in parts]
            for i, word in zip(same, merged):
                ids[i] = word
        out: list[list[int]] = [[] for _ in units]
        for i, word in zip(owner, ids):
            out[i].extend(word.tolist())
        return out

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""
        return take_runs(self.token_bytes, self.token_starts[ids], self.token_lengths[ids])


class ByteEncoder:
    """Encodes whole texts; each distinct word with its leading space is merged once."""

    def __init__(self, content: str):
        self.pairs = BytePairs(content)
        self.cache = UnitCache(self.pairs.encode_units)
        self.special = regex.compile("|".join(map(regex.escape, self.pairs.special)) or "(?!)")

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = W.joined(texts)
        white = W.WHITE[data]
        white[at[1:] - 1] = False  # the line feeds between the texts
        gap = at[1:] - 1
        word = ~white
        word[gap] = False
        starts, ends = W.runs(word)
        # White space before a word keeps its last character apart, unless that
        # is a space, which belongs to the word.
        leading = np.zeros(len(starts), bool)
        inner = starts > 0
        leading[inner] = white[starts[inner] - 1]
        spaced = leading.copy()
        spaced[inner] &= data[starts[inner] - 1] == 32
        white_starts, white_ends = W.runs(np.append(white, False))
        last = starts[leading] - 1
        cut = last[last > white_starts[np.searchsorted(white_starts, last, side="right") - 1]] if len(last) else last
        starts = starts - spaced
        white_starts = np.sort(np.concatenate([white_starts, cut]))
        white_ends = np.sort(np.concatenate([white_ends, cut]))
        # A lone space before a word has become part of it.
        alone = ~np.isin(white_starts, starts[spaced])
        starts = np.concatenate([starts, white_starts[alone]])
        ends = np.concatenate([ends, white_ends[alone]])
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        slots = self.cache.units(data, starts, ends, W.span_hashes(data, starts, ends))
        before = np.concatenate([[0], np.cumsum(self.cache.lengths[slots])])
        return self.cache.ids(slots), before[np.searchsorted(starts, at)]

    def _whole(self, text: str) -> list[int]:
        """A text with special tokens or rare white space, split as a whole."""
        ids, done = [], 0
        for found in self.special.finditer(text):
            ids += self.pairs.encode_units([text[done:found.start()].encode()])[0] + [self.pairs.special[found.group()]]
            done = found.end()
        return ids + self.pairs.encode_units([text[done:].encode()])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts and where each text's ids start (one more entry than texts)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        rare = pc.match_substring_regex(texts, OTHER_WHITE)
        for token in self.pairs.special:
            rare = pc.or_(rare, pc.match_substring(texts, token))
        ids, at = self._plain(pc.if_else(rare, "", texts))
        for i in np.flatnonzero(np.asarray(rare)).tolist():
            own = np.array(self._whole(texts[i].as_py()), np.int32)
            ids = np.concatenate([ids[:at[i]], own, ids[at[i]:]])
            at = at + len(own) * (np.arange(len(at)) > i)
        return ids, at


@lru_cache(maxsize=2)
def byte_encoder(content: str) -> ByteEncoder:
    """One encoder, and so one cache, for all tasks of a Python worker."""
    return ByteEncoder(content)


def encode_texts(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs(doc_id, text)``; a null text is empty."""
    content = vocabulary(tokenizer)

    def run(batches):
        encoder = byte_encoder(content)
        for part in W.slices(batches):
            ids, at = encoder.encode(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))],
                                             names=["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; bytes that aren't UTF-8 become U+FFFD."""
    content = vocabulary(tokenizer)

    def run(batches):
        pairs = byte_encoder(content).pairs
        for batch in batches:
            texts = [None if ids.as_py() is None else pairs.decode(np.asarray(ids.values, dtype=np.int64)).tobytes().decode("utf-8", "replace")
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Number of ids of each text, and the SHA-256 of its ids and of the text decoded from them.

    The ids are hashed as little-endian unsigned 32-bit integers, the text as
    UTF-8.  A null text is empty, repeated rows give repeated rows, and an
    empty table gives no rows.
    """
    content = vocabulary(tokenizer)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches):
        encoder = byte_encoder(content)
        for part in W.slices(batches):
            ids, at = encoder.encode(part.column(1))
            raw, text = ids.astype("<u4"), encoder.pairs.decode(ids)
            sizes = np.concatenate([[0], np.cumsum(encoder.pairs.token_lengths[ids])])[at]
            decoded = (text[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0), "n_tokens": pa.array(np.diff(at), pa.int64()),
                "ids_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())],
                "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def round_trip_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding and decoding of all documents, as digests."""
    return round_trip_digests(spark.read.parquet(table_path(tables_dir, "documents")))
