"""Token ids in length-delimited binary files with an offset index.

A record holds one document: its length as unsigned 64-bit integer, the
masked checksum of those eight bytes, the payload, the payload's masked
checksum and a line feed.  All numbers are little-endian.  The payload is a
flag byte (bytes per id, plus 128 if the document has no number), the
document's number as signed 64-bit integer and the ids.  A checksum is
CRC-32, rotated right by 15 bits and increased by a constant, so that data
which itself holds checksums doesn't weaken it.

Spark's text writer lays the records down, so they reach any store that
Spark writes to, and a lost executor leaves no partial file.  Files follow
one another in ascending order of document numbers.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.llm import words as W
from newsdesk.llm.tokens import vocabulary, word_encoder
from newsdesk.session import fresh_dir
from newsdesk.sources.tables import table_path

FILE_BYTES = 16_000_000
RANGE_FILES = 64  # files whose texts' sizes are sorted by one task
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
INDEX = "file string, offset long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"

_MASK = 0xA282EAD8
_HEAD = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<Bq")


def masked_checksum(data: bytes) -> int:
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + _MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, width: int, ids: bytes) -> bytes:
    """The record of one document, without its closing line feed."""
    payload = _PAYLOAD.pack(width + 128 * (doc_id is None), doc_id or 0) + ids
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked_checksum(size)), payload,
                     struct.pack("<I", masked_checksum(payload))])


def record_at(content: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document number, ids and the next record's offset; an error if the bytes are damaged."""
    size, check = _HEAD.unpack_from(content, offset)
    begin = offset + _HEAD.size
    if masked_checksum(content[offset:offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    payload = content[begin:begin + size]
    if len(payload) < size or struct.pack("<I", masked_checksum(payload)) != content[begin + size:begin + size + 4]:
        raise ValueError(f"damaged record at byte {offset}")
    flags, doc_id = _PAYLOAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{flags & 127}", offset=_PAYLOAD.size)
    return (None if flags & 128 else doc_id), ids, begin + size + 5


def _order_key():
    """The document number, or the smallest of all where there is none."""
    return F.coalesce("doc_id", F.lit(-(1 << 63)))


def file_cuts(docs: DataFrame, file_bytes: int) -> np.ndarray:
    """The first document number of each file, one for every ``file_bytes`` of text or so.

    Only the texts' sizes are sorted.  Each range of them begins a file of its own.
    """
    sizes = docs.select(_order_key().alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    ranges = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (RANGE_FILES * file_bytes) + 1

    def cut(batches):
        before, last = 0, -1
        for batch in batches:
            if batch.num_rows:
                size = np.asarray(batch.column(1))
                ends = before + np.cumsum(size)
                file = (ends - size) // file_bytes
                yield batch.select(["doc_id"]).filter(pa.array(np.diff(file, prepend=last) > 0))
                before, last = ends[-1], file[-1]

    found = sizes.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id").mapInArrow(cut, "doc_id long")
    return np.unique(np.array([r[0] for r in found.collect()], np.int64))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str = TOKENIZER, end_id: int | None = END_ID,
                      file_bytes: int = FILE_BYTES) -> None:
    """Encode ``docs(doc_id, text)`` and write the records below ``folder``.

    A null text is empty and gives a record with the end id alone; a null
    document number stays null and comes first.  Repeated rows give repeated
    records and an empty table gives no records.  ``file_bytes`` of text go
    to a file, and at most one text more, so one file fits into a task's memory.
    """
    content = vocabulary(tokenizer)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    firsts = file_cuts(docs, file_bytes)

    @F.pandas_udf("int")
    def file_of(number: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(firsts, number, side="right") - 1, 0))

    def records(batches):
        encoder = word_encoder(content)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        last = np.array([] if end_id is None else [end_id], f"<u{width}").tobytes()
        for part in W.slices(batches):
            ids, at = encoder.encode(part.column(1))
            ids = ids.astype(f"<u{width}")
            yield pa.RecordBatch.from_pydict({"value": pa.array([
                frame(doc, width, ids[a:b].tobytes() + last)
                for doc, a, b in zip(part.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist())], pa.binary())})

    (docs.repartitionById(max(len(firsts), 1), file_of(_order_key())).sortWithinPartitions("doc_id")
     .mapInArrow(records, "value binary")
     .select(F.col("value").cast("string"))
     .write.mode("errorifexists").option("compression", "none").option("lineSep", "\n").text(folder))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back, check it and return where it lies (:data:`INDEX`)."""

    def entries(batches):
        for batch in batches:
            for file, content in zip(*(batch.column(i) for i in (0, 1))):
                data, offset, before, rows = content.as_py(), 0, 0, []
                while offset < len(data):
                    doc_id, ids, after = record_at(data, offset)
                    rows.append((file.as_py(), offset, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    before, offset = before + len(ids), after
                if rows:
                    kinds = [pa.string(), *[pa.int64()] * 5]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=[x.split()[0] for x in INDEX.split(", ")])

    return _files(spark, folder).mapInArrow(entries, INDEX)


def read_records(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """``(doc_id, ids)`` of the records that ``wanted(file, offset)`` names.

    ``wanted`` is any selection of the index, such as one shuffled part of a
    training run; only these records are decoded.
    """
    def pick(batches):
        for batch in batches:
            for content, offsets in zip(batch.column(0), batch.column(1)):
                data = content.as_py()
                found = [record_at(data, x)[:2] for x in offsets.as_py()]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([x for x, _ in found], pa.int64()),
                                                  "ids": pa.array([x.astype(np.int64) for _, x in found],
                                                                  pa.list_(pa.int64()))})

    places = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return (_files(spark, folder).join(places, "file").select("content", "offsets")
            .mapInArrow(pick, "doc_id long, ids array<long>"))


def with_starts(entries: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all records before one, over all files of an index.

    Files follow one another by part number, which Spark pads to five digits
    only; their names as text would put part 100000 before part 99999.
    """
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    files = entries.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    # One row per file, in file order.
    before = Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return (entries.join(files, "file")
            .select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32",
                    "file", "offset"))


def token_files(docs: DataFrame, folder: str, tokenizer: str = TOKENIZER, end_id: int | None = END_ID,
                file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``docs`` to ``folder/records`` and an index to ``folder/index``; return the index.

    ``start`` counts the ids of all documents before one, over all files.
    """
    spark = docs.sparkSession
    records, index = os.path.join(folder, "records"), os.path.join(folder, "index")
    write_token_files(docs, records, tokenizer, end_id, file_bytes)
    build_index(spark, records).write.parquet(index)
    return with_starts(spark.read.schema(INDEX).parquet(index))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, described from the files as read back."""
    return token_files(spark.read.parquet(table_path(tables_dir, "documents")), fresh_dir(spark, "token-files"))
