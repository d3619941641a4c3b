"""File sources and sinks: CSV, delimited lines, XML registries, JSON
responses and partitioned Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy.MM.dd",
             header: bool = False) -> DataFrame:
    """Typed scan of one or many CSV files (a glob or folder); malformed fields become null."""
    return (spark.read.schema(schema).option("header", header).option("dateFormat", date_format)
            .option("mode", "PERMISSIVE").csv(path))


def read_delimited_lines(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Lines split on commas without quoting; the first ``len(names)`` fields,
    null where a line is short.  Trailing white space is removed first."""
    parts = F.split(F.regexp_replace("value", r"(?U)\s+$", ""), ",")
    return spark.read.text(path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def read_registry_xml(spark: SparkSession, path: str, row_tag: str = "list",
                      schema: T.StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` child element of an XML registry file; codes stay text."""
    from newsdesk.schemas import CORP_REGISTRY

    return (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
            .schema(schema or CORP_REGISTRY).load(path))


# Everything but the characters that XML 1.0 can hold.
NOT_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def write_registry_xml(df: DataFrame, path: str, root_tag: str = "result", row_tag: str = "list") -> None:
    """UTF-8 XML files with one ``row_tag`` element per row and a child element per text column.

    A null is a missing child and empty text an empty one.  Characters that XML
    can't hold are removed.  Writing again replaces the files.
    """
    clean = df.select(*[F.regexp_replace(c, NOT_XML, "").alias(c) for c in df.columns])
    (clean.write.mode("overwrite").format("xml").option("rootTag", root_tag).option("rowTag", row_tag)
     .option("declaration", 'version="1.0" encoding="UTF-8"').save(path))


# Quotes are doubled inside quoted fields; white space, line breaks and empty text survive.
CSV_FORMAT = {"escape": '"', "emptyValue": "", "lineSep": "\n", "dateFormat": "yyyy-MM-dd",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_daily_csv(df: DataFrame, path: str, day_col: str, rows_per_file: int = 200_000) -> None:
    """Headerless CSV files in one folder per day, all columns in the files.

    Null is an empty field and empty text is ``""``.  A file with line breaks
    inside fields is read by one task, so ``rows_per_file`` bounds its size.
    Writing again replaces the files.
    """
    (df.withColumn("_day", F.col(day_col)).hint("rebalance", "_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_FORMAT | {"emptyValue": '""'})
     .option("maxRecordsPerFile", rows_per_file).partitionBy("_day").csv(path))


def read_daily_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of :func:`write_daily_csv`, unchanged."""
    # What an empty field stands for; left at "", it would turn empty text into null.
    # This code point is never a character.
    return (spark.read.schema(schema).options(**CSV_FORMAT, nullValue="\uffff").option("multiLine", True).csv(path)
            .select(*schema.fieldNames()))


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write a Parquet table partitioned by ``partition_cols``.

    Only the partitions present in ``df`` are replaced (dynamic partition
    overwrite), so rerunning one period replaces that period and leaves the
    others untouched; a first run creates the table.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the whole table at ``path`` and return the stored rows.

    Periods that ``df`` no longer holds disappear.  Each period gets one file,
    or several where it is large.
    """
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(path))
    return read_partitioned(df.sparkSession, path, df.schema).select(*df.columns)


def replace_period(df: DataFrame, path: str, period_col: str, value, partition_cols: Sequence[str] = ()) -> None:
    """Store ``df``, the rows of one period, in that period's folder of the table at ``path``.

    The folder is replaced as a whole, also when ``df`` is empty or has lost
    some of its ``partition_cols``; other periods stay untouched.
    """
    out = df.drop(period_col)
    out = out.hint("rebalance", *partition_cols) if partition_cols else out
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(os.path.join(path, f"{period_col}={value}")))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a partitioned table with an explicit schema (partition
    columns included), so partition values are never re-typed."""
    return spark.read.schema(schema).parquet(path)


def read_period(spark: SparkSession, root: str, schema: T.StructType, period_col: str, value) -> DataFrame:
    """One period (a day or a month) of a table partitioned by ``period_col``;
    the equality filter prunes every other partition directory."""
    return read_partitioned(spark, root, schema).where(F.col(period_col) == F.lit(value))
