"""Relational database delivery of reports.

Reports are appended to their tables, as the downstream dashboards expect;
a rerun of a period appends again, so a database target should be cleared
for that period first (file targets replace the period's partition instead,
see :func:`newsdesk.sources.files.write_partitioned`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append ``df`` to ``table``; ``column_types`` sets DDL types when Spark
    creates the table (for example ``"keyword VARCHAR(200)"``)."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a report table back; filters on the result are pushed to the database."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
