"""Parquet tables of a warehouse folder, read with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsdesk.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; filters and column selections reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
