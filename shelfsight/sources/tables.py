"""Readers for the landed Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers select the known
columns by name so the scan's ReadSchema carries only what a job uses once
Catalyst prunes the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def as_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Landing times as Spark ``timestamp`` (wall-clock UTC values kept as they are)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).cast("timestamp") for c in present}) if present else df


def read_raw(spark: SparkSession, data_dir: str, name: str = "store_txn") -> DataFrame:
    """A landed transaction table (``store_txn`` or ``txn_arrivals``), raw columns in order."""
    return as_timestamps(read_table(spark, data_dir, name).select(*RAW_COLUMNS), ["loaded_at"])


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_timestamps(read_table(spark, data_dir, "file_manifest"), ["landed_at"])


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines").select("source_file", "line_no", "line")
