"""Readers for the Parquet tables the jobs consume, and the Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemask.schema import READING_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings with the fixed reading schema (no inference)."""
    return spark.read.schema(READING_SCHEMA).parquet(path)


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at ``path`` with ``df`` (never appends)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
