"""Intermediate tables in the cluster's shared folder, and keys to find rows again in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemask.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A number for each document, also where doc_ids are null or repeated: equal only for
    rows that have both doc_id and text in common."""
    return F.xxhash64(docs["doc_id"], docs["text"])
