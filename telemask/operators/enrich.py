"""Attach dimension attributes (owner profile, model catalogue) to readings.

Joins are left joins on a key that is unique in the dimension, so every
reading keeps exactly its row. Spark's planner decides from measured sizes
whether a dimension is broadcast, and adaptive execution splits a hot fact key (one busy owner)
across tasks in a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Left-join ``columns`` ((dimension column, output name) pairs) of ``dim``
    onto ``fact`` where ``fact[fact_key] == dim[dim_key]`` exactly."""
    key = "__dim_key"
    d = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(o) for c, o in columns])
    return fact.join(d, fact[fact_key] == d[key], "left").drop(key)


OWNER_ATTRIBUTES = (("tier", "tier"), ("region_code", "region_code"), ("consent_research", "consent_research"))
MODEL_ATTRIBUTES = (("sensor_type", "model_sensor_type"), ("battery_life_days", "battery_life_days"),
                    ("discontinued", "discontinued"))


def enrich_readings(readings: DataFrame, owners: DataFrame, models: DataFrame) -> DataFrame:
    """Readings plus owner tier, region and consent, and the model's catalogue
    type, battery life and discontinued flag (nulls where nothing matches)."""
    with_owner = attach(readings, owners, "userId", "user_id", OWNER_ATTRIBUTES)
    return attach(with_owner, models, "model", "model", MODEL_ATTRIBUTES)
