"""Analytical jobs over readings: synthetic data and the offline-risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions.unit_model import flatten_readings
from telemask.operators.offline_model import offline_risk
from telemask.plans.privacy import readings
from telemask.sources.synthetic import synthetic_readings as generate
from telemask.sources.tables import read_table


def synthetic_readings(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic readings as the readings table holds, ending at its
    newest time, with models from the catalogue; reproducible from the seed."""
    r = readings(spark, base_dir)
    stats = r.agg(F.count(F.lit(1)).alias("n"), F.max("lastUpdated").alias("now")).first()
    out = generate(spark, int(stats["n"]), seed, int(stats["now"] or 0), read_table(spark, base_dir, "device_models"))
    return flatten_readings(out)


def offline_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline probability of each held-out recent reading, from a model
    trained on the earlier readings only."""
    return offline_risk(readings(spark, base_dir))
