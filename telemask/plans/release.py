"""The data set that is handed to researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.functions.unit_model import flatten_readings
from telemask.operators.anonymize import anonymize_readings
from telemask.operators.quality import validation_reason
from telemask.operators.risk import with_generalized_location
from telemask.plans.privacy import readings
from telemask.schema import READING_COLUMNS
from telemask.session import scratch_path
from telemask.sources.tables import read_table, write_overwrite


def eligible_readings(raw: DataFrame, owners: DataFrame) -> DataFrame:
    """Valid readings, each once, whose owner agreed to research; unknown owners did not.

    Where profiles repeat a user_id, one that does not agree withholds the readings."""
    agreed = (owners.groupBy("user_id").agg(F.min(F.coalesce("consent_research", F.lit(False))).alias("agreed"))
              .filter("agreed").select(F.col("user_id").alias("userId")))
    valid = raw.select(*READING_COLUMNS).filter(validation_reason().isNull())
    return valid.join(agreed, "userId", "left_semi").select(*READING_COLUMNS).distinct()


def write_release(eligible: DataFrame, k: int, out_path: str) -> None:
    """Anonymize the readings, generalize their locations until each (location, sensorType)
    covers at least ``k`` devices, leave out what never does, and overwrite ``out_path``."""
    motion = F.col("unitModel.Motion")
    hourly = F.when(motion.isNotNull(), motion.withField("timestamp", P.coarsen(motion["timestamp"])))
    anonymized = anonymize_readings(eligible).withColumn("unitModel", F.col("unitModel").withField("Motion", hourly))
    write_overwrite(with_generalized_location(anonymized, k).select(*READING_COLUMNS), out_path)


def research_release_job(spark: SparkSession, base_dir: str, k: int = 5, out_path: str | None = None) -> DataFrame:
    """Write the readings that researchers may have, and return the written table, flat."""
    out = out_path or scratch_path(spark, "research-release")
    write_release(eligible_readings(readings(spark, base_dir), read_table(spark, base_dir, "owners")), k, out)
    return flatten_readings(spark.read.parquet(out).select(*READING_COLUMNS))
