"""Data quality queries: validation with a quarantine, model range checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.operators import quality as Q
from telemask.operators.outliers import measurement_outliers as find_outliers
from telemask.plans.privacy import readings
from telemask.session import scratch_path
from telemask.sources.tables import read_table


def validate_readings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate every reading; passing rows go to a clean table and failing
    rows, with their reason, to a quarantine table. Both are written in one
    pass as the ``outcome=clean`` and ``outcome=quarantine`` partitions of one
    folder. Returns the quarantine: id, lastUpdated, reason."""
    out = out_path or scratch_path(spark, "validated")
    tagged = Q.tag_validation(readings(spark, base_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    back = spark.read.schema(tagged.schema.add("outcome", "string")).parquet(out).filter(F.col("outcome") == "quarantine")
    return back.select("id", "lastUpdated", "reason")


def model_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of unknown models or outside their model's range."""
    return Q.model_range_check(readings(spark, base_dir), read_table(spark, base_dir, "device_models"))


def measurement_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements more than three standard deviations off their device's last three days."""
    return find_outliers(readings(spark, base_dir))


# Reference SQL (DuckDB, over views named after the tables).

MEASUREMENT_OUTLIERS_SQL = """
WITH m AS (SELECT DISTINCT id, sensorType, lastUpdated,
    CASE sensorType WHEN 'airQuality' THEN unitModel.AirQuality.unit WHEN 'humidity' THEN unitModel.Humidity.unit
      WHEN 'light' THEN unitModel.LightIntensity.unit WHEN 'temperature' THEN unitModel.Temperature.unit END AS unit,
    CASE sensorType WHEN 'airQuality' THEN unitModel.AirQuality.co2Level WHEN 'humidity' THEN unitModel.Humidity.value
      WHEN 'light' THEN unitModel.LightIntensity.value WHEN 'temperature' THEN unitModel.Temperature.value END AS value
  FROM sensor_readings),
h AS (SELECT *, count(*) OVER w AS history, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS sd, min(value) OVER w < max(value) OVER w AS differ
  FROM m WHERE value IS NOT NULL AND NOT isnan(value)
  WINDOW w AS (PARTITION BY id, sensorType, unit ORDER BY lastUpdated RANGE BETWEEN 259200000 PRECEDING AND 1 PRECEDING))
SELECT id, sensorType, unit, lastUpdated, value, history, mean, (value - mean) / sd AS deviation
FROM h WHERE history >= 10 AND differ AND abs(value - mean) > 3 * sd"""

VALIDATE_READINGS_SQL = """
SELECT id, lastUpdated, reason FROM (
  SELECT r.id, r.lastUpdated,
    CASE WHEN r.id IS NULL OR r.serialNumber IS NULL OR r.sensorType IS NULL OR r.model IS NULL
           OR r.userId IS NULL OR r.location IS NULL OR r.unitModel IS NULL OR r.status IS NULL
           OR r.lastUpdated IS NULL OR r.connectivity IS NULL OR r.createdAt IS NULL OR r.updatedAt IS NULL
         THEN 'null_field'
      WHEN r.sensorType NOT IN ('airQuality', 'humidity', 'light', 'motion', 'temperature') THEN 'sensor_type'
      WHEN (CASE WHEN r.unitModel.AirQuality IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN r.unitModel.Humidity IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN r.unitModel.LightIntensity IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN r.unitModel.Motion IS NOT NULL THEN 1 ELSE 0 END
          + CASE WHEN r.unitModel.Temperature IS NOT NULL THEN 1 ELSE 0 END) <> 1
        OR NOT (CASE r.sensorType WHEN 'airQuality' THEN r.unitModel.AirQuality IS NOT NULL
          WHEN 'humidity' THEN r.unitModel.Humidity IS NOT NULL
          WHEN 'light' THEN r.unitModel.LightIntensity IS NOT NULL
          WHEN 'motion' THEN r.unitModel.Motion IS NOT NULL
          ELSE r.unitModel.Temperature IS NOT NULL END) THEN 'branch'
      WHEN r.batteryLevel IS NOT NULL AND (isnan(r.batteryLevel) OR r.batteryLevel < 0 OR r.batteryLevel > 100)
        THEN 'battery' END AS reason
  FROM sensor_readings r)
WHERE reason IS NOT NULL"""

MODEL_RANGE_CHECK_SQL = """
WITH v AS (
  SELECT r.id, r.lastUpdated, r.model,
    CASE r.sensorType WHEN 'airQuality' THEN r.unitModel.AirQuality.co2Level
      WHEN 'humidity' THEN r.unitModel.Humidity.value WHEN 'light' THEN r.unitModel.LightIntensity.value
      ELSE r.unitModel.Temperature.value END AS value
  FROM sensor_readings r
  WHERE CASE r.sensorType WHEN 'airQuality' THEN r.unitModel.AirQuality IS NOT NULL
      WHEN 'humidity' THEN r.unitModel.Humidity IS NOT NULL
      WHEN 'light' THEN r.unitModel.LightIntensity IS NOT NULL
      WHEN 'temperature' THEN r.unitModel.Temperature IS NOT NULL ELSE false END)
SELECT * FROM (
  SELECT v.id, v.lastUpdated, v.model, v.value,
    CASE WHEN m.model IS NULL THEN 'unknown_model'
      WHEN v.value IS NOT NULL AND NOT isnan(v.value) AND v.value < m.range_min THEN 'below_range'
      WHEN v.value IS NOT NULL AND NOT isnan(v.value) AND v.value > m.range_max THEN 'above_range' END AS reason
  FROM v LEFT JOIN device_models m ON m.model = v.model)
WHERE reason IS NOT NULL"""


def duplicate_owner_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner profiles sharing one normalized e-mail address."""
    return Q.duplicate_owner_profiles(read_table(spark, base_dir, "owners"))


DUPLICATE_OWNER_PROFILES_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, count(DISTINCT user_id) AS owners,
  min(user_id) AS first_user_id
FROM owners WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""
