"""Fleet report and device queries over a folder of tables.

Reports are defined on anonymized readings. Where a report only needs the
identity of a hashed key (how many distinct devices, which owner), grouping by
the raw key gives the same groups, since SHA-256 is injective on these ids; the
queries then hash once per group instead of once per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.functions.unit_model import flatten_readings
from telemask.operators import devices as D
from telemask.operators import reports as R
from telemask.plans.privacy import anonymized, readings
from telemask.plans.sql_common import FLAT_READING_SQL, MASKED_LOCATION_SQL
from telemask.sources.tables import read_table


def _masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with the location masked as the default policy does. Reports
    count ``id`` only for being non-null, which hashing never changes, so the
    ids stay raw here and no per-row hash is spent."""
    return readings(spark, base_dir).withColumn("location", P.mask_first_token("location"))


def devices_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per masked location: reports, active reports and online reports."""
    return R.devices_by_location(_masked(spark, base_dir))


def battery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashed owner: mean, minimum and maximum battery level."""
    return R.battery_stats(readings(spark, base_dir), key_fn=P.pseudonymize)


def connectivity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per connectivity state."""
    return R.connectivity_counts(readings(spark, base_dir))


def devices_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor type: reports and active reports."""
    return R.devices_by_type(readings(spark, base_dir))


def user_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashed owner: active reports."""
    return R.user_active_devices(readings(spark, base_dir), key_fn=P.pseudonymize)


def rows_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the location report and return its input row count, gathered by an
    observation on the report's own scan (no second pass over the input)."""
    report, obs = R.devices_by_location_observed(_masked(spark, base_dir))
    report.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(obs.get["rows"]),)], "rows bigint")


def report_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 rows of the location report in its order."""
    return R.preview(devices_by_location(spark, base_dir), 20)


def distinct_devices_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per masked location: readings, distinct devices and distinct owners."""
    a = readings(spark, base_dir).select(P.mask_first_token("location").alias("location"), "id", "userId")
    return R.distinct_devices_by_location(a)


def approx_distinct_devices_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per masked location: readings and a sketch estimate of distinct devices."""
    a = readings(spark, base_dir).select(P.mask_first_token("location").alias("location"), "id")
    return R.approx_distinct_devices_by_location(a)


def battery_quantiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile battery per sensor type."""
    return R.battery_quantiles_by_type(readings(spark, base_dir))


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (hour, sensor type): readings, distinct devices, mean battery."""
    return R.hourly_activity(readings(spark, base_dir))


def top_devices_by_readings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten hashed devices with most readings, ranked."""
    counts = (readings(spark, base_dir).groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
              .select(P.pseudonymize("id").alias("id"), "readings"))
    return R.top_devices(counts, k).select("id", "readings", "rank")


def firmware_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (model, firmware version): devices and readings."""
    return R.firmware_distribution(readings(spark, base_dir))


def owner_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner in the readings: devices, readings, first and last activity, tier."""
    return R.owner_activity_summary(readings(spark, base_dir), read_table(spark, base_dir, "owners"))


def measurement_stats_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (sensor type, unit): count, mean, min and max of the primary measurement."""
    return R.measurement_stats_by_type(readings(spark, base_dir))


def motion_events_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (masked location, hour): motion readings and detections."""
    return R.motion_events_hourly(anonymized(spark, base_dir))


def dedup_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct reading with its number of copies."""
    return flatten_readings(D.dedup_readings(readings(spark, base_dir)))


def duplicate_readings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device with redelivered copies: readings, distinct readings, surplus."""
    return D.duplicate_readings_report(readings(spark, base_dir))


def device_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One state row per device from its latest reading."""
    return D.device_latest_state(readings(spark, base_dir))


def connectivity_uptime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: the share of readings reporting it online."""
    return D.connectivity_uptime(readings(spark, base_dir))


def connectivity_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: runs of equal connectivity and offline spells."""
    distinct_rows = D.dedup_readings(readings(spark, base_dir)).drop("copies")
    return D.connectivity_runs(distinct_rows)


def stale_devices(spark: SparkSession, base_dir: str, silence_ms: int = 86_400_000) -> DataFrame:
    """Devices silent for more than a day before the newest reading."""
    return D.stale_devices(readings(spark, base_dir), silence_ms)


def battery_drain_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: least-squares battery slope in percent per day."""
    return D.battery_drain_rate(readings(spark, base_dir))


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return.

DEVICES_BY_LOCATION_SQL = f"""
SELECT {MASKED_LOCATION_SQL} AS location, count(r.id) AS totalDevices,
  count(CASE WHEN r.status = 'active' THEN 1 END) AS activeDevices,
  count(CASE WHEN r.connectivity = 'online' THEN 1 END) AS onlineDevices
FROM sensor_readings r GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

BATTERY_STATS_SQL = """
SELECT sha256(r.userId) AS userId, avg(r.batteryLevel) AS avgBatteryLevel,
  min(r.batteryLevel) AS minBatteryLevel, max(r.batteryLevel) AS maxBatteryLevel
FROM sensor_readings r WHERE r.batteryLevel IS NOT NULL GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

CONNECTIVITY_COUNTS_SQL = """
SELECT r.connectivity, count(r.id) AS deviceCount FROM sensor_readings r
GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

DEVICES_BY_TYPE_SQL = """
SELECT r.sensorType, count(r.id) AS totalDevices,
  count(CASE WHEN r.status = 'active' THEN 1 END) AS activeDevices
FROM sensor_readings r GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

USER_ACTIVE_DEVICES_SQL = """
SELECT sha256(r.userId) AS userId, count(r.id) AS activeDevices FROM sensor_readings r
WHERE r.status = 'active' GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

ROWS_PROCESSED_SQL = "SELECT count(*) AS rows FROM sensor_readings"

REPORT_PREVIEW_SQL = f"SELECT * FROM ({DEVICES_BY_LOCATION_SQL}) LIMIT 20"

DISTINCT_DEVICES_BY_LOCATION_SQL = f"""
SELECT {MASKED_LOCATION_SQL} AS location, count(*) AS readings,
  count(DISTINCT r.id) AS devices, count(DISTINCT r.userId) AS owners
FROM sensor_readings r GROUP BY 1"""

HOURLY_ACTIVITY_SQL = """
SELECT r.lastUpdated - r.lastUpdated % 3600000 AS hour_ms, r.sensorType, count(*) AS readings,
  count(DISTINCT r.id) AS devices,
  avg(CASE WHEN NOT isnan(r.batteryLevel) THEN r.batteryLevel END) AS avg_battery
FROM sensor_readings r GROUP BY 1, 2"""

TOP_DEVICES_BY_READINGS_SQL = """
SELECT id, readings, CAST(row_number() OVER (ORDER BY readings DESC, id ASC) AS INTEGER) AS rank
FROM (SELECT sha256(r.id) AS id, count(*) AS readings FROM sensor_readings r GROUP BY 1)
QUALIFY rank <= 10"""

FIRMWARE_DISTRIBUTION_SQL = """
SELECT r.model, r.firmwareVersion, count(DISTINCT r.id) AS devices, count(*) AS readings
FROM sensor_readings r GROUP BY 1, 2"""

OWNER_ACTIVITY_SUMMARY_SQL = """
SELECT a.userId, a.devices, a.readings, a.first_seen, a.last_seen, o.tier
FROM (SELECT r.userId, count(DISTINCT r.id) AS devices, count(*) AS readings,
        min(r.lastUpdated) AS first_seen, max(r.lastUpdated) AS last_seen
      FROM sensor_readings r GROUP BY 1) a
LEFT JOIN owners o ON o.user_id = a.userId"""

MEASUREMENT_STATS_BY_TYPE_SQL = """
WITH m AS (
  SELECT r.sensorType,
    CASE r.sensorType WHEN 'airQuality' THEN r.unitModel.AirQuality.unit
      WHEN 'humidity' THEN r.unitModel.Humidity.unit WHEN 'light' THEN r.unitModel.LightIntensity.unit
      ELSE r.unitModel.Temperature.unit END AS unit,
    CASE r.sensorType WHEN 'airQuality' THEN r.unitModel.AirQuality.co2Level
      WHEN 'humidity' THEN r.unitModel.Humidity.value WHEN 'light' THEN r.unitModel.LightIntensity.value
      ELSE r.unitModel.Temperature.value END AS v,
    CASE r.sensorType WHEN 'airQuality' THEN r.unitModel.AirQuality IS NOT NULL
      WHEN 'humidity' THEN r.unitModel.Humidity IS NOT NULL
      WHEN 'light' THEN r.unitModel.LightIntensity IS NOT NULL
      ELSE r.unitModel.Temperature IS NOT NULL END AS has
  FROM sensor_readings r WHERE r.sensorType IN ('airQuality', 'humidity', 'light', 'temperature'))
SELECT sensorType, unit, count(*) AS n, avg(v) AS avg, min(v) AS min, max(v) AS max
FROM m WHERE has AND v IS NOT NULL GROUP BY 1, 2"""

MOTION_EVENTS_HOURLY_SQL = f"""
SELECT {MASKED_LOCATION_SQL} AS location, r.lastUpdated - r.lastUpdated % 3600000 AS hour_ms,
  count(*) AS readings, count(CASE WHEN r.unitModel.Motion.detected THEN 1 END) AS detections
FROM sensor_readings r WHERE r.unitModel.Motion IS NOT NULL GROUP BY 1, 2"""

DEDUP_READINGS_SQL = f"""
SELECT {FLAT_READING_SQL}, r.copies
FROM (SELECT id, serialNumber, sensorType, model, userId, location, unitModel, status, lastUpdated,
        batteryLevel, connectivity, manufacturer, firmwareVersion, createdAt, updatedAt, count(*) AS copies
      FROM sensor_readings GROUP BY ALL) r"""

DUPLICATE_READINGS_REPORT_SQL = """
SELECT id, sum(copies)::BIGINT AS readings, count(*) AS distinct_readings,
  (sum(copies) - count(*))::BIGINT AS surplus
FROM (SELECT id, serialNumber, sensorType, model, userId, location, unitModel, status, lastUpdated,
        batteryLevel, connectivity, manufacturer, firmwareVersion, createdAt, updatedAt, count(*) AS copies
      FROM sensor_readings GROUP BY ALL)
GROUP BY id HAVING sum(copies) > count(*)"""

DEVICE_LATEST_STATE_SQL = """
SELECT id, readings, first_seen, last_seen, userId, status, connectivity, batteryLevel, firmwareVersion
FROM (
  SELECT r.id, count(*) OVER w AS readings, min(r.lastUpdated) OVER w AS first_seen,
    max(r.lastUpdated) OVER w AS last_seen, r.userId, r.status, r.connectivity, r.batteryLevel,
    r.firmwareVersion,
    row_number() OVER (PARTITION BY r.id ORDER BY r.lastUpdated DESC, r.updatedAt DESC,
      r.connectivity ASC NULLS LAST, r.status ASC NULLS LAST, r.batteryLevel ASC NULLS LAST,
      r.userId ASC NULLS LAST, r.firmwareVersion ASC NULLS FIRST) AS rn
  FROM sensor_readings r WINDOW w AS (PARTITION BY r.id))
WHERE rn = 1"""

CONNECTIVITY_UPTIME_SQL = """
SELECT r.id, count(*) AS readings, count(CASE WHEN r.connectivity = 'online' THEN 1 END) AS online,
  count(CASE WHEN r.connectivity = 'online' THEN 1 END) / count(*) AS uptime
FROM sensor_readings r WHERE r.connectivity IS NOT NULL GROUP BY 1"""

CONNECTIVITY_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
s AS (SELECT id, connectivity,
        lag(connectivity) OVER (PARTITION BY id ORDER BY lastUpdated, updatedAt, connectivity ASC NULLS FIRST) AS prev,
        row_number() OVER (PARTITION BY id ORDER BY lastUpdated, updatedAt, connectivity ASC NULLS FIRST) AS rn
      FROM d)
SELECT id, count(*) AS readings,
  count(CASE WHEN rn = 1 OR prev IS DISTINCT FROM connectivity THEN 1 END) AS runs,
  count(CASE WHEN (rn = 1 OR prev IS DISTINCT FROM connectivity) AND connectivity = 'offline' THEN 1 END) AS offline_runs
FROM s GROUP BY id"""

STALE_DEVICES_SQL = """
SELECT id, last_seen, (SELECT max(lastUpdated) FROM sensor_readings) - last_seen AS silent_ms
FROM (SELECT id, max(lastUpdated) AS last_seen FROM sensor_readings GROUP BY id)
WHERE last_seen < (SELECT max(lastUpdated) FROM sensor_readings) - 86400000"""

BATTERY_DRAIN_RATE_SQL = """
WITH p AS (SELECT DISTINCT id, lastUpdated, batteryLevel FROM sensor_readings
           WHERE batteryLevel IS NOT NULL AND NOT isnan(batteryLevel)
             AND batteryLevel >= 0 AND batteryLevel <= 100),
f AS (SELECT id, count(*) AS n, count(DISTINCT lastUpdated) AS nt,
        regr_slope(batteryLevel, lastUpdated::DOUBLE / 86400000) AS slope,
        avg(batteryLevel) AS ym, avg(lastUpdated::DOUBLE / 86400000) AS xm, max(lastUpdated::DOUBLE / 86400000) AS xmax
      FROM p GROUP BY id)
SELECT id, n, slope AS slope_per_day, ym + slope * (xmax - xm) AS level_now FROM f WHERE nt >= 2"""

STREAM_DEDUP_READINGS_SQL = f"SELECT {FLAT_READING_SQL} FROM (SELECT DISTINCT * FROM sensor_readings) r"
