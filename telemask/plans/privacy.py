"""Anonymization queries over a folder of tables.

Each function takes a session and the folder holding ``<table>.parquet`` files
and returns a lazy DataFrame; the nested measurement union is returned flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.functions.unit_model import flatten_readings
from telemask.operators import anonymize as A
from telemask.operators.enrich import enrich_readings
from telemask.plans.sql_common import FLAT_READING_SQL, MASKED_LOCATION_SQL
from telemask.schema import NOISED_PATHS, READING_SCHEMA
from telemask.session import scratch_path
from telemask.sources.tables import read_table, write_overwrite

TEST_SECRET = "fleet-secret"
SCALED_AMPLITUDES = {
    "unitModel.AirQuality.co2Level": 5.0,
    "unitModel.AirQuality.vocLevel": 0.05,
    "unitModel.Temperature.value": 0.2,
}


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def readings_for_row_work(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings for queries whose cost is per row (hashing, noise, encoding)."""
    return readings(spark, base_dir)


def anonymized(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings under the default policy (nested union kept)."""
    return A.anonymize_readings(readings(spark, base_dir))


def anonymize_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading under the default policy: hashed ids, redacted
    manufacturer, masked location, hour-truncated times, noised measurements."""
    return flatten_readings(A.anonymize_readings(readings_for_row_work(spark, base_dir)))


def pseudonymize_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device, serial and owner ids replaced by unsalted SHA-256 hex digests."""
    return readings_for_row_work(spark, base_dir).select(
        *[P.pseudonymize(c).alias(c) for c in ("id", "serialNumber", "userId")])


def redact_manufacturer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manufacturer of every reading replaced by REDACTED."""
    return readings(spark, base_dir).select("id", P.redact().alias("manufacturer"))


def mask_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked form of every distinct raw location."""
    locs = readings(spark, base_dir).select("location").distinct()
    return locs.select("location", P.mask_first_token("location").alias("masked"))


def coarsen_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three times of every reading truncated to the hour."""
    return readings(spark, base_dir).select(
        "id", *[P.coarsen(c).alias(c) for c in ("lastUpdated", "createdAt", "updatedAt")])


def _noised_leaves(df: DataFrame) -> DataFrame:
    """One row per non-null noised leaf: id, lastUpdated, field path, raw value.
    One scan feeds all three leaves through ``inline``."""
    um = F.col("unitModel")
    leaves = []
    for path in NOISED_PATHS:
        _, branch, leaf = path.split(".")
        leaves.append(F.struct(F.lit(path).alias("field"), um[branch][leaf].alias("raw")))
    return (df.select("id", "lastUpdated", F.inline(F.array(*leaves)))
            .filter(F.col("raw").isNotNull()))


def add_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and noised value (uniform, half-width 0.5) of each noised leaf."""
    leaves = _noised_leaves(readings(spark, base_dir))
    return leaves.withColumn("noised", P.uniform_noise("raw", 0.5))


def scaled_noise(spark: SparkSession, base_dir: str, amplitudes: dict | None = None) -> DataFrame:
    """Like :func:`add_noise` with a per-field amplitude, so small-valued
    fields such as VOC levels are not swamped."""
    amps = amplitudes or SCALED_AMPLITUDES
    amp = F.lit(None).cast("double")
    for path, a in amps.items():
        amp = F.when(F.col("field") == path, F.lit(float(a))).otherwise(amp)
    leaves = _noised_leaves(readings(spark, base_dir)).withColumn("amplitude", amp)
    noise = (F.rand() * F.lit(2.0) - F.lit(1.0)) * F.col("amplitude")
    return leaves.select("id", "lastUpdated", "field", "amplitude", "raw", (F.col("raw") + noise).alias("noised"))


def anonymize_unit_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measurement union rebuilt with noise on its three noised leaves."""
    df = A.anonymize_unit_model(readings(spark, base_dir)).select("id", "lastUpdated", "unitModel")
    return flatten_readings(df)


def keyed_noise_anonymize(spark: SparkSession, base_dir: str, secret: str = TEST_SECRET) -> DataFrame:
    """The default policy with noise drawn from a secret and the raw reading,
    so reruns and repartitioning give identical output."""
    return flatten_readings(A.anonymize_readings(readings_for_row_work(spark, base_dir), secret=secret))


def salted_pseudonymize(spark: SparkSession, base_dir: str, salt: str = TEST_SECRET) -> DataFrame:
    """Device, serial and owner ids hashed with a secret salt."""
    return A.salted_ids(readings_for_row_work(spark, base_dir), salt).select("id", "serialNumber", "userId")


def policy_anonymize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings anonymized by the enabled sensor_readings rules of the policy table."""
    rules = A.rules_from_table(read_table(spark, base_dir, "masking_policy"), "sensor_readings", READING_SCHEMA)
    return flatten_readings(A.apply_policy(readings_for_row_work(spark, base_dir), rules))


def anonymize_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner profiles anonymized by the enabled owners rules of the policy table."""
    rules = A.rules_from_table(read_table(spark, base_dir, "masking_policy"), "owners", read_table(spark, base_dir, "owners").schema)
    return A.apply_policy(read_table(spark, base_dir, "owners"), rules)


def mask_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alternative location masks per distinct location: city level only, last
    four characters, another token, and the street number removed."""
    locs = readings(spark, base_dir).select("location").distinct()
    loc = F.col("location")
    return locs.select(
        "location",
        P.after_first_separator(loc, ", ", P.MASK_TOKEN).alias("city_level"),
        P.last_chars(loc, 4).alias("last4"),
        P.mask_first_token(loc, P.REDACTED).alias("token_masked"),
        P.strip_house_number(loc).alias("no_number"))


def coarsen_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour and day coarsenings, truncated and rounded, per distinct lastUpdated."""
    v = readings(spark, base_dir).select("lastUpdated").distinct()
    c = F.col("lastUpdated")
    return v.select("lastUpdated",
                    P.coarsen(c, P.HOUR_MS).alias("hour_trunc"),
                    P.coarsen_nearest(c, P.HOUR_MS).alias("hour_nearest"),
                    P.coarsen(c, P.DAY_MS).alias("day_trunc"),
                    P.coarsen_nearest(c, P.DAY_MS).alias("day_nearest"))


def redact_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manufacturer and firmware version removed (null) from every reading."""
    return readings(spark, base_dir).select(
        "id", P.nullify("string").alias("manufacturer"), P.nullify("string").alias("firmwareVersion"))


def coarsen_motion_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Motion readings with the nested motion time truncated to the hour too."""
    motion = F.col("unitModel")["Motion"]
    return (readings(spark, base_dir).filter(motion.isNotNull())
            .select(P.pseudonymize("id").alias("id"),
                    P.coarsen("lastUpdated").alias("lastUpdated"),
                    motion["detected"].alias("detected"),
                    P.coarsen(motion["timestamp"]).alias("motion_timestamp")))


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_readings(readings(spark, base_dir), read_table(spark, base_dir, "owners"),
                           read_table(spark, base_dir, "device_models"))


def enrich_readings_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with owner and model catalogue attributes attached."""
    return flatten_readings(_enriched(spark, base_dir))


def enrich_then_anonymize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings enriched on their raw keys, then anonymized; added columns kept."""
    return flatten_readings(A.anonymize_readings(_enriched(spark, base_dir)))


def partitioned_anonymized_write(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write anonymized readings partitioned by UTC day and sensor type, and
    read the folder back. ``day`` comes from the anonymized lastUpdated."""
    out = out_path or scratch_path(spark, "anonymized-by-day")
    raw = readings(spark, base_dir)
    # Whole days since the epoch, so the day never depends on a session time zone.
    day = F.date_from_unix_date(F.floor(P.coarsen(F.col("lastUpdated")) / F.lit(P.DAY_MS)).cast("int")).cast("string")
    # Rebalance lets adaptive execution split a large (day, type) into several
    # evenly sized files instead of funnelling it through one task. Raw readings are
    # moved, since hashed ids are several times as long and hardly compress.
    placed = raw.withColumn("day", day).hint("rebalance", "day", "sensorType")
    write_overwrite(A.anonymize_readings(placed), out, partition_by=["day", "sensorType"])
    back = spark.read.parquet(out)
    return flatten_readings(back.select(*raw.columns, F.col("day").cast("string").alias("day")))


def noise_utility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per noised field: count, raw mean and anonymized mean of valid leaves.

    Raw and noised values come from the same scan (the noise is added to the
    raw leaf in place), so no join of raw and anonymized rows is needed.
    """
    leaves = _noised_leaves(readings(spark, base_dir)).filter(~F.isnan("raw"))
    return (leaves.withColumn("anon", P.uniform_noise("raw", 0.5))
            .groupBy("field").agg(F.count(F.lit(1)).alias("n"), F.avg("raw").alias("raw_mean"),
                                  F.avg("anon").alias("anon_mean")))



# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return where the result is fixed.

PSEUDONYMIZE_IDS_SQL = """
SELECT sha256(r.id) AS id, sha256(r.serialNumber) AS serialNumber, sha256(r.userId) AS userId
FROM sensor_readings r"""

REDACT_MANUFACTURER_SQL = "SELECT r.id, 'REDACTED' AS manufacturer FROM sensor_readings r"

MASK_LOCATION_SQL = f"""
SELECT r.location, {MASKED_LOCATION_SQL} AS masked FROM (SELECT DISTINCT location FROM sensor_readings) r"""

COARSEN_TIMESTAMPS_SQL = """
SELECT r.id, r.lastUpdated - r.lastUpdated % 3600000 AS lastUpdated,
  r.createdAt - r.createdAt % 3600000 AS createdAt, r.updatedAt - r.updatedAt % 3600000 AS updatedAt
FROM sensor_readings r"""

# The keyed draw for leaf path P of reading r: u - 0.5 with u from the first
# 13 hex digits of SHA-256('fleet-secret:' || id || ':' || lastUpdated || ':' || P).
KEYED_NOISE_ANONYMIZE_SQL = f"""
WITH k AS (SELECT r.*,
  ('0x' || substr(sha256('fleet-secret:' || r.id || ':' || CAST(r.lastUpdated AS VARCHAR)
     || ':unitModel.AirQuality.co2Level'), 1, 13))::BIGINT / 4503599627370496::DOUBLE - 0.5 AS e1,
  ('0x' || substr(sha256('fleet-secret:' || r.id || ':' || CAST(r.lastUpdated AS VARCHAR)
     || ':unitModel.AirQuality.vocLevel'), 1, 13))::BIGINT / 4503599627370496::DOUBLE - 0.5 AS e2,
  ('0x' || substr(sha256('fleet-secret:' || r.id || ':' || CAST(r.lastUpdated AS VARCHAR)
     || ':unitModel.Temperature.value'), 1, 13))::BIGINT / 4503599627370496::DOUBLE - 0.5 AS e3
  FROM sensor_readings r)
SELECT sha256(r.id) AS id, sha256(r.serialNumber) AS serialNumber, r.sensorType, r.model,
  sha256(r.userId) AS userId, {MASKED_LOCATION_SQL} AS location,
  concat_ws(',',
    CASE WHEN r.unitModel.AirQuality IS NOT NULL THEN 'AirQuality' END,
    CASE WHEN r.unitModel.Humidity IS NOT NULL THEN 'Humidity' END,
    CASE WHEN r.unitModel.LightIntensity IS NOT NULL THEN 'LightIntensity' END,
    CASE WHEN r.unitModel.Motion IS NOT NULL THEN 'Motion' END,
    CASE WHEN r.unitModel.Temperature IS NOT NULL THEN 'Temperature' END) AS unitModel_branches,
  r.unitModel.AirQuality.co2Level + r.e1 AS unitModel_AirQuality_co2Level,
  r.unitModel.AirQuality.vocLevel + r.e2 AS unitModel_AirQuality_vocLevel,
  r.unitModel.AirQuality.unit AS unitModel_AirQuality_unit,
  r.unitModel.Humidity.value AS unitModel_Humidity_value,
  r.unitModel.Humidity.unit AS unitModel_Humidity_unit,
  r.unitModel.LightIntensity.value AS unitModel_LightIntensity_value,
  r.unitModel.LightIntensity.unit AS unitModel_LightIntensity_unit,
  r.unitModel.Motion.detected AS unitModel_Motion_detected,
  r.unitModel.Motion.timestamp AS unitModel_Motion_timestamp,
  r.unitModel.Temperature.value + r.e3 AS unitModel_Temperature_value,
  r.unitModel.Temperature.unit AS unitModel_Temperature_unit,
  r.status, r.lastUpdated - r.lastUpdated % 3600000 AS lastUpdated, r.batteryLevel, r.connectivity,
  'REDACTED' AS manufacturer, r.firmwareVersion, r.createdAt - r.createdAt % 3600000 AS createdAt,
  r.updatedAt - r.updatedAt % 3600000 AS updatedAt
FROM k r"""

SALTED_PSEUDONYMIZE_SQL = """
SELECT sha256('fleet-secret:' || r.id) AS id, sha256('fleet-secret:' || r.serialNumber) AS serialNumber,
  sha256('fleet-secret:' || r.userId) AS userId
FROM sensor_readings r"""

MASK_VARIANTS_SQL = """
SELECT r.location,
  CASE WHEN strpos(r.location, ', ') = 0 THEN 'xxxx' ELSE substr(r.location, strpos(r.location, ', ') + 2) END AS city_level,
  CASE WHEN length(r.location) <= 4 THEN r.location ELSE substr(r.location, length(r.location) - 3) END AS last4,
  CASE WHEN strpos(r.location, ' ') = 0 THEN 'REDACTED'
    ELSE 'REDACTED' || substr(r.location, strpos(r.location, ' ')) END AS token_masked,
  CASE WHEN regexp_matches(r.location, '^[0-9]+ ') THEN regexp_replace(r.location, '^[0-9]+ ', '')
    ELSE 'xxxx' END AS no_number
FROM (SELECT DISTINCT location FROM sensor_readings) r"""

COARSEN_VARIANTS_SQL = """
SELECT v AS lastUpdated, v - v % 3600000 AS hour_trunc,
  (v + 1800000) - (((v + 1800000) % 3600000) + 3600000) % 3600000 AS hour_nearest,
  v - v % 86400000 AS day_trunc,
  (v + 43200000) - (((v + 43200000) % 86400000) + 86400000) % 86400000 AS day_nearest
FROM (SELECT DISTINCT lastUpdated AS v FROM sensor_readings)"""

REDACT_TO_NULL_SQL = """
SELECT r.id, CAST(NULL AS VARCHAR) AS manufacturer, CAST(NULL AS VARCHAR) AS firmwareVersion
FROM sensor_readings r"""

COARSEN_MOTION_TIMESTAMP_SQL = """
SELECT sha256(r.id) AS id, r.lastUpdated - r.lastUpdated % 3600000 AS lastUpdated,
  r.unitModel.Motion.detected AS detected,
  r.unitModel.Motion.timestamp - r.unitModel.Motion.timestamp % 3600000 AS motion_timestamp
FROM sensor_readings r WHERE r.unitModel.Motion IS NOT NULL"""

ANONYMIZE_OWNERS_SQL = """
SELECT sha256(o.user_id) AS user_id, 'REDACTED' AS full_name, CAST(NULL AS VARCHAR) AS email,
  CASE WHEN length(o.phone) <= 4 THEN o.phone
    ELSE repeat('*', length(o.phone) - 4) || substr(o.phone, length(o.phone) - 3) END AS phone,
  CASE WHEN strpos(o.home_address, ', ') = 0 THEN 'xxxx'
    ELSE substr(o.home_address, strpos(o.home_address, ', ') + 2) END AS home_address,
  o.city, o.region_code, o.tier, o.signup_ms - o.signup_ms % 86400000 AS signup_ms,
  o.consent_research, o.notes
FROM owners o"""

ENRICH_READINGS_SQL = f"""
SELECT {FLAT_READING_SQL}, o.tier, o.region_code, o.consent_research,
  m.sensor_type AS model_sensor_type, m.battery_life_days, m.discontinued
FROM sensor_readings r LEFT JOIN owners o ON o.user_id = r.userId
LEFT JOIN device_models m ON m.model = r.model"""
