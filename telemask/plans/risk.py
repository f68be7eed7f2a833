"""Privacy risk audits over anonymized readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.operators import risk as K
from telemask.operators.audit import policy_audit
from telemask.plans.jobs import anonymize_to_table
from telemask.plans.privacy import readings
from telemask.session import scratch_path
from telemask.sources.tables import read_table


def _masked_qi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with the anonymized quasi-identifiers (masked location,
    hour-truncated time); ids stay raw for distinct counts."""
    return readings(spark, base_dir).select(
        "id", P.mask_first_token("location").alias("location"), "sensorType", "model",
        P.coarsen("lastUpdated").alias("lastUpdated"))


def k_anonymity_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """(masked location, type, model) groups with fewer than k devices."""
    return K.k_anonymity_report(_masked_qi(spark, base_dir), k)


def k_anonymity_generalize(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Readings with locations generalized until every (location, type)
    group covers at least k devices; the rest suppressed."""
    out = K.k_anonymity_generalize(_masked_qi(spark, base_dir), k)
    return out.select(P.pseudonymize("id").alias("id"), "lastUpdated", "sensorType", "location", "level")


def hash_reversal_audit(spark: SparkSession, base_dir: str, candidates: int = 1_000_000) -> DataFrame:
    """Hashed ids, serials and owners recovered by enumerating sequential ids."""
    r = readings(spark, base_dir)
    hashes = r.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in ("id", "serialNumber", "userId")
    ])).alias("h")).select("h.field", "h.raw").filter(F.col("raw").isNotNull()).distinct().select(
        "field", P.pseudonymize("raw").alias("hash"))
    return K.hash_reversal_audit(spark, hashes, candidates)


def reidentification_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anonymized owners linked to profiles through the masked address."""
    a = readings(spark, base_dir).select("userId", "location").distinct().select(
        P.pseudonymize("userId").alias("userId"), P.mask_first_token("location").alias("location"))
    return K.reidentification_linkage(a, read_table(spark, base_dir, "owners"))


def linkage_by_region_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk that owner profiles name the users of a street, region, sensor type and model."""
    return K.linkage_by_region_and_type(readings(spark, base_dir), read_table(spark, base_dir, "owners"))


def anonymization_policy_audit(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the anonymized readings, then audit the written table against the policy."""
    out, raw = out_path or scratch_path(spark, "audited"), readings(spark, base_dir)
    anonymize_to_table(raw, out)
    return policy_audit(spark.read.parquet(out), raw, read_table(spark, base_dir, "masking_policy"), "sensor_readings")


# Reference SQL (DuckDB, over views named after the tables).

LINKAGE_BY_REGION_AND_TYPE_SQL = """
WITH m AS (SELECT DISTINCT userId, sensorType, model, CASE WHEN strpos(location, ' ') = 0 THEN 'xxxx'
    ELSE 'xxxx' || substr(location, strpos(location, ' ')) END AS l FROM sensor_readings),
a AS (SELECT DISTINCT userId, sensorType, model, string_split(l, ', ')[1] AS street,
    CASE WHEN contains(l, ', ') THEN string_split(l, ', ')[-1] END AS region FROM m),
o AS (SELECT user_id, region_code AS region, string_split(CASE WHEN strpos(home_address, ' ') = 0 THEN 'xxxx'
    ELSE 'xxxx' || substr(home_address, strpos(home_address, ' ')) END, ', ')[1] AS street FROM owners)
SELECT street, region, sensorType, model, users, profiles, linked,
  CASE WHEN profiles = 0 THEN 0.0 ELSE linked / (users * profiles) END AS risk
FROM (SELECT street, region, sensorType, model, count(*) AS users,
    (SELECT count(*) FROM o WHERE o.street = a.street AND o.region = a.region) AS profiles,
    count_if(EXISTS (SELECT 1 FROM o WHERE o.street = a.street AND o.region = a.region AND o.user_id = a.userId)) AS linked
  FROM a GROUP BY ALL)"""

K_ANONYMITY_REPORT_SQL = """
SELECT CASE WHEN strpos(r.location, ' ') = 0 THEN 'xxxx' ELSE 'xxxx' || substr(r.location, strpos(r.location, ' ')) END
    AS location, r.sensorType, r.model, count(DISTINCT r.id) AS devices, count(*) AS readings
FROM sensor_readings r GROUP BY 1, 2, 3 HAVING count(DISTINCT r.id) < 5"""

HASH_REVERSAL_AUDIT_SQL = """
WITH h AS (
  SELECT DISTINCT 'id' AS field, sha256(id) AS hash, id AS raw FROM sensor_readings WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT 'serialNumber', sha256(serialNumber), serialNumber FROM sensor_readings WHERE serialNumber IS NOT NULL
  UNION ALL SELECT DISTINCT 'userId', sha256(userId), userId FROM sensor_readings WHERE userId IS NOT NULL),
n AS (SELECT range AS n FROM range(1000000)),
c AS (
  SELECT 'id' AS field, 'sensor-' || n AS v FROM n
  UNION ALL SELECT 'serialNumber', 'SN-' || CASE WHEN n < 1000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END FROM n
  UNION ALL SELECT 'userId', 'user-' || n FROM n)
SELECT h.field, h.hash, c.v AS recovered
FROM h LEFT JOIN c ON c.field = h.field AND c.v = h.raw"""

# Step-wise generalization, level by level: a<L> holds the cells still
# unsettled at level L with their generalized location, g<L> sizes their
# groups, m<L> marks each cell with its group size; cells of groups of at
# least 5 devices settle, the rest move on to the next level.
K_ANONYMITY_GENERALIZE_SQL = """
WITH r AS (SELECT sha256(id) AS hid, lastUpdated - lastUpdated % 3600000 AS hour, sensorType,
             CASE WHEN strpos(location, ' ') = 0 THEN 'xxxx' ELSE 'xxxx' || substr(location, strpos(location, ' ')) END AS l0
           FROM sensor_readings),
t AS (SELECT DISTINCT l0, sensorType, hid FROM r),
a0 AS (SELECT *, l0 AS gen FROM t),
g0 AS (SELECT gen, sensorType, count(DISTINCT hid) AS n FROM a0 GROUP BY ALL),
m0 AS (SELECT a0.*, g0.n FROM a0 JOIN g0 ON g0.gen IS NOT DISTINCT FROM a0.gen AND g0.sensorType IS NOT DISTINCT FROM a0.sensorType),
a1 AS (SELECT l0, sensorType, hid,
         CASE WHEN strpos(l0, ', ') > 0 THEN substr(l0, strpos(l0, ', ') + 2) ELSE '*' END AS gen FROM m0 WHERE n < 5),
g1 AS (SELECT gen, sensorType, count(DISTINCT hid) AS n FROM a1 GROUP BY ALL),
m1 AS (SELECT a1.*, g1.n FROM a1 JOIN g1 ON g1.gen IS NOT DISTINCT FROM a1.gen AND g1.sensorType IS NOT DISTINCT FROM a1.sensorType),
a2 AS (SELECT l0, sensorType, hid,
         CASE WHEN strpos(l0, ', ') > 0 THEN string_split(l0, ', ')[-1] ELSE '*' END AS gen FROM m1 WHERE n < 5),
g2 AS (SELECT gen, sensorType, count(DISTINCT hid) AS n FROM a2 GROUP BY ALL),
m2 AS (SELECT a2.*, g2.n FROM a2 JOIN g2 ON g2.gen IS NOT DISTINCT FROM a2.gen AND g2.sensorType IS NOT DISTINCT FROM a2.sensorType),
a3 AS (SELECT l0, sensorType, hid, '*' AS gen FROM m2 WHERE n < 5),
g3 AS (SELECT gen, sensorType, count(DISTINCT hid) AS n FROM a3 GROUP BY ALL),
m3 AS (SELECT a3.*, g3.n FROM a3 JOIN g3 ON g3.gen IS NOT DISTINCT FROM a3.gen AND g3.sensorType IS NOT DISTINCT FROM a3.sensorType),
cells AS (
  SELECT DISTINCT l0, sensorType, 0 AS level, gen FROM m0 WHERE n >= 5
  UNION ALL SELECT DISTINCT l0, sensorType, 1, gen FROM m1 WHERE n >= 5
  UNION ALL SELECT DISTINCT l0, sensorType, 2, gen FROM m2 WHERE n >= 5
  UNION ALL SELECT DISTINCT l0, sensorType, 3, gen FROM m3 WHERE n >= 5)
SELECT r.hid AS id, r.hour AS lastUpdated, r.sensorType, c.gen AS location, CAST(c.level AS INTEGER) AS level
FROM r JOIN cells c ON c.l0 IS NOT DISTINCT FROM r.l0 AND c.sensorType IS NOT DISTINCT FROM r.sensorType"""
