"""The policy audit on a table with faults, and outliers on series made for the edge cases."""

from pyspark.sql import functions as F

from telemask.operators.anonymize import anonymize_readings
from telemask.operators.audit import policy_audit
from telemask.operators.outliers import measurement_outliers
from telemask.plans import risk

HOUR = 3_600_000


def test_audit_of_a_written_table(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    found = {r.rule_id: r for r in risk.anonymization_policy_audit(spark, small_dir, str(tmp_path / "table")).collect()}
    policy = spark.read.parquet(f"{small_dir}/masking_policy.parquet").filter("target_table = 'sensor_readings'")
    assert {(r.rule_id, r.column_path, r.enabled) for r in policy.collect()} == {(r.rule_id, r.column_path, r.enabled) for r in found.values()}
    assert all(r.violations == 0 for r in found.values() if r.enabled)
    motion = F.col("unitModel.Motion.timestamp")
    assert [(r.checked, r.violations) for r in found.values() if not r.enabled] == [tuple(raw.agg(F.count(motion), F.count_if(motion % HOUR != 0)).first())]
    checked = {r.column_path: r.checked for r in found.values()}
    assert checked["manufacturer"] == raw.count() and checked["location"] == raw.filter("location is not null").count()


def test_audit_finds_values_left_as_they_were(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").limit(200).cache()
    rules = [(1, "id", "hash", None, None), (2, "manufacturer", "redact", None, "REDACTED"), (3, "location", "mask", None, "xxxx"),
             (4, "lastUpdated", "coarsen", 7, None), (5, "unitModel.Humidity.value", "noise", None, None), (6, "status", "nullify", None, None), (7, "gone", "hash", None, None)]
    policy = spark.createDataFrame([("t", *r, True) for r in rules], "target_table string, rule_id bigint, column_path string, technique string, width_ms bigint, token string, enabled boolean")
    found = {r.rule_id: (r.checked, r.violations) for r in policy_audit(raw, raw, policy, "t").collect()}
    humid = raw.filter("unitModel.Humidity.value is not null and not isnan(unitModel.Humidity.value)").count()
    assert found[1] == found[2] == (200, 200) and found[5] == (humid, humid) and humid and found[6] == (200, None) and found[7] == (None, None)
    assert found[3] == (raw.filter("location is not null").count(),) * 2 and found[4] == (200, raw.filter("lastUpdated % 7 <> 0").count())
    assert policy_audit(anonymize_readings(raw), raw, policy.filter("rule_id < 4"), "t").agg(F.sum("violations")).first()[0] == 0


def outliers(spark, values, **options):
    """values: (hours, value) of one device, made up"""
    schema = "id string, sensorType string, lastUpdated bigint, unitModel struct<AirQuality: struct<co2Level: double, unit: string>, Humidity: struct<value: double, unit: string>, LightIntensity: struct<value: double, unit: string>, Temperature: struct<value: double, unit: string>>"
    rows = [("a", "humidity", round(h * HOUR), (None, (v, None), None, None)) for h, v in values]
    return sorted((round(r.lastUpdated / HOUR, 6), r.history) for r in measurement_outliers(spark.createDataFrame(rows, schema), **options).collect())


def test_history_begins_and_ends_exactly(spark):
    steady = [(i / 10, 20.1 if i % 2 else 20.3) for i in range(12)]
    assert outliers(spark, [*steady, (72, 50.0)]) == [(72, 12)]
    assert outliers(spark, [*steady, (72.1, 50.0)]) == [(72.1, 11)]  # a value as old as the window still counts
    assert outliers(spark, [*steady, (72.3, 50.0)]) == []
    assert outliers(spark, [*steady, (1.1, 50.0)]) == [(1.1, 11)]  # others of the same time do not
    assert outliers(spark, [(h, 0.1) for h in range(30)] + [(31, 5.0)]) == []  # equal values have no deviation
    assert outliers(spark, steady * 3 + [(2, 50.0)], hours=2) == [(2, 12)]
