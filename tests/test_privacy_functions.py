"""Column functions and the policy engine on small rows built here."""

import pytest
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.functions.unit_model import flatten_readings
from telemask.operators import anonymize as A
from telemask.schema import READING_SCHEMA


def test_mask_first_token_edge_cases(spark):
    rows = [("9 Elm St, X",), ("solo",), ("",), ("a\tb",), (" lead",), ("tail ",), ("a  b",), ("a\nb c",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(P.mask_first_token("s").alias("m"))
    assert [r.m for r in df.collect()] == [
        "xxxx Elm St, X", "xxxx", "xxxx", "xxxx", "xxxx lead", "xxxx ", "xxxx  b", "xxxx c", None]


def test_coarsen_truncates_toward_zero(spark):
    df = spark.createDataFrame([(0,), (3599999,), (-1,), (3600000,), (-3600001,), (None,)], "v bigint")
    assert [r.c for r in df.select(P.coarsen("v").alias("c")).collect()] == [0, 0, 0, 3600000, -3600000, None]


def test_coarsen_nearest_rounds_halves_up(spark):
    df = spark.createDataFrame([(1799999,), (1800000,), (-1800001,), (-1800000,)], "v bigint")
    assert [r.c for r in df.select(P.coarsen_nearest("v").alias("c")).collect()] == [0, 3600000, -3600000, 0]


def test_pseudonymize_known_digest_and_null(spark):
    df = spark.createDataFrame([("sensor-1",), (None,)], "s string").select(P.pseudonymize("s").alias("h"))
    assert [r.h for r in df.collect()] == [
        "75fcce4506e2b49c935ad64e43250abe43de607c55200dc94f52c7bf2e180e4d", None]


def test_keep_last_and_separators(spark):
    df = spark.createDataFrame([("+1-555-0133-2038",), ("1234",), (None,)], "p string")
    out = df.select(P.keep_last_chars("p", 4).alias("k")).collect()
    assert [r.k for r in out] == ["************2038", "1234", None]
    df = spark.createDataFrame([("17 Foundry Ln, Caskwell, QX",), ("Warehouse",)], "a string")
    out = df.select(P.after_first_separator("a").alias("c"), P.strip_house_number("a").alias("n"),
                    P.last_chars("a", 4).alias("l")).collect()
    assert [tuple(r) for r in out] == [("Caskwell, QX", "Foundry Ln, Caskwell, QX", ", QX"),
                                       ("xxxx", "xxxx", "ouse")]


def _reading(**over):
    base = dict(id="sensor-1", serialNumber="SN-1001", sensorType="airQuality", model="M", userId="user-1",
                location="1 A St, B, C", unitModel={"AirQuality": {"co2Level": 400.0, "vocLevel": 0.2, "unit": "ppm"}},
                status="active", lastUpdated=1736171000000, batteryLevel=50.0, connectivity="online",
                manufacturer="Maker", firmwareVersion="1.0", createdAt=1736169000000, updatedAt=1736171000000)
    base.update(over)
    um = base["unitModel"]
    if um is not None:
        base["unitModel"] = {b: um.get(b) for b in ("AirQuality", "Humidity", "LightIntensity", "Motion", "Temperature")}
    return base


def test_noise_is_bounded_centred_and_independent(spark):
    df = spark.range(20000).select(F.lit(1.0).alias("v"))
    out = df.select((P.uniform_noise("v") - F.col("v")).alias("e1"), (P.uniform_noise("v") - F.col("v")).alias("e2"))
    s = out.agg(F.min("e1"), F.max("e1"), F.avg("e1"), F.avg(F.col("e1") * F.col("e2")),
                F.count_if(F.col("e1") == F.col("e2"))).first()
    assert -0.5 <= s[0] and s[1] < 0.5
    assert abs(s[2]) < 0.01
    assert abs(s[3]) < 0.01
    assert s[4] < 5


def test_default_policy_on_edge_rows(spark):
    rows = [_reading(),
            _reading(unitModel=None, manufacturer=None, location=None),
            _reading(unitModel={"AirQuality": {"co2Level": float("nan"), "vocLevel": None, "unit": "ppm"},
                                "Temperature": {"value": 20.0, "unit": "C"}})]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    out = flatten_readings(A.anonymize_readings(df)).collect()
    first, nulls, two = out
    assert first.manufacturer == "REDACTED" and nulls.manufacturer == "REDACTED"
    assert first.location == "xxxx A St, B, C" and nulls.location is None
    assert first.lastUpdated == 1736168400000
    assert abs(first.unitModel_AirQuality_co2Level - 400.0) <= 0.5
    assert nulls.unitModel_branches == ""
    assert two.unitModel_branches == "AirQuality,Temperature"
    assert two.unitModel_AirQuality_vocLevel is None
    assert two.unitModel_AirQuality_co2Level != two.unitModel_AirQuality_co2Level
    assert abs(two.unitModel_Temperature_value - 20.0) <= 0.5


def test_keyed_noise_survives_repartitioning(spark):
    rows = [_reading(id=f"sensor-{i}", lastUpdated=1736171000000 + i) for i in range(200)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    a = flatten_readings(A.anonymize_readings(df, secret="s"))
    b = flatten_readings(A.anonymize_readings(df.repartition(7), secret="s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_policy_table_drives_rules(spark):
    # Rules made up for the test: hash ids, coarsen to a day, enabled and disabled.
    policy = spark.createDataFrame(
        [(1, "sensor_readings", "id", "hash", None, None, None, None, True),
         (2, "sensor_readings", "lastUpdated", "coarsen", 86400000, None, None, None, True),
         (3, "sensor_readings", "location", "mask", None, None, "###", None, False)],
        "rule_id bigint, target_table string, column_path string, technique string, width_ms bigint, "
        "amplitude double, token string, keep_last int, enabled boolean")
    rules = A.rules_from_table(policy, "sensor_readings", READING_SCHEMA)
    assert [r.path for r in rules] == ["id", "lastUpdated"]
    out = A.apply_policy(spark.createDataFrame([_reading()], READING_SCHEMA), rules).first()
    assert out.location == "1 A St, B, C" and out.lastUpdated == 1736121600000
    with pytest.raises(ValueError):
        A.Rule("id", "rot13")


def test_records_take_defaults(spark):
    from telemask.sources.records import readings_from_records
    df = readings_from_records(spark, [{"id": "sensor-1", "unitModel": {"Humidity": {"value": 45.2, "unit": "%"}}}])
    r = df.first()
    assert (r.status, r.connectivity, r.lastUpdated, r.batteryLevel) == ("active", "online", 0, None)
    assert r.unitModel.Humidity.value == 45.2 and r.unitModel.Motion is None


def test_noise_queries_on_the_table(spark, data_root):
    import os
    from telemask.plans import privacy
    d = os.path.join(data_root, "sf0.01")
    n = privacy.add_noise(spark, d).withColumn("e", F.col("noised") - F.col("raw")).filter(~F.isnan("e"))
    s = n.agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("m"), F.min("e").alias("lo"), F.max("e").alias("hi")).first()
    assert s.n >= 10000 and abs(s.m) < 0.01 and -0.5 <= s.lo and s.hi < 0.5
    deciles = n.groupBy(F.floor((F.col("e") + 0.5) * 10).alias("k")).count().collect()
    assert len(deciles) == 10 and all(abs(r["count"] / s.n - 0.1) <= 0.01 for r in deciles)
    sc = privacy.scaled_noise(spark, d).withColumn("u", (F.col("noised") - F.col("raw")) / F.col("amplitude"))
    for r in sc.filter(~F.isnan("u")).groupBy("field").agg(F.avg("u").alias("m"), F.max(F.abs("u")).alias("x")).collect():
        assert abs(r.m) < 0.05 and r.x <= 1.0


def test_partitioned_write_moves_raw_readings_not_hashes(spark, small_dir, monkeypatch, capsys):
    from telemask.plans import privacy
    write = privacy.write_overwrite

    def explained(df, path, partition_by):
        df.explain()
        write(df, path, partition_by)

    monkeypatch.setattr(privacy, "write_overwrite", explained)
    privacy.partitioned_anonymized_write(spark, small_dir)
    plan = capsys.readouterr().out
    assert plan.index("sha2(") < plan.index("Exchange")  # later steps come first


def test_partitioned_write_reads_back_by_day_and_type(spark, small_dir, tmp_path):
    from telemask.plans import privacy
    out = str(tmp_path / "by-day")
    back = privacy.partitioned_anonymized_write(spark, small_dir, out_path=out)
    raw = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    assert back.count() == raw.count()
    days = {p.name for p in (tmp_path / "by-day").iterdir() if p.name.startswith("day=")}
    assert days == {f"day={r.day}" for r in back.select("day").distinct().collect()}
    bad = back.filter(F.col("day") != F.date_format(F.from_unixtime(F.col("lastUpdated") / 1000, "yyyy-MM-dd HH:mm:ss"),
                                                    "yyyy-MM-dd"))
    assert bad.count() == 0
