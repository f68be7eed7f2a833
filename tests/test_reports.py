"""Fleet reports on the five sample readings and on odd rows built here."""


from telemask.operators import anonymize as A
from telemask.operators import reports as R
from telemask.schema import READING_SCHEMA



def _um(branch, rec):
    return {b: (rec if b == branch else None) for b in ("AirQuality", "Humidity", "LightIntensity", "Motion", "Temperature")}


def five_readings(spark):
    rows = [
        ("sensor-1", "SN-0101", "humidity", "HG-40", "user-1", "17 Linden Row, Oakfield, NW",
         _um("Humidity", {"value": 61.5, "unit": "%"}), "active", 1741095800000, 33.25, "online", "Norvik", "3.1",
         1741093800000, 1741095800000),
        ("sensor-2", "SN-0102", "airQuality", "QA-7", "user-2", "4 Abbey Walk, Ferndale, NW",
         _um("AirQuality", {"co2Level": 512.0, "vocLevel": 0.4, "unit": "ppm"}), "active", 1741095900000, None,
         "online", "Pellard", None, 1741092800000, 1741095900000),
        ("sensor-3", "SN-0103", "light", "LM-220", "user-3", "281 Birch Close, Holt, SE",
         _um("LightIntensity", {"value": 870.0, "unit": "lux"}), "active", 1741096000000, 50.0, "intermittent",
         "Osmo", "2.4", 1741094000000, 1741096000000),
        ("sensor-4", "SN-0104", "motion", "PIR-3", "user-4", "36 Mill Yard, Thorpe, SE",
         _um("Motion", {"detected": True, "timestamp": 1741096100000}), "active", 1741096100000, 81.0, "online",
         "Tarn Works", "2.0", 1741094100000, 1741096100000),
        ("sensor-5", "SN-0105", "temperature", "TH-12", "user-5", "9 Kiln Lane, Ashby, SE",
         _um("Temperature", {"value": 18.75, "unit": "C"}), "active", 1741096200000, 7.5, "offline", None, None,
         1741094200000, 1741096200000),
    ]
    return spark.createDataFrame(rows, READING_SCHEMA)


def _h(s):
    import hashlib
    return hashlib.sha256(s.encode()).hexdigest()


def test_five_readings_anonymized(spark):
    a = A.anonymize_readings(five_readings(spark)).orderBy("serialNumber").collect()
    r1 = [r for r in a if r.serialNumber == _h("SN-0101")][0]
    assert r1.id == "75fcce4506e2b49c935ad64e43250abe43de607c55200dc94f52c7bf2e180e4d"
    assert r1.userId == "c6c289e49e9c05b2145860387b73bcb18df43fb09a1e4a4a9713c76c88bb541b"
    assert all(r.manufacturer == "REDACTED" for r in a)
    assert all(r.lastUpdated == 1741093200000 for r in a)
    assert sorted(r.createdAt for r in a)[0] == 1741089600000
    motion = [r for r in a if r.unitModel.Motion is not None][0]
    assert motion.unitModel.Motion.timestamp == 1741096100000


def test_five_readings_reports(spark):
    a = A.anonymize_readings(five_readings(spark))
    batt = R.battery_stats(a).collect()
    assert [r.userId for r in batt] == sorted(_h(f"user-{i}") for i in (1, 3, 4, 5))
    assert all(r.avgBatteryLevel == r.minBatteryLevel == r.maxBatteryLevel for r in batt)
    conn = [tuple(r) for r in R.connectivity_counts(a).collect()]
    assert conn == [("intermittent", 1), ("offline", 1), ("online", 3)]
    loc = [tuple(r) for r in R.devices_by_location(a).collect()]
    assert loc == [("xxxx Abbey Walk, Ferndale, NW", 1, 1, 1), ("xxxx Birch Close, Holt, SE", 1, 1, 0),
                   ("xxxx Kiln Lane, Ashby, SE", 1, 1, 0), ("xxxx Linden Row, Oakfield, NW", 1, 1, 1),
                   ("xxxx Mill Yard, Thorpe, SE", 1, 1, 1)]
    types = [tuple(r) for r in R.devices_by_type(a).collect()]
    assert types == [(t, 1, 1) for t in ("airQuality", "humidity", "light", "motion", "temperature")]
    assert len(R.user_active_devices(a).collect()) == 5


def test_odd_rows(spark):
    base = five_readings(spark).first().asDict(recursive=True)
    rows = [dict(base), dict(base), dict(base, id=None), dict(base, location=None), dict(base, status="Active"),
            dict(base, userId="user-9", batteryLevel=None), dict(base, userId="user-8", batteryLevel=float("nan")),
            dict(base, userId="user-7", status="inactive")]
    a = A.anonymize_readings(spark.createDataFrame(rows, READING_SCHEMA))
    loc = {r.location: tuple(r)[1:] for r in R.devices_by_location(a).collect()}
    assert loc[None] == (1, 1, 1)
    assert loc["xxxx Linden Row, Oakfield, NW"] == (6, 5, 7)
    batt = {r.userId: r for r in R.battery_stats(a).collect()}
    assert _h("user-9") not in batt
    assert batt[_h("user-8")].avgBatteryLevel != batt[_h("user-8")].avgBatteryLevel
    active = {r.userId: r.activeDevices for r in R.user_active_devices(a).collect()}
    assert _h("user-7") not in active and active[_h("user-1")] == 3
    empty = a.limit(0)
    assert R.devices_by_location(empty).count() == 0


def test_report_suite_equals_single_reports(spark):
    base = five_readings(spark).first().asDict(recursive=True)
    rows = [dict(base), dict(base, id=None), dict(base, connectivity=None, batteryLevel=None),
            dict(base, userId=None, status="Active")]
    a = A.anonymize_readings(spark.createDataFrame(rows, READING_SCHEMA).unionByName(five_readings(spark)))
    split = R.reports_from_aggregate(R.fleet_report_aggregate(a))
    single = {"battery-level": R.battery_stats(a), "device-connectivity": R.connectivity_counts(a),
              "devices-by-location": R.devices_by_location(a), "devices-by-type": R.devices_by_type(a),
              "user-active-devices": R.user_active_devices(a)}
    for name, df in single.items():
        assert [tuple(r) for r in split[name].collect()] == [tuple(r) for r in df.collect()], name


def test_approximate_aggregates_stay_within_their_bounds(spark, data_root):
    import os
    from pyspark.sql import functions as F
    from telemask.plans import fleet
    d = os.path.join(data_root, "sf0.01")
    approx = fleet.approx_distinct_devices_by_location(spark, d)
    exact = fleet.distinct_devices_by_location(spark, d)
    j = approx.alias("a").join(exact.alias("e"), F.col("a.location").eqNullSafe(F.col("e.location")), "full_outer")
    rows = j.select("a.approx_devices", "e.devices", "a.readings", F.col("e.readings").alias("er")).collect()
    assert len(rows) == exact.count()
    for r in rows:
        bound = 1 if r.devices < 20 else 0.05 * r.devices
        assert abs(r.approx_devices - r.devices) <= bound and r.readings == r.er
    q = fleet.battery_quantiles_by_type(spark, d).collect()
    raw = spark.read.parquet(f"{d}/sensor_readings.parquet").filter(
        F.col("batteryLevel").isNotNull() & ~F.isnan("batteryLevel"))
    for r in q:
        vals = sorted(x.batteryLevel for x in raw.filter(F.col("sensorType").eqNullSafe(r.sensorType)).collect())
        assert len(vals) == r.n
        for p, target in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = vals.index(p) + 1
            hi = len(vals) - vals[::-1].index(p)
            assert lo - 0.01 * r.n - 1 <= target * r.n <= hi + 0.01 * r.n + 1
