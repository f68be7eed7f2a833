"""Risk audits against brute force, the generator, and the offline model."""

import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from telemask.operators import risk as K
from telemask.operators.offline_model import offline_risk
from telemask.plans import analytics


def brute_generalize(rows, k):
    def gen(level, loc):
        if level == 0:
            return loc
        if level == 3 or loc is None or ", " not in loc:
            return "*"
        return loc.split(", ", 1)[1] if level == 1 else loc.rsplit(", ", 1)[1]

    cells = defaultdict(set)
    for loc, st, dev in rows:
        cells[(loc, st)].add(dev)
    settled, open_cells = {}, set(cells)
    for level in range(4):
        groups = defaultdict(set)
        for c in open_cells:
            groups[(gen(level, c[0]), c[1])] |= cells[c]
        done = {c for c in open_cells if len(groups[(gen(level, c[0]), c[1])]) >= k}
        for c in done:
            settled[c] = (level, gen(level, c[0]))
        open_cells -= done
    return settled


def test_generalization_matches_brute_force(spark):
    # Locations and devices made up for the test.
    rows = []
    for i in range(60):
        loc = [f"xxxx St{i % 7}, City{i % 3}, R{i % 2}", "xxxx", None, f"xxxx Lane, City{i % 3}, R1"][i % 4]
        rows.append((loc, ["light", "motion", None][i % 3], f"d{i % 23}"))
    df = spark.createDataFrame([(r[0], r[1], r[2], 0) for r in rows],
                               "location string, sensorType string, id string, lastUpdated bigint")
    out = {(r.id, r.sensorType, r.location, r.level) for r in K.k_anonymity_generalize(df, 3).collect()}
    settled = brute_generalize(rows, 3)
    expected = {(dev, st, settled[(loc, st)][1], settled[(loc, st)][0])
                for loc, st, dev in rows if (loc, st) in settled}
    assert out == expected


def test_hash_reversal_small_range(spark):
    def h(s):
        return hashlib.sha256(s.encode()).hexdigest()

    hashes = spark.createDataFrame([("id", h("sensor-7")), ("serialNumber", h("SN-0042")), ("userId", h("user-99")),
                                    ("userId", h("user-5000"))], "field string, hash string")
    got = {(r.field, r.recovered) for r in K.hash_reversal_audit(spark, hashes, 1000).collect()}
    assert got == {("id", "sensor-7"), ("serialNumber", "SN-0042"), ("userId", "user-99"), ("userId", None)}


def test_linkage_marks_unique_addresses(spark):
    # Profiles and readings made up for the test.
    owners = spark.createDataFrame([("user-1", "1 Oak St, A, B"), ("user-2", "2 Elm St, A, B"),
                                    ("user-3", "3 Elm St, A, B")], "user_id string, home_address string")
    h = hashlib.sha256(b"user-1").hexdigest()
    a = spark.createDataFrame([(h, "xxxx Oak St, A, B"), ("x", "xxxx Elm St, A, B")], "userId string, location string")
    got = {r.location: (r.candidates, r.linked_user_id, r.correct) for r in K.reidentification_linkage(a, owners).collect()}
    assert got["xxxx Oak St, A, B"] == (1, "user-1", True)
    assert got["xxxx Elm St, A, B"] == (2, None, False)


def test_synthetic_readings_are_reproducible(spark, small_dir):
    a = analytics.synthetic_readings(spark, small_dir, seed=7)
    b = analytics.synthetic_readings(spark, small_dir, seed=7).repartition(5)
    assert a.exceptAll(b).count() == 0
    s = a.agg(F.avg(F.col("batteryLevel").isNull().cast("int")).alias("nb"),
              F.count_if(F.col("unitModel_branches") != F.initcap(F.col("sensorType"))).alias("x"),
              F.min("unitModel_AirQuality_co2Level").alias("lo"), F.max("unitModel_AirQuality_co2Level").alias("hi")
              ).first()
    assert 0.2 < s.nb < 0.4
    assert 390 <= s.lo and s.hi <= 410


def test_offline_model_beats_chance_on_held_out_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{d}/sensor_readings.parquet")
    scored = offline_risk(raw)
    newest = raw.agg(F.max("lastUpdated")).first()[0]
    assert scored.count() == raw.filter(F.col("lastUpdated") >= newest - 259_200_000).count()
    pdf = scored.select("label", "p_offline").toPandas()
    ranks = pdf["p_offline"].rank(method="average")
    pos = pdf["label"].astype(bool)
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc >= 0.65
    assert pdf["p_offline"].between(0, 1).all()
