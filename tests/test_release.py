"""The research release against a plain selection, and its promise to hide each device among others."""

from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.plans import release
from telemask.plans.privacy import readings
from telemask.sources.tables import read_table


def test_released_readings_are_allowed_and_hidden_in_groups(spark, odd_dir, tmp_path):
    out = release.research_release_job(spark, odd_dir, k=5, out_path=str(tmp_path / "out")).cache()
    assert out.count() == spark.read.parquet(str(tmp_path / "out")).count() > 0
    groups = out.groupBy("location", "sensorType").agg(F.count_distinct("id").alias("devices"))
    assert groups.agg(F.min("devices")).first()[0] >= 5
    assert not out.filter("unitModel_Motion_timestamp % 3600000 != 0 OR lastUpdated % 3600000 != 0").count()
    agreed = {r.user_id for r in read_table(spark, odd_dir, "owners").collect() if r.consent_research}
    hashed = spark.createDataFrame([(u,) for u in agreed], "u string").select(P.pseudonymize("u").alias("userId"))
    assert not out.join(hashed, "userId", "left_anti").count()


def test_only_valid_distinct_readings_of_consenting_owners_are_eligible(spark, small_dir):
    raw, owners = readings(spark, small_dir), read_table(spark, small_dir, "owners")
    agreed = {r.user_id: r.consent_research for r in owners.collect()}
    one = raw.filter("sensorType = 'humidity' AND unitModel.Humidity IS NOT NULL AND batteryLevel BETWEEN 0 AND 100 AND location IS NOT NULL "
                     "AND connectivity IS NOT NULL").limit(1).drop("userId")
    # Owners and their answers made up for the test.
    people = spark.createDataFrame([("a", True), ("b", False), ("c", None), ("d", True), ("d", False)], "user_id string, consent_research boolean")
    sent = one.crossJoin(spark.createDataFrame([(u,) for u in ["a", "a", "b", "c", "d", "stranger", None]], "userId string"))
    assert [r.userId for r in release.eligible_readings(sent, people).collect()] == ["a"]
    assert not release.eligible_readings(sent.withColumn("batteryLevel", F.lit(101.0)), people).count()
    found = release.eligible_readings(raw, owners)
    assert found.count() == found.distinct().count() > 0 and all(agreed[r.userId] for r in found.select("userId").distinct().collect())
