"""Changes to stored tables: erasure of owners and reloading of corrected feed files."""

import uuid

import pytest
from pyspark.sql import functions as F

from telemask.functions.privacy import pseudonymize
from telemask.operators.anonymize import anonymize_readings
from telemask.plans import erasure, feed_loads
from telemask.sources.feed import accepted, normalize_feed_lines
from telemask.sources.stored import create_stored_table, location


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def stored(spark, small_dir, tmp_path):
    """An anonymized table on disk, its name and a copy of its rows read from the files."""
    table, folder = f"stored_{uuid.uuid4().hex[:8]}", str(tmp_path / "anonymized")
    anonymize_readings(spark.read.parquet(f"{small_dir}/sensor_readings.parquet")).write.parquet(folder)
    create_stored_table(spark, table, folder)
    yield table, spark.read.parquet(folder)
    spark.sql(f"DROP TABLE {table}")


def test_erasure_keeps_survivors_as_stored(spark, small_dir, tmp_path, stored):
    table, before = stored
    owners = spark.read.parquet(f"{small_dir}/owners.parquet")
    requests = erasure.withdrawn_owners(owners)
    hashes = {r[0] for r in owners.filter("consent_research = false").select(pseudonymize("user_id")).collect()}
    done = erasure.erase_owners(table, requests.union(requests.limit(1)), str(tmp_path / "first"))
    assert same(spark.table(table), before.filter(F.col("userId").isNull() | ~F.col("userId").isin(*hashes)))  # noised values too
    held = {r.userId: r["count"] for r in before.groupBy("userId").count().collect()}
    assert {r.userId: r.readings_erased for r in done.receipts.collect()} == {h: held.get(h, 0) for h in hashes}
    assert 0 < sum(held.get(h, 0) for h in hashes) < before.count() and 0 in [held.get(h, 0) for h in hashes]
    assert done.former_folder.endswith("anonymized")
    after = spark.table(table).count()
    again = erasure.erase_owners(table, requests, str(tmp_path / "second"))
    assert spark.table(table).count() == after and {r.readings_erased for r in again.receipts.collect()} == {0}


def test_a_failed_erasure_leaves_the_table_as_it_was(spark, small_dir, tmp_path, stored, monkeypatch):
    table, before = stored
    requests, was = erasure.withdrawn_owners(spark.read.parquet(f"{small_dir}/owners.parquet")), location(spark, table)

    def stops_while_writing(rows, *args):
        broken = F.when(F.rand(1) < 0.99, F.col("id")).otherwise(F.raise_error(F.lit("disk full")).cast("string"))
        return replace(rows.withColumn("id", broken), *args)

    replace = erasure.replace_stored_table
    monkeypatch.setattr(erasure, "replace_stored_table", stops_while_writing)
    with pytest.raises(Exception, match="disk full"):
        erasure.erase_owners(table, requests, str(tmp_path / "aborted"))
    assert location(spark, table) == was and same(spark.table(table), before)
    monkeypatch.undo()
    erasure.erase_owners(table, requests, str(tmp_path / "repeated"))
    assert spark.table(table).join(requests, "userId", "left_semi").count() == 0


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/csv_readings.parquet").cache()


FIXED = ["line_id", "file_name", "id", "location", "lastUpdated", "batteryLevel", "manufacturer"]


def test_a_corrected_file_without_readings_removes_its_old_ones(spark, lines, tmp_path):
    table = str(tmp_path / "loads")
    rows = lines.limit(40).withColumn("file_name", F.concat(F.lit("a b=1/"), (F.col("line_id") % 3).cast("string")))
    feed_loads.load_files(rows, table)
    first, second, third = (f"a b=1/{i}" for i in range(3))
    names = lambda: {r[0] for r in feed_loads.loaded_readings(spark, table).select("file_name").collect()}
    assert names() == {first, second, third}
    feed_loads.load_files(rows.filter(F.col("file_name") == first).withColumn("lastUpdated", F.lit("n/a")), table, without_lines=[second])
    assert names() == {third}
    assert {r[0] for r in feed_loads.rejected_lines(spark, table).filter(F.col("file_name") == first).select("reason").collect()} <= {"number", "cell_count"}
