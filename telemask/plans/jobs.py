"""Batch jobs: anonymize all readings into a Parquet table, then write the
five fleet reports from that table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telemask.functions.unit_model import flatten_readings
from telemask.operators import anonymize as A
from telemask.operators import reports as R
from telemask.plans.privacy import readings_for_row_work as readings
from telemask.plans.sql_common import MASKED_LOCATION_SQL
from telemask.schema import READING_COLUMNS
from telemask.session import scratch_path
from telemask.sources.tables import write_overwrite

REPORT_COLUMNS = ("userId", "batteryLevel", "connectivity", "id", "location", "status", "sensorType")


def anonymize_to_table(raw: DataFrame, out_path: str, secret: str | None = None) -> int:
    """Anonymize every raw reading and overwrite an unpartitioned Parquet
    folder with the result; returns the number of rows read (an observation on
    the write's own scan, so no second pass)."""
    obs = Observation()
    observed = raw.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_overwrite(A.anonymize_readings(observed, secret=secret), out_path)
    return int(obs.get["rows"])


def write_report_suite(spark: SparkSession, anonymized_path: str, out_dir: str) -> dict[str, int]:
    """Read the anonymized table once and write the five reports, each
    overwritten under ``out_dir/<report>``, in sequence; the first failure
    stops the suite. Returns the group count of each written report.

    The five reports come from one grouping-sets aggregate (one scan, one
    shuffle); that aggregate has one row per group, so it is kept cached while
    the five small sorted reports are written from it.
    """
    a = spark.read.parquet(anonymized_path).select(*REPORT_COLUMNS)
    agg = R.fleet_report_aggregate(a).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = R.reports_from_aggregate(agg)
        for name, report in reports.items():
            write_overwrite(report, f"{out_dir}/{name}")
        # Group counts of all five reports in one pass over the cached aggregate.
        counted = None
        for name, report in reports.items():
            c = report.groupBy().count().select(F.lit(name).alias("report"), "count")
            counted = c if counted is None else counted.unionByName(c)
        counts = {r["report"]: int(r["count"]) for r in counted.collect()}
    finally:
        agg.unpersist()
    return counts


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "report string, rows bigint")


def batch_anonymize_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Anonymize all raw readings into one unpartitioned Parquet folder
    (overwritten) and return the written table, flat."""
    out = out_path or scratch_path(spark, "anonymized")
    anonymize_to_table(readings(spark, base_dir), out)
    return flatten_readings(spark.read.parquet(out).select(*READING_COLUMNS))


def report_suite(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Anonymize the readings, then write the five reports from the written
    table; returns (report, rows) per report."""
    work = work_dir or scratch_path(spark, "report-suite")
    anonymize_to_table(readings(spark, base_dir), f"{work}/anonymized")
    return _counts_frame(spark, write_report_suite(spark, f"{work}/anonymized", f"{work}/reports"))


def run_main(spark: SparkSession, raw: DataFrame, work_dir: str) -> dict:
    """The main run over raw readings: write the anonymized table, then the
    five reports read from it, in sequence. Returns the run metrics: rows read
    from the input and the group count of every report."""
    rows_read = anonymize_to_table(raw, f"{work_dir}/anonymized")
    counts = write_report_suite(spark, f"{work_dir}/anonymized", f"{work_dir}/reports")
    return {"rows_read": rows_read, "reports": counts}


def anonymize_and_report(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The main run (see :func:`run_main`); returns (report, rows) per report."""
    work = work_dir or scratch_path(spark, "main-run")
    return _counts_frame(spark, run_main(spark, readings(spark, base_dir), work)["reports"])


# Reference SQL (DuckDB): the group count of each report over the anonymized table.
REPORT_GROUP_COUNTS_SQL = f"""
SELECT 'battery-level' AS report, count(DISTINCT r.userId) AS rows FROM sensor_readings r WHERE r.batteryLevel IS NOT NULL
UNION ALL SELECT 'device-connectivity', count(*) FROM (SELECT DISTINCT r.connectivity FROM sensor_readings r)
UNION ALL SELECT 'devices-by-location', count(*) FROM (SELECT DISTINCT {MASKED_LOCATION_SQL} FROM sensor_readings r)
UNION ALL SELECT 'devices-by-type', count(*) FROM (SELECT DISTINCT r.sensorType FROM sensor_readings r)
UNION ALL SELECT 'user-active-devices', count(DISTINCT r.userId) FROM sensor_readings r WHERE r.status = 'active'"""
