"""Per-device views: deduplication, latest state, uptime, connectivity runs,
silence and battery drain.

One device may send a large share of all readings, so nothing here gathers a
device's rows into one task: per-device results are algebraic aggregates
(partial aggregation absorbs the hot key), and the one order-dependent view,
connectivity runs, is computed per (device, time bucket) and then stitched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.schema import READING_COLUMNS


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (all 15 columns equal, nested fields
    included, null equal to null and NaN to NaN) with ``copies``."""
    return readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Per device with surplus copies: readings, distinct readings, surplus."""
    per_id = (dedup_readings(readings).groupBy("id").agg(
        F.sum("copies").alias("readings"), F.count(F.lit(1)).alias("distinct_readings")))
    return (per_id.withColumn("surplus", F.col("readings") - F.col("distinct_readings"))
            .filter(F.col("surplus") > 0))


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def latest_state_key() -> Column:
    """Ordering key whose minimum is a device's latest reading: greatest
    lastUpdated, then greatest updatedAt, then the smallest (connectivity,
    status, batteryLevel, userId) ascending with nulls last (NaN above all
    numbers, as Spark orders doubles), then the state payload itself."""
    return F.struct(
        (-F.col("lastUpdated")).alias("k1"), (-F.col("updatedAt")).alias("k2"),
        *[x.alias(f"k{i}") for i, x in enumerate(
            _nulls_last(F.col("connectivity")) + _nulls_last(F.col("status"))
            + _nulls_last(F.col("batteryLevel")) + _nulls_last(F.col("userId")), start=3)],
        F.col("userId"), F.col("status"), F.col("connectivity"),
        F.col("batteryLevel"), F.col("firmwareVersion"))


STATE_COLUMNS = ("id", "readings", "first_seen", "last_seen", "userId", "status",
                 "connectivity", "batteryLevel", "firmwareVersion")


def device_state_aggregates() -> list[Column]:
    """Aggregates that build a device's state row. They are commutative and
    associative, so the same list serves a batch ``groupBy`` and a streaming
    aggregation whose state survives restarts in the checkpoint."""
    return [F.count(F.lit(1)).alias("readings"),
            F.min("lastUpdated").alias("first_seen"),
            F.max("lastUpdated").alias("last_seen"),
            F.min(latest_state_key()).alias("latest")]


def finish_device_state(agg: DataFrame) -> DataFrame:
    return agg.select("id", "readings", "first_seen", "last_seen",
                      *[F.col("latest")[c].alias(c) for c in
                        ("userId", "status", "connectivity", "batteryLevel", "firmwareVersion")])


def device_latest_state(readings: DataFrame) -> DataFrame:
    """One row per device: readings, first and last seen, and the state of its
    latest reading. Late rows never replace a newer state."""
    return finish_device_state(readings.groupBy("id").agg(*device_state_aggregates()))


def connectivity_uptime(readings: DataFrame) -> DataFrame:
    """Per device: readings with a connectivity, those exactly 'online', and the share."""
    return (readings.filter(F.col("connectivity").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("connectivity") == "online").alias("online"))
            .withColumn("uptime", F.col("online") / F.col("readings")))


def stale_devices(readings: DataFrame, silence_ms: int) -> DataFrame:
    """Devices whose last reading is more than ``silence_ms`` before the newest
    reading in the data. The newest time is a scalar subquery over the per-device
    aggregate, which Spark evaluates once and inlines as a literal."""
    last = readings.groupBy("id").agg(F.max("lastUpdated").alias("last_seen"))
    newest = last.select(F.max("last_seen")).scalar()
    return (last.filter(F.col("last_seen") < newest - F.lit(silence_ms))
            .select("id", "last_seen", (newest - F.col("last_seen")).alias("silent_ms")))


def battery_drain_rate(readings: DataFrame) -> DataFrame:
    """Least-squares slope of battery level against time in days, per device.

    Distinct (time, level) pairs of valid levels (0-100, not NaN) are fitted
    with Spark's numerically stable ``regr_slope``; ``level_now`` is the fitted
    value at the device's latest time, written around the means to avoid
    cancellation. Devices with one distinct time are left out.
    """
    b = F.col("batteryLevel")
    pairs = (readings.filter(b.isNotNull() & ~F.isnan(b) & (b >= 0) & (b <= 100))
             .select("id", "lastUpdated", "batteryLevel").distinct())
    x = F.col("lastUpdated") / F.lit(float(P.DAY_MS))
    fit = (pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lastUpdated").alias("t0"), F.max("lastUpdated").alias("t1"),
        F.regr_slope(b, x).alias("slope_per_day"),
        F.avg(b).alias("y_mean"), F.avg(x).alias("x_mean"), F.max(x).alias("x_max")))
    return (fit.filter(F.col("t0") < F.col("t1"))
            .select("id", "n", "slope_per_day",
                    (F.col("y_mean") + F.col("slope_per_day") * (F.col("x_max") - F.col("x_mean")))
                    .alias("level_now")))


def connectivity_runs(distinct_readings: DataFrame, bucket_ms: int = P.HOUR_MS) -> DataFrame:
    """Per device: readings, runs of consecutive equal connectivity (null equal
    to null), and runs that are exactly 'offline'.

    Rows are ordered by lastUpdated, updatedAt, connectivity (nulls first).
    Adjacent rows are compared inside (device, time bucket) windows, so one busy
    device is spread over many tasks; the per-bucket first and last values are
    then stitched across bucket borders over a summary that holds one row per
    bucket.
    """
    conn = F.col("connectivity")
    order = [F.col("lastUpdated"), F.col("updatedAt"), conn.asc_nulls_first()]
    rows = distinct_readings.select(
        "id", "lastUpdated", "updatedAt", "connectivity",
        F.floor(F.col("lastUpdated") / F.lit(bucket_ms)).alias("bucket"))
    w = Window.partitionBy("id", "bucket").orderBy(*order)
    prev = F.lag(conn).over(w)
    first_in_bucket = F.row_number().over(w) == 1
    change = (~first_in_bucket) & ~prev.eqNullSafe(conn)
    marked = rows.select("id", "bucket", "lastUpdated", "updatedAt", "connectivity",
                         change.alias("change"))
    sort_key = F.struct(F.col("lastUpdated"), F.col("updatedAt"), conn)
    per_bucket = marked.groupBy("id", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("change")).alias("changes"),
        F.count_if(F.col("change") & (conn == "offline")).alias("offline_starts"),
        F.min_by(conn, sort_key).alias("first_conn"),
        F.max_by(conn, sort_key).alias("last_conn"))
    wb = Window.partitionBy("id").orderBy("bucket")
    starts_run = (F.row_number().over(wb) == 1) | ~F.lag("last_conn").over(wb).eqNullSafe(F.col("first_conn"))
    stitched = per_bucket.select(
        "id", "rows", "changes", "offline_starts", "first_conn", starts_run.alias("starts_run"))
    return stitched.groupBy("id").agg(
        F.sum("rows").alias("readings"),
        (F.sum("changes") + F.count_if(F.col("starts_run"))).alias("runs"),
        (F.sum("offline_starts")
         + F.count_if(F.col("starts_run") & (F.col("first_conn") == "offline"))).alias("offline_runs"))
