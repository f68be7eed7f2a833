"""Fleet reports over (anonymized) readings.

Every report is a declarative aggregate: Spark plans a partial (map-side)
aggregate, one hash exchange on the group key and a final aggregate, so a hot
device or owner is collapsed to one row per task before the shuffle. Counts
are ``long`` and battery statistics ``double``. Reports sort by their key
ascending, nulls first, only after aggregating.

"Devices" in the report column names means device *reports*: rows with a
non-null id, not distinct devices. Status and connectivity compare exactly
(case and spaces matter; null never matches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.schema import PRIMARY_LEAF

ACTIVE = "active"
ONLINE = "online"


def _sorted(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def _keyed(df: DataFrame, key: str, key_fn) -> DataFrame:
    return df if key_fn is None else df.withColumn(key, key_fn(F.col(key)))


def battery_stats(a: DataFrame, key_fn=None) -> DataFrame:
    """Per owner: mean, minimum and maximum battery over rows reporting one.

    NaN counts as a value and orders above every number, so a group holding
    NaN has NaN mean and maximum. Owners with only null batteries are absent.
    ``key_fn``, when given, is an injective function (such as a hash) applied
    to the owner key after aggregating, once per owner instead of per row.
    """
    out = (a.filter(F.col("batteryLevel").isNotNull())
           .groupBy("userId")
           .agg(F.avg("batteryLevel").alias("avgBatteryLevel"),
                F.min("batteryLevel").alias("minBatteryLevel"),
                F.max("batteryLevel").alias("maxBatteryLevel")))
    return _sorted(_keyed(out, "userId", key_fn), "userId")


def connectivity_counts(a: DataFrame) -> DataFrame:
    """Reports per connectivity state (a device reporting ten times counts ten)."""
    out = a.groupBy("connectivity").agg(F.count("id").alias("deviceCount"))
    return _sorted(out, "connectivity")


def devices_by_location(a: DataFrame) -> DataFrame:
    """Per (masked) location: reports, active reports and online reports.

    The three counts ignore each other, so with null ids ``activeDevices`` can
    exceed ``totalDevices``; groups without active or online rows show 0.
    """
    out = a.groupBy("location").agg(
        F.count("id").alias("totalDevices"),
        F.count_if(F.col("status") == ACTIVE).alias("activeDevices"),
        F.count_if(F.col("connectivity") == ONLINE).alias("onlineDevices"))
    return _sorted(out, "location")


def devices_by_type(a: DataFrame) -> DataFrame:
    """Per sensor type: reports and active reports."""
    out = a.groupBy("sensorType").agg(
        F.count("id").alias("totalDevices"),
        F.count_if(F.col("status") == ACTIVE).alias("activeDevices"))
    return _sorted(out, "sensorType")


def user_active_devices(a: DataFrame, key_fn=None) -> DataFrame:
    """Per owner: reports whose status is exactly 'active'. Owners without one
    are absent. ``key_fn`` is as in :func:`battery_stats`."""
    out = (a.filter(F.col("status") == ACTIVE)
           .groupBy("userId").agg(F.count("id").alias("activeDevices")))
    return _sorted(_keyed(out, "userId", key_fn), "userId")


def devices_by_location_observed(a: DataFrame) -> tuple[DataFrame, Observation]:
    """The location report plus a row-count metric of its input.

    The count is an :class:`Observation` on the scan below the aggregate, so it
    costs no extra pass; it is filled in once an action runs the report.
    """
    obs = Observation()
    observed = a.observe(obs, F.count(F.lit(1)).alias("rows"))
    return devices_by_location(observed), obs


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a sorted report, in its order."""
    return report.limit(n)


def distinct_devices_by_location(a: DataFrame) -> DataFrame:
    """Per masked location: readings, distinct devices and distinct owners."""
    return (a.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("id").alias("devices"),
        F.count_distinct("userId").alias("owners")))


def approx_distinct_devices_by_location(a: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per masked location: exact readings and a HyperLogLog++ estimate of distinct
    devices. The sketch is a fixed-size partial aggregate, so memory per group
    does not grow with the fleet."""
    return (a.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("id", rsd).alias("approx_devices")))


def battery_quantiles_by_type(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile battery per sensor type (values of
    the group, not interpolated; rank error at most n / accuracy)."""
    b = F.col("batteryLevel")
    q = F.percentile_approx(b, [0.5, 0.9], accuracy)
    return (readings.filter(b.isNotNull() & ~F.isnan(b))
            .groupBy("sensorType")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sensorType", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def _clean_battery_mean():
    b = F.col("batteryLevel")
    return F.avg(F.when(~F.isnan(b), b))


def hourly_activity(readings: DataFrame, hour_col: str = "lastUpdated") -> DataFrame:
    """Per (hour, sensor type): readings, distinct devices and mean battery
    (non-null, non-NaN). Late rows count in the hour of their own time."""
    return (readings.groupBy(P.coarsen(F.col(hour_col), P.HOUR_MS).alias("hour_ms"), "sensorType")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("id").alias("devices"),
                 _clean_battery_mean().alias("avg_battery")))


def top_devices(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with most readings, ranked by readings descending then id.

    ``counts`` has one row per id with a ``readings`` column; the top-k runs as
    a per-partition top-k plus a merge of at most k rows per partition.
    """
    top = counts.orderBy(F.col("readings").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def firmware_distribution(readings: DataFrame) -> DataFrame:
    """Per (model, firmware version): distinct devices and readings."""
    return (readings.groupBy("model", "firmwareVersion")
            .agg(F.count_distinct("id").alias("devices"), F.count(F.lit(1)).alias("readings")))


def measurement_stats_by_type(readings: DataFrame) -> DataFrame:
    """Per (sensor type, unit of its branch): count, mean, min and max of the
    primary measurement. Units are opaque text and are never converted."""
    st = F.col("sensorType")
    um = F.col("unitModel")
    value = F.lit(None).cast("double")
    unit = F.lit(None).cast("string")
    has = F.lit(False)
    for tag, (branch, leaf) in PRIMARY_LEAF.items():
        value = F.when(st == tag, um[branch][leaf]).otherwise(value)
        unit = F.when(st == tag, um[branch]["unit"]).otherwise(unit)
        has = F.when(st == tag, um[branch].isNotNull()).otherwise(has)
    rows = (readings.filter(st.isin(*PRIMARY_LEAF))
            .select(st.alias("sensorType"), unit.alias("unit"), value.alias("v"), has.alias("has"))
            .filter(F.col("has") & F.col("v").isNotNull()))
    return rows.groupBy("sensorType", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("avg"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def motion_events_hourly(a: DataFrame) -> DataFrame:
    """Per (masked location, hour): motion readings and detections, no identity."""
    motion = F.col("unitModel")["Motion"]
    return (a.filter(motion.isNotNull())
            .groupBy("location", P.coarsen(F.col("lastUpdated"), P.HOUR_MS).alias("hour_ms"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(motion["detected"]).alias("detections")))


def owner_activity_summary(readings: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner seen in readings: devices, readings, first and last activity,
    plus the service tier from the profiles (null when there is no profile).

    Readings are aggregated to one row per owner before the join, so the join
    sees two owner-sized inputs; Spark broadcasts the profile side only when its
    measured size is under the broadcast threshold.
    """
    per_user = (readings.groupBy("userId").agg(
        F.count_distinct("id").alias("devices"), F.count(F.lit(1)).alias("readings"),
        F.min("lastUpdated").alias("first_seen"), F.max("lastUpdated").alias("last_seen")))
    tiers = owners.select(F.col("user_id").alias("userId"), "tier")
    return per_user.join(tiers, "userId", "left").select(
        "userId", "devices", "readings", "first_seen", "last_seen", "tier")



REPORT_NAMES = ("battery-level", "device-connectivity", "devices-by-location",
                "devices-by-type", "user-active-devices")


def fleet_report_aggregate(a: DataFrame) -> DataFrame:
    """All five fleet reports in one aggregate over grouping sets.

    One scan of the anonymized table and one shuffle compute the groups of
    every report (owner, connectivity, location, type); ``gid`` tells the
    grouping sets apart, so a real null key stays its own group. The result
    holds one row per group of any report, which is small next to the input.
    """
    active = F.col("status") == ACTIVE
    keys = ["userId", "connectivity", "location", "sensorType"]
    return (a.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("gid"),
        F.count("id").alias("ids"),
        F.count_if(active).alias("active_rows"),
        F.count(F.when(active, F.col("id"))).alias("active_ids"),
        F.count_if(F.col("connectivity") == ONLINE).alias("online_rows"),
        F.count("batteryLevel").alias("battery_rows"),
        F.avg("batteryLevel").alias("avgBatteryLevel"),
        F.min("batteryLevel").alias("minBatteryLevel"),
        F.max("batteryLevel").alias("maxBatteryLevel")))


def reports_from_aggregate(agg: DataFrame) -> dict[str, DataFrame]:
    """Split :func:`fleet_report_aggregate` into the five sorted reports."""
    # grouping_id bits follow the column order (userId is the highest bit);
    # the grouped column has bit 0, the others bit 1.
    gid = {"userId": 0b0111, "connectivity": 0b1011, "location": 0b1101, "sensorType": 0b1110}

    def of(key: str) -> DataFrame:
        return agg.filter(F.col("gid") == gid[key])

    return {
        "battery-level": _sorted(of("userId").filter(F.col("battery_rows") > 0).select(
            "userId", "avgBatteryLevel", "minBatteryLevel", "maxBatteryLevel"), "userId"),
        "device-connectivity": _sorted(of("connectivity").select(
            "connectivity", F.col("ids").alias("deviceCount")), "connectivity"),
        "devices-by-location": _sorted(of("location").select(
            "location", F.col("ids").alias("totalDevices"), F.col("active_rows").alias("activeDevices"),
            F.col("online_rows").alias("onlineDevices")), "location"),
        "devices-by-type": _sorted(of("sensorType").select(
            "sensorType", F.col("ids").alias("totalDevices"), F.col("active_rows").alias("activeDevices")),
            "sensorType"),
        "user-active-devices": _sorted(of("userId").filter(F.col("active_rows") > 0).select(
            "userId", F.col("active_ids").alias("activeDevices")), "userId"),
    }
