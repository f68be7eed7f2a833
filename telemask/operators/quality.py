"""Data quality checks on typed readings: schema and domain validation, and
measurement ranges from the model catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemask.functions.unit_model import branch_count
from telemask.schema import BRANCHES, PRIMARY_LEAF, SENSOR_TYPES

REQUIRED = ("id", "serialNumber", "sensorType", "model", "userId", "location", "unitModel",
            "status", "lastUpdated", "connectivity", "createdAt", "updatedAt")


def validation_reason() -> Column:
    """The first rule a reading breaks, or null: 'null_field' (a required
    field is null), 'sensor_type' (not one of the five tags), 'branch' (not
    exactly one branch, or not the one the type names), 'battery' (NaN or
    outside 0-100). Case, spaces and other text values are not judged."""
    any_null = F.lit(False)
    for c in REQUIRED:
        any_null = any_null | F.col(c).isNull()
    st = F.col("sensorType")
    um = F.col("unitModel")
    named = F.lit(False)
    for name, tag, _ in BRANCHES:
        named = F.when(st == tag, um[name].isNotNull()).otherwise(named)
    b = F.col("batteryLevel")
    bad_battery = b.isNotNull() & (F.isnan(b) | (b < 0) | (b > 100))
    return (F.when(any_null, F.lit("null_field"))
            .when(~st.isin(*SENSOR_TYPES), F.lit("sensor_type"))
            .when((branch_count(um) != 1) | ~named, F.lit("branch"))
            .when(bad_battery, F.lit("battery")))


def tag_validation(readings: DataFrame) -> DataFrame:
    """Readings with a ``reason`` column (null for valid rows)."""
    return readings.withColumn("reason", validation_reason())


def primary_value() -> Column:
    """The primary measurement of a reading whose branch matches its type."""
    st = F.col("sensorType")
    um = F.col("unitModel")
    v = F.lit(None).cast("double")
    for tag, (branch, leaf) in PRIMARY_LEAF.items():
        v = F.when(st == tag, um[branch][leaf]).otherwise(v)
    return v


def model_range_check(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Readings of unknown models or with a measurement outside the model's
    published range (bounds inclusive; null bounds, null and NaN values flag
    nothing). Only non-motion readings carrying the branch their type names
    are checked."""
    st = F.col("sensorType")
    um = F.col("unitModel")
    has = F.lit(False)
    for tag, (branch, _) in PRIMARY_LEAF.items():
        has = F.when(st == tag, um[branch].isNotNull()).otherwise(has)
    rows = (readings.filter(st.isin(*PRIMARY_LEAF) & has)
            .select("id", "lastUpdated", "model", primary_value().alias("value")))
    cat = models.select(F.col("model").alias("m_model"), "range_min", "range_max")
    joined = rows.join(cat, rows["model"] == cat["m_model"], "left")
    v = F.col("value")
    usable = v.isNotNull() & ~F.isnan(v)
    reason = (F.when(F.col("m_model").isNull(), F.lit("unknown_model"))
              .when(usable & (v < F.col("range_min")), F.lit("below_range"))
              .when(usable & (v > F.col("range_max")), F.lit("above_range")))
    return (joined.select("id", "lastUpdated", "model", "value", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def normalized_email(c: Column) -> Column:
    """An e-mail address without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_owner_profiles(owners: DataFrame) -> DataFrame:
    """People registered more than once: normalized e-mail addresses shared by
    at least two owner ids, with the count and the smallest id."""
    return (owners.filter(F.col("email").isNotNull())
            .groupBy(normalized_email(F.col("email")).alias("email_norm"))
            .agg(F.count_distinct("user_id").alias("owners"), F.min("user_id").alias("first_user_id"))
            .filter(F.col("owners") >= 2))
