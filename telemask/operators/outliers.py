"""Measurements far from what the same device reported over the hours before.

The history of a value is a time window that moves with it. Rather than looking at
every history anew, a device's time is cut into hours, and a history is put together
from three parts: the earlier values of its own hour, the full hours before, and
the end of the hour in which it begins. The parts come from running and hourly
aggregates. So the cost grows with the number of readings, and a busy device is
spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemask.functions.privacy import HOUR_MS
from telemask.operators.quality import primary_value
from telemask.schema import PRIMARY_LEAF

SERIES = ["id", "sensorType", "unit"]


def measured_values(readings: DataFrame) -> DataFrame:
    """Distinct (id, sensorType, unit, lastUpdated, value) of all readings with a usable measurement."""
    unit = F.lit(None).cast("string")
    for tag, (branch, _) in PRIMARY_LEAF.items():
        unit = F.when(F.col("sensorType") == tag, F.col("unitModel")[branch]["unit"]).otherwise(unit)
    return (readings.select("id", "sensorType", unit.alias("unit"), "lastUpdated", primary_value().alias("value"))
            .filter("value is not null and not isnan(value)").distinct())


def _part(value: Column, frame) -> Column:
    """Count, mean, sum of squared distances from it, least and greatest of the values in a frame."""
    n = F.count(value).over(frame)
    return F.struct(n.alias("n"), F.avg(value).over(frame).alias("mean"), (F.var_pop(value).over(frame) * n).alias("squares"),
                    F.min(value).over(frame).alias("least"), F.max(value).over(frame).alias("most"))


def _full_hours(values: DataFrame, hours: int) -> DataFrame:
    """For every hour of a series with values, one part for all of the ``hours - 1`` hours before it."""
    hourly = values.groupBy(*SERIES, "hour").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("squares"),
                                                 F.min("value").alias("least"), F.max("value").alias("most"))
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("hour").rangeBetween(1 - hours, -1)
    off = F.col("mean") - F.col("centre")  # small numbers, so that their squares stay exact enough
    n, distance = F.sum("n").over(before), F.sum(F.col("n") * off).over(before)
    squares = F.sum(F.col("squares") + F.col("n") * off * off).over(before) - distance * distance / n
    return hourly.withColumn("centre", F.avg("mean").over(series)).select(
        *SERIES, "hour", F.struct(n.alias("n"), (F.col("centre") + distance / n).alias("mean"), squares.alias("squares"),
                                  F.min("least").over(before).alias("least"), F.max("most").over(before).alias("most")).alias("full"))


def measurement_outliers(readings: DataFrame, hours: int = 72, least_history: int = 10, limit: float = 3.0) -> DataFrame:
    """Values more than ``limit`` standard deviations from the mean of their history: all values of the same
    device, type and unit from ``hours`` (2 or more) before until just before them. Histories of fewer than
    ``least_history`` values, or of equal ones, flag nothing. Late readings count at their own time."""
    hour = F.floor(F.col("time") / HOUR_MS)
    values = measured_values(readings).withColumn("time", F.col("lastUpdated")).withColumn("hour", hour)
    # Values on their way out of the window, at the time when they leave it.
    leaving = values.select(*SERIES, (F.col("time") + hours * HOUR_MS).alias("time"), F.col("value").alias("old")).withColumn("hour", hour)
    rows = (values.unionByName(leaving, allowMissingColumns=True)
            .unionByName(_full_hours(values, hours), allowMissingColumns=True))
    within = Window.partitionBy(*SERIES, "hour")
    parts = rows.select("*", _part(F.col("value"), within.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)).alias("own"),
                        _part(F.col("old"), within.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, 0)).alias("first"),
                        F.first("full", ignorenulls=True).over(within).alias("between")).filter("value is not null")
    names = ("own", "first", "between")
    total = lambda f: sum((F.coalesce(f(F.col(name)), F.lit(0)) for name in names), F.lit(0))
    summed = (parts.withColumn("history", total(lambda p: p["n"]).cast("bigint")).filter(F.col("history") >= least_history)
              .withColumn("mean", total(lambda p: p["n"] * p["mean"]) / F.col("history"))
              .withColumn("squares", total(lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))))
    differ = F.least(*[F.col(n)["least"] for n in names]) < F.greatest(*[F.col(n)["most"] for n in names])
    return (summed.filter(differ).withColumn("deviation", (F.col("value") - F.col("mean")) / F.sqrt(F.col("squares") / (F.col("history") - 1)))
            .filter(F.abs("deviation") > limit).select(*SERIES, "lastUpdated", "value", "history", "mean", "deviation"))
