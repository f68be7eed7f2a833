"""Devices that fall silent: when each silence began, and whether it has ended.

A silence is a time of more than ``allowance`` between two neighbouring readings of
a device, or between its last reading and the newest one of all devices. Readings
count at their own time however late they arrive, so a late one may shorten a
silence, split it or remove it.

Time is divided into slots of one ``allowance``. No silence fits between two readings
of the same slot, so per device and slot the stream keeps just the first and the last
one. Silences are the long times from one slot's last reading to the next slot's first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemask.streaming.changes import read_newest, write_changes

DAY_MS = 86_400_000


def watch_silences(readings: DataFrame, path: str, checkpoint: str, allowance: int = DAY_MS,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep each device's first and last reading of every slot current in ``path`` (readings without id or time are ignored)."""
    time = F.col("lastUpdated")
    slot = (time - F.pmod(time, F.lit(allowance + 1))).alias("slot")
    kept = (readings.select("id", "lastUpdated").dropna().groupBy("id", slot)
            .agg(F.min("lastUpdated").alias("first_ms"), F.max("lastUpdated").alias("last_ms")))
    return write_changes(kept, path, checkpoint, trigger or {"availableNow": True})


def current_silences(spark: SparkSession, path: str, allowance: int = DAY_MS) -> DataFrame:
    """All silences known by now: id, silent_from, resumed_at (null while it lasts), silence_ms."""
    slots = read_newest(spark, path, "id", "slot")
    newest = spark.read.parquet(path).agg(F.max("last_ms")).first()[0]
    resumed = F.lead("first_ms").over(Window.partitionBy("id").orderBy("slot"))
    return (slots.select("id", F.col("last_ms").alias("silent_from"), resumed.alias("resumed_at"))
            .withColumn("silence_ms", F.coalesce("resumed_at", F.lit(newest)) - F.col("silent_from"))
            .filter(F.col("silence_ms") > allowance))
