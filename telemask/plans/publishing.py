"""Publish the CSV feed to the reading topic, so that subscribers get each device's
readings in feed order.

With a broker, every topic partition's share is sent in order by one writer at a
time per key. Without one, a stored message log stands for the topic: its offsets
are gap-free and rise with the feed in every partition, as a broker would give them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemask.plans.ingest import write_judged_lines
from telemask.session import scratch_path
from telemask.sources.avro import encode_messages
from telemask.sources.tables import read_table
from telemask.streaming.sources import read_kafka_topic, write_kafka

FEED_ORDER = ["file_name", "line_no", "line_id"]
TOPIC = "sensors"
PARTITIONS = 6


def write_ordered_log(accepted: DataFrame, folder: str, topic: str = TOPIC, partitions: int = PARTITIONS) -> DataFrame:
    """Store accepted feed lines as a message log below the new folder ``folder``; returns
    topic, partition, offset, key, value.

    A key's hash chooses its partition. All lines are sorted by partition and feed
    order across tasks, and each task's share gets its first offset from the number
    of messages before it. So no task has to hold or sort a whole partition.
    """
    spark = accepted.sparkSession
    partition = F.pmod(F.xxhash64(F.col("id").cast("binary")), F.lit(partitions)).cast("int").alias("partition")
    ordered = accepted.select("*", partition).repartitionByRange("partition", *FEED_ORDER).sortWithinPartitions("partition", *FEED_ORDER)
    (encode_messages(ordered, keep=["partition"]).withColumn("place", F.monotonically_increasing_id())
     .withColumn("share", F.shiftright("place", 33)).write.parquet(f"{folder}/sorted"))
    messages = spark.read.parquet(f"{folder}/sorted")
    shares = messages.groupBy("partition", "share").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("partition").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select("partition", "share", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    log = messages.join(starts, ["partition", "share"]).select(
        F.lit(topic).alias("topic"), "partition", (F.col("place") + F.col("shift")).alias("offset"), "key", "value")
    log.write.parquet(f"{folder}/log")
    return spark.read.schema(log.schema).parquet(f"{folder}/log")


def publish_feed(lines: DataFrame, folder: str, bootstrap_servers: str | None = None, topic: str = TOPIC) -> DataFrame:
    """Send the readings of all accepted feed lines to ``topic`` and return the topic
    as read from its start. Judged lines stay below ``folder``, rejected ones with
    their reason. ``bootstrap_servers`` names the broker, if there is one."""
    accepted = write_judged_lines(lines, f"{folder}/lines").filter("outcome = 'accepted'")
    if bootstrap_servers is None:
        return write_ordered_log(accepted, folder, topic)
    # A key's messages are sent one after the other by one task, since a broker keeps the order of arrival.
    ordered = accepted.repartition("id").sortWithinPartitions(*FEED_ORDER)
    write_kafka(encode_messages(ordered), bootstrap_servers, topic)
    return read_kafka_topic(lines.sparkSession, bootstrap_servers, topic).select("topic", "partition", "offset", "key", "value")


def feed_topic_publish(spark: SparkSession, base_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish all feed lines."""
    return publish_feed(read_table(spark, base_dir, "csv_readings"), scratch_path(spark, "published"), bootstrap_servers)
