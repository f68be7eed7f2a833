"""Synthetic readings for load tests and demos.

Every value is drawn from a keyed hash of (seed, row, field), so the rows are
the same for the same arguments on any cluster size or partitioning, and the
generator scales with ``spark.range``. Value ranges and null rates are those
of the reading feed's test generator: air quality CO2 390-410 and VOC 0.1-0.3, humidity
40-70, light 800-2000 lumens, temperature 15-30 C, battery null 30% of the
time, manufacturer null 25%, firmware null 30%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from telemask.functions.privacy import keyed_uniform
from telemask.schema import BRANCHES, READING_COLUMNS


# Example street addresses for generated devices (invented).
ADDRESSES = (
    "12 Harbor St, Millbrook, ST",
    "407 Cedar Ave, Lakeside, ST",
    "88 Quarry Rd, Stonefield, ST",
    "1503 Orchard Ln, Brightwater, ST",
)
CONNECTIVITY = ("online", "offline", "intermittent")


def _u(seed: int, field: str) -> Column:
    return keyed_uniform(str(seed), field, F.col("row"))


def _pick(seed: int, field: str, options: tuple[str, ...]) -> Column:
    idx = F.floor(_u(seed, field) * len(options)).cast("int")
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx + 1)


def _between(seed: int, field: str, lo: float, hi: float, digits: int) -> Column:
    return F.round(F.lit(lo) + _u(seed, field) * F.lit(hi - lo), digits)


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 in the order of ``key``: within each
    range of keys, plus the number of rows in the ranges before."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, key).withColumn("__range", F.spark_partition_id())
    before = ranged.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(
        Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(key)) - 1
    return ranged.withColumn(name, place).join(before, "__range").withColumn(
        name, (F.col(name) + F.col("__before")).cast("int")).drop("__range", "__before")


def synthetic_readings(spark: SparkSession, n: int, seed: int, now_ms: int, models: DataFrame) -> DataFrame:
    """``n`` readings (rows 1..n) with one branch each, the one its type names,
    and a model drawn from the ``models`` catalogue (its manufacturer kept
    unless drawn null)."""
    n_models = models.count()
    cat = numbered(models.select("model", F.col("manufacturer").alias("cat_manufacturer")), "model", "model_idx")
    now = F.lit(now_ms).cast("bigint")
    base = spark.range(1, n + 1).withColumnRenamed("id", "row")
    sensor_type = _pick(seed, "sensorType", tuple(tag for _, tag, _ in BRANCHES))
    leaves = {
        "AirQuality": F.struct(_between(seed, "co2Level", 390, 410, 1).alias("co2Level"),
                               _between(seed, "vocLevel", 0.1, 0.3, 2).alias("vocLevel"),
                               F.lit("ppm").alias("unit")),
        "Humidity": F.struct(_between(seed, "humidity", 40, 70, 1).alias("value"), F.lit("%").alias("unit")),
        "LightIntensity": F.struct(_between(seed, "light", 800, 2000, 1).alias("value"),
                                   F.lit("lumens").alias("unit")),
        "Motion": F.struct((_u(seed, "detected") < 0.5).alias("detected"),
                           (now - F.floor(_u(seed, "motionTs") * 10_000_000).cast("bigint")).alias("timestamp")),
        "Temperature": F.struct(_between(seed, "temperature", 15, 30, 1).alias("value"), F.lit("C").alias("unit")),
    }
    st = F.col("sensorType")
    um = F.struct(*[F.when(st == tag, leaves[name]).alias(name) for name, tag, _ in BRANCHES])
    row = F.col("row")
    serial = F.when(row < 1000, F.lpad(row.cast("string"), 4, "0")).otherwise(row.cast("string"))
    drawn = base.select(
        "row",
        F.concat(F.lit("sensor-"), row.cast("string")).alias("id"),
        F.concat(F.lit("SN-"), serial).alias("serialNumber"),
        sensor_type.alias("sensorType"),
        F.floor(_u(seed, "model") * n_models).cast("int").alias("model_idx"),
        F.concat(F.lit("user-"), row.cast("string")).alias("userId"),
        _pick(seed, "location", ADDRESSES).alias("location"),
        F.lit("active").alias("status"),
        (now - F.floor(_u(seed, "lastUpdated") * 5_000_000).cast("bigint")).alias("lastUpdated"),
        F.when(_u(seed, "batteryNull") >= 0.3, _between(seed, "battery", 0, 100, 1)).alias("batteryLevel"),
        _pick(seed, "connectivity", CONNECTIVITY).alias("connectivity"),
        (_u(seed, "manufacturerNull") < 0.25).alias("no_manufacturer"),
        F.when(_u(seed, "firmwareNull") >= 0.3, F.concat(
            (F.floor(_u(seed, "fwMajor") * 3) + 1).cast("string"), F.lit("."),
            F.floor(_u(seed, "fwMinor") * 10).cast("string"))).alias("firmwareVersion"),
        (now - 5_000_000 - F.floor(_u(seed, "createdAt") * 5_000_000).cast("bigint")).alias("createdAt"),
        (now - F.floor(_u(seed, "updatedAt") * 1_000_000).cast("bigint")).alias("updatedAt"))
    joined = drawn.join(cat, "model_idx", "left")
    out = joined.withColumn("unitModel", um).withColumn(
        "manufacturer", F.when(~F.col("no_manufacturer"), F.col("cat_manufacturer")))
    return out.select("row", *READING_COLUMNS)
