"""Offline-risk model: how likely is a reading to report its device offline?

Training uses only readings before a time cut; the model never sees the
labels of the held-out recent readings it scores. Features are the battery
level (low batteries go offline), its absence, the sensor type, the hour of
day, and smoothed offline rates of the device and its model learned from the
training rows (target encoding). A Spark ML logistic regression is fitted on
the cluster (its gradient sums are tree-aggregated), and scoring is a plain
projection.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemask.schema import SENSOR_TYPES

HOLDOUT_MS = 259_200_000  # three days
SMOOTHING = 20.0


def offline_label() -> Column:
    return F.coalesce(F.col("connectivity") == "offline", F.lit(False))


def _rates(train: DataFrame, key: str, prior: Column, name: str) -> DataFrame:
    """Smoothed offline rate per ``key`` value from training rows."""
    return (train.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("double")).alias("k"))
            .select(key, ((F.col("k") + F.lit(SMOOTHING) * prior) / (F.col("n") + F.lit(SMOOTHING))).alias(name)))


def _features(df: DataFrame, device_rates: DataFrame, model_rates: DataFrame, prior: Column) -> DataFrame:
    b = F.col("batteryLevel")
    valid = b.isNotNull() & ~F.isnan(b)
    types = [F.coalesce(F.col("sensorType") == t, F.lit(False)).cast("double").alias(f"type_{t}")
             for t in SENSOR_TYPES]
    return (df.join(device_rates, "id", "left").join(model_rates, "model", "left")
            .select("id", "lastUpdated", "label",
                    F.when(valid, b / 100.0).otherwise(F.lit(0.5)).alias("battery"),
                    (~valid).cast("double").alias("battery_missing"),
                    F.when(valid & (b < 10), 1.0).otherwise(0.0).alias("battery_low"),
                    (F.floor(F.pmod(F.col("lastUpdated"), F.lit(86_400_000)) / 3_600_000) / 23.0).alias("hour"),
                    F.coalesce("device_rate", prior).alias("device_rate"),
                    F.coalesce("model_rate", prior).alias("model_rate"), *types))


FEATURES = ["battery", "battery_missing", "battery_low", "hour", "device_rate", "model_rate"] + [
    f"type_{t}" for t in SENSOR_TYPES]


def offline_risk(readings: DataFrame, holdout_ms: int = HOLDOUT_MS) -> DataFrame:
    """Train on readings older than ``holdout_ms`` before the newest reading
    and score the rest: id, lastUpdated, label, p_offline.

    Scoring applies the fitted weights as a built-in expression (a logistic
    of a weighted sum), so it runs in generated code without a UDF and
    without shipping the model object to tasks.
    """
    base = readings.select("id", "lastUpdated", "model", "sensorType", "batteryLevel",
                           offline_label().alias("label"))
    newest = base.select(F.max("lastUpdated")).scalar()
    cut = newest - F.lit(holdout_ms)
    train = base.filter(F.col("lastUpdated") < cut)
    held = base.filter(F.col("lastUpdated") >= cut)
    prior = train.select(F.avg(F.col("label").cast("double"))).scalar()
    device_rates = _rates(train, "id", prior, "device_rate")
    model_rates = _rates(train, "model", prior, "model_rate")
    train_f = (VectorAssembler(inputCols=FEATURES, outputCol="features")
               .transform(_features(train, device_rates, model_rates, prior))
               .select("features", F.col("label").cast("double").alias("label_d")))
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=50, regParam=0.001)
    fitted = lr.fit(train_f)
    weights = fitted.coefficients.toArray().tolist()
    margin = F.lit(float(fitted.intercept))
    for name, w in zip(FEATURES, weights):
        margin = margin + F.col(name) * F.lit(float(w))
    scored = _features(held, device_rates, model_rates, prior)
    return scored.select("id", "lastUpdated", "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p_offline"))
