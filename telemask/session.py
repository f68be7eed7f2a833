"""Session settings and shared scratch locations.

Jobs that must write before they can return a result (report suites, stream
sinks, round trips) write under the shared folder the cluster names in
``spark.checkpoint.dir``: a folder every executor can reach and that survives
the loss of any one of them. It is read from the session and never guessed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "telemask",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are written for: adaptive query
    execution (partition coalescing and skew-join splitting), UTC session time,
    streaming state on disk rather than in memory, and the web UI off."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    A single-machine session (``local`` master) without the setting gets a
    fresh folder of its own, registered as its checkpoint folder; on a
    cluster the setting is required, since a machine-local folder would not
    be visible to other executors.
    """
    d = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="telemask-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    if not d:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs that write intermediate tables need a shared folder")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/telemask-{name}-{uuid.uuid4().hex[:12]}"
