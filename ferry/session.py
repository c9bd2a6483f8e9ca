"""Session helpers: a tuned session for command-line runs and shared scratch folders.

Jobs never create their own session; the caller owns it. Intermediate tables
(snapshots that several sinks read, iteration state, read-back checks) go into a
fresh folder below the shared checkpoint folder that the cluster names in
``spark.checkpoint.dir``, so that they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "ferry", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join splitting on.

    The master and the number of shuffle partitions stay as submitted unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without that setting gets a private temporary folder;
    on a cluster the setting is required, because a machine-local folder would
    vanish with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="ferry-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root, one per call."""
    return f"{checkpoint_root(spark)}/ferry/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` once as Parquet in the shared scratch area and read it back.

    Several sinks that read the returned DataFrame see one consistent snapshot and
    never recompute the upstream joins; unlike ``localCheckpoint`` the copy
    survives executor loss.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
