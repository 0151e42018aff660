"""Spark session helpers shared by the command line jobs and the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "filmlake") -> SparkSession:
    """Return a session with the settings the jobs rely on.

    UTC session time, adaptive execution with partition coalescing and skew-join
    splitting, Arrow for the few pandas hand-offs, and cleanup of this
    application's own checkpoint files once nothing refers to them.  On a cluster the master and
    the shuffle partition count come from ``spark-submit``; both can be given here
    for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress write below it.  When the setting is
    missing on a local master, a fresh folder under the system temporary
    directory is chosen and kept in the Spark context, so later calls agree; on a
    cluster the setting is required, since a machine-local folder would not be
    seen by other executors.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="filmlake-checkpoint-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root or context.getCheckpointDir()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, unique per call when ``parts`` is empty."""
    root = checkpoint_root(spark)
    if not parts:
        parts = (uuid.uuid4().hex,)
    return os.path.join(root, *parts)


def reliable_checkpoint(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the materialised frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
