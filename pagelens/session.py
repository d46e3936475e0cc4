"""Spark session helper for scripts and tests.

On a cluster, build the session from the cluster's own settings; this helper
only fills in what a local run needs and leaves everything else alone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pagelens") -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("PAGELENS_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.worker.reuse", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's stage tables, under the session's checkpoint folder.

    The cluster names its shared checkpoint folder; only when none is set (a
    local run or a test) is a private temporary folder created and set.
    """
    root = checkpoint_root(spark)
    if not root:
        root = tempfile.mkdtemp(prefix="pagelens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    path = f"{root.rstrip('/')}/pagelens/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


_made: list[str] = []


def release_work_dirs(spark: SparkSession) -> int:
    """Delete the stage folders this process created with :func:`work_dir`; returns how many.

    Frames read from those folders cannot be used afterwards. Nothing else is
    touched: only paths this process made are removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed
