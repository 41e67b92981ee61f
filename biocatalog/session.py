"""Spark session settings and the shared folder used for durable outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

T = TypeVar("T")


# Settings the jobs are tuned for; each is applied only where the cluster's
# configuration leaves it unset.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even when a later step relied on the join's
    # partitioning (the catalogs' final distinct does); the extra shuffle is
    # added only when skew is found.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "biocatalog",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE with skew-join
    splitting, UTC, no web UI).

    Settings the cluster already configures (``spark-defaults.conf``,
    ``--conf``) win; only what is unset is filled in. ``shuffle_partitions``,
    when given, is set explicitly (tests and local runs).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    configured = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not configured.contains(key):
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    one gets a fresh private folder; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="biocatalog-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_output_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def remove_output(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the calling job itself wrote, in
    whatever file system the shared folder is."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def publish_output(spark: SparkSession, staged: str, path: str) -> None:
    """Give a folder that the calling job itself wrote its final, unused name."""
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staged, path))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        remove_output(spark, staged)
        raise FileExistsError(f"{path} exists already")


def run_concurrently(calls: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions (each writes one table) from driver
    threads at once, so their jobs share the free task slots instead of
    waiting for each other; returns each call's result by name. An error in
    any call is raised after all have finished."""
    if len(calls) <= 1:
        return {name: call() for name, call in calls.items()}
    with ThreadPoolExecutor(max_workers=len(calls)) as pool:
        futures = {name: pool.submit(call) for name, call in calls.items()}
        return {name: future.result() for name, future in futures.items()}
