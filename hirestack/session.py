"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hirestack",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE and no UI.

    On a cluster pass the master of the cluster and size ``shuffle_partitions``
    to the data (about 128-256 MB of shuffle data per partition); AQE coalesces
    small partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set up if the session lacks one.

    A cluster names a shared folder (HDFS, object store) in ``spark.checkpoint.dir``;
    only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirestack-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's working root for tables a job writes.

    The root is ``spark.hirestack.workDir`` when set, else a folder beside the
    checkpoint folder of this application. Parts name the table.
    """
    root = spark.conf.get("spark.hirestack.workDir", None)
    if not root:
        root = _checkpoint_root(spark).rstrip("/") + "-work"
        spark.conf.set("spark.hirestack.workDir", root)
    path = "/".join([root.rstrip("/"), *parts])
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the working root (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def checkpointed(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Later reads use the checkpoint alone, so Spark removes the shuffle files of this step as soon as it is written.
    """
    spark = df.sparkSession
    _checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        step = df.select("*")  # a plan takes the setting when it is made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return step.checkpoint(eager=True)


def source_key(source) -> str:
    """Short stable key of an input folder, so appended outputs of different inputs stay apart."""
    base = getattr(source, "base", None) or str(source)
    return hashlib.md5(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
