"""Session settings and shared storage locations.

Every job in the library works in UTC and writes its tables below one shared
root folder. On a cluster that root is the folder named by
``spark.checkpoint.dir`` (it must be a shared file system such as HDFS or an
object store). Only a local session without that setting gets a private
scratch folder, made once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_TABLE_ROOT_CONF = "spark.ledgerlens.table.dir"


def build_session(
    app: str = "ledgerlens", master: str | None = None, shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings the library expects: UTC, adaptive execution, no UI.

    ``master`` is set only when given, so a cluster submission keeps its own;
    size ``shuffle_partitions`` to the cluster (adaptive execution coalesces
    small ones).
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    spark = (
        builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so that dates and clock hours are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a fresh scratch folder is made and registered; a cluster
    session without the setting is refused, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerlens jobs")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def table_root(spark: SparkSession) -> str:
    """Root folder of the tables that jobs write; defaults to a folder under the checkpoint root."""
    root = spark.conf.get(_TABLE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/tables"


def table_path(spark: SparkSession, *parts: str) -> str:
    """Fixed location of a job's output table, so that a rerun replaces it."""
    return "/".join([table_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique location below the checkpoint root (for staging and stream state)."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])
