"""Spark session helpers and the shared workspace folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_KEY = "halyard.workspace"


def build_session(master: str = "local[*]", app: str = "halyard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster names this folder; only a local-mode session without one (a
    laptop run or a test) gets a private folder. On a cluster an unset
    folder is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="halyard-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables the jobs write, under the shared checkpoint folder.

    ``halyard.workspace`` overrides the location.
    """
    base = spark.conf.get(WORKSPACE_KEY, None)
    if not base:
        base = checkpoint_root(spark) + "/tables"
        spark.conf.set(WORKSPACE_KEY, base)
    return "/".join([base.rstrip("/"), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the workspace (one per call)."""
    return workspace(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once under the workspace, for use in several places."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any other storage error is raised,
    so that a failing store is never taken for an empty one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of what lies directly in a folder; none if it is not there."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [status.getPath().toString() for status in found]


def content_state(spark: SparkSession, path: str) -> str:
    """Text that changes when a file or folder is written anew: its size and
    time of change."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return f"{files.getContentSummary(target).getLength()} {files.getFileStatus(target).getModificationTime()}"
