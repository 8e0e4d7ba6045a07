"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Spark's setting that deletes the shuffle files of a query when it ends.  It counts when a DataFrame is made.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting = threading.Lock()


def build_session(app: str = "riskline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job assumes (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it and use it for
    ``DataFrame.checkpoint``.  On a cluster it must be set; in local mode, when
    nothing is configured, a private folder is created for this session.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="riskline-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` that deletes its shuffle files once the rows are written.

    Spark otherwise keeps them until the garbage collector finds them unused, so a job of many steps
    fills disks with the shuffles of all of them.
    """
    conf = df.sparkSession.conf
    with _setting:
        before = conf.get(DROP_SHUFFLES, None)
        conf.set(DROP_SHUFFLES, "true")
        try:
            step = df.select("*")
        finally:
            conf.unset(DROP_SHUFFLES) if before is None else conf.set(DROP_SHUFFLES, before)
    return step.checkpoint()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one job's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/riskline/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source(tables_dir: str, name: str) -> str:
    """Location of one parquet table for a stream, be it a file or a folder of files.  As a pattern, since streams
    take no path of a single file."""
    return os.path.join(tables_dir, f"{{{name}.parquet}}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
