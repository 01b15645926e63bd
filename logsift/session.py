"""Session helpers: building a session for command-line runs and finding
durable scratch space.

Jobs that cut lineage (``DataFrame.checkpoint``) or need a folder of their
own write under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``, or under its warehouse folder where that is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(app_name: str = "logsift", master: str | None = None) -> SparkSession:
    """Session with adaptive execution on and the UI off, for batch runs."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job scratch output.

    Uses ``spark.checkpoint.dir`` when the session names one, else a folder
    in the session's warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/logsift-{purpose}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Used for small intermediate results that several outputs read, so the
    raw input is scanned once and a lost executor re-reads the checkpoint
    instead of recomputing from the raw log.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(os.path.basename(str(s.getPath().toString())) for s in fs.listStatus(hadoop_path))
