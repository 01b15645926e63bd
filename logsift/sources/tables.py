"""Readers for the collector's tables.

The collector keeps three tables, stored as Parquet in one folder:

* ``access_log`` -- one row per received line: file_id, line_no, value, received_at;
* ``log_files`` -- one row per delivered file: file_id, server_id, file_name,
  compression, declared_lines, delivered_at;
* ``web_servers`` -- one row per server: server_id, server_name, site,
  utc_offset, log_format, active_from, retired_on.

``clean_log`` has the columns of ``access_log`` for an archive without malformed lines.

Readers only name the columns; projection and filters written later are
pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
CLEAN_LOG = "clean_log"
LOG_FILES = "log_files"
HOST_LABELS = "host_labels"
WEB_SERVERS = "web_servers"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_LOG)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_FILES)


def read_web_servers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEB_SERVERS)
