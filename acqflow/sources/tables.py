"""Batch readers of the Parquet tables acqflow works on.

Each reader declares the columns it needs, so Parquet scans prune every other
column and filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("phone_udid", T.StringType()),
    T.StructField("appkey", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered log messages: seq, arrival_ts, msg_key, value."""
    return spark.read.schema(APP_LOG_SCHEMA).parquet(table_path(data_dir, "app_log"))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities already credited: phone_udid, appkey, batch_id."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(data_dir, "seen_identities"))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table: ``line_id`` and ``line``."""
    return read_table(spark, data_dir, name).select("line_id", "line")


def read_interval_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left by the old interval sink: path, line_no, line."""
    return read_table(spark, data_dir, "interval_lines").select("path", "line_no", "line")
