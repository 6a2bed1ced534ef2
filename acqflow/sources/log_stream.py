"""Streaming readers of the app log with a fixed schema: payload, arrival time, position.

In production the log is a Kafka topic: ``seq`` packs the partition into the high
bits and the offset into the low 40 bits, and ``arrival_ts`` is the record
timestamp. Offline, the same columns come from Parquet files dropped into a
landing folder, one micro-batch per file or per trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.sinks.fs import is_file
from acqflow.sources.tables import APP_LOG_SCHEMA

OFFSET_BITS = 40


def read_log_files(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of log files (Parquet with seq, arrival_ts, msg_key, value)."""
    reader = spark.readStream.schema(APP_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        # The file source watches folders: watch the file's folder, admit only that name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select("value", "arrival_ts", "seq")


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None,
                   min_partitions: int | None = None) -> DataFrame:
    """Stream of the log topic as (value, arrival_ts, seq). The message key is dropped.

    A topic has far fewer partitions than a large cluster has task slots;
    ``min_partitions`` (default: the session's parallelism) splits each batch's
    offset ranges into that many tasks, so payload parsing uses the whole
    cluster without a shuffle.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("minPartitions",
                      str(min_partitions or spark.sparkContext.defaultParallelism)))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_columns(reader.load())


def kafka_columns(records: DataFrame) -> DataFrame:
    """Project Kafka source rows onto the log columns."""
    seq = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS).bitwiseOR(F.col("offset"))
    return records.select(F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("arrival_ts"), seq.alias("seq"))
