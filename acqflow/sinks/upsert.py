"""Insert-only upserts: new keys are appended, existing keys are never rewritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from acqflow.sinks import fs
from acqflow.sinks.partitioned import replace_partition


def insert_new_keys(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str],
                    schema: T.StructType) -> int:
    """Append the rows whose ``keys`` (null-safe) the table at ``path`` lacks.

    Each call that adds rows adds one partition ``load=<n>``; committed rows are
    never rewritten, and a call with nothing new writes nothing, so rerunning
    it changes nothing. Returns the number of rows added.
    """
    loads = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, path) if d.startswith("load=")]
    fresh = rows
    if loads:
        existing = spark.read.schema(schema).parquet(path).select(*keys)
        cond = None
        for k in keys:
            c = fresh[k].eqNullSafe(existing[k])
            cond = c if cond is None else cond & c
        fresh = fresh.join(existing, cond, "left_anti")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = fresh.count()
        if added:
            replace_partition(fresh, path, load=str(max(loads, default=-1) + 1))
        return added
    finally:
        fresh.unpersist()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not fs.list_dirs(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("load")
