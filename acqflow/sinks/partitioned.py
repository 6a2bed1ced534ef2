"""Partitioned Parquet and text outputs with rerun-safe overwrite semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def partition_path(base: str, **parts: str) -> str:
    return base.rstrip("/") + "".join(f"/{k}={v}" for k, v in parts.items())


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions present.

    Rows are clustered by the partition columns first, so that each task writes few
    files; a large partition is split over several tasks by its size.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).format(fmt).options(**(options or {})).save(path))


def replace_partition(df: DataFrame, base: str, fmt: str = "parquet",
                      **parts: str) -> str:
    """Replace exactly one partition folder, even when ``df`` has no rows.

    A dynamic overwrite with no rows would leave an old partition behind; writing
    to the partition's own path removes it.
    """
    target = partition_path(base, **parts)
    df.write.mode("overwrite").format(fmt).save(target)
    return target


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned output with a declared schema, partition values as given types."""
    return spark.read.schema(schema).format(fmt).load(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage.

    For a result that several branches of one plan consume: the work behind it
    (payload parsing, say) runs once, executors lost later re-read files instead
    of recomputing, and readers still get column pruning.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
