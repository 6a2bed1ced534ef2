"""Global order with 1-based positions, computed without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the data is range-partitioned and sorted once, checkpointed so that the
partition layout is fixed, and each row's position is its partition's offset
(from a tiny per-partition count table) plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqflow.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column; rows stay in that order.

    The order must be total for positions to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Persisted first so the checkpoint writes the sorted rows instead of sorting again.
    sorted_rows = df.orderBy(*order).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    ids = ordered.select("*", F.spark_partition_id().alias("_pid"),
                         F.monotonically_increasing_id().alias("_mid"))
    # One row per partition: a bounded table, safe to sort in one task and broadcast.
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    mask = (1 << _ROW_BITS) - 1
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.expr(f"_mid & {mask}") + 1).cast("long")
    return (ids.join(F.broadcast(offsets), "_pid")
            .select(pos.alias(name), *df.columns)
            .sortWithinPartitions(name))
