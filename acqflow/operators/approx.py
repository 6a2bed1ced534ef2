"""Bounded-memory summaries from Spark's own sketches: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``rsd`` is the relative standard deviation."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: Column, probs: list[float], accuracy: int = 10_000) -> Column:
    """Approximate percentiles; rank error at most n / accuracy."""
    return F.percentile_approx(col, probs, accuracy)


def heavy_hitters(df: DataFrame, key: str, support: float, most: int, counters: int) -> DataFrame:
    """Keys with at least ``support`` of all rows: ``key`` and ``estimate``.

    One aggregate keeps up to ``counters`` counters and reports the ``most`` largest;
    at most 1 / ``support`` keys can qualify, so ``most`` has to exceed that.
    """
    found = df.agg(F.expr(f"approx_top_k({key}, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("rows"))
    top = found.select("rows", F.explode("top").alias("top"))
    return top.filter(F.col("top.count") >= F.col("rows") * support).select(
        F.col("top.item").alias("key"), F.col("top.count").alias("estimate"))
