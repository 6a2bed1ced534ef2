"""Sorting and top-k: secondary sort, global top-k and top-k per group.

Top-k per group uses ``row_number`` with a ``<= k`` filter, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle and a final one after it:
every map task forwards at most k rows per key, so a key holding a third of all
rows costs no more shuffle than any other key. Equal values keep separate
ranks, as duplicates are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqflow.functions.text import parse_int32, tokens


def split_int_pairs(lines: DataFrame) -> DataFrame:
    """Lines with ``first`` and ``second`` parsed from their first two tokens.

    ``valid`` is true when both are 32-bit integers; other lines keep nulls.
    """
    t = tokens(F.col("line"))
    first, second = parse_int32(F.get(t, 0)), parse_int32(F.get(t, 1))
    return lines.select("line_id", first.alias("first"), second.alias("second"), "line",
                        (first.isNotNull() & second.isNotNull()).alias("valid"))


def secondary_sort(lines: DataFrame) -> DataFrame:
    """Valid pair lines ordered by first, then second integer.

    ``line_id`` is a last sort key: it does not change the stated order, but it
    lets the range partitioner split long runs of equal pairs.
    """
    return (split_int_pairs(lines).filter("valid")
            .select("line_id", "first", "second", "line")
            .orderBy("first", "second", "line_id"))


def invalid_pair_lines(lines: DataFrame) -> DataFrame:
    return split_int_pairs(lines).filter(~F.col("valid")).select("line_id", "line")


def top_k(values: DataFrame, value: str, k: int = 3, rank: str = "rank") -> DataFrame:
    """The k largest values, duplicates kept, with ranks 1..k.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: each task
    keeps its own k best and only those reach the final merge.
    """
    best = values.select(value).orderBy(F.col(value).desc()).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.col(value).desc()))
                       .cast("int").alias(rank), value)


def top_k_per_group(rows: DataFrame, key: Sequence[str] | str, value: str, k: int = 3,
                    rank: str = "rank", tie_break: Sequence[Column] = ()) -> DataFrame:
    """For each key, its k highest values in descending order, ranks 1..k."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), *tie_break)
    return (rows.withColumn(rank, F.row_number().over(w).cast("int"))
            .filter(F.col(rank) <= k))


def score_lines(lines: DataFrame) -> DataFrame:
    """``key`` (first token, exact) and ``score`` (second token) of key-score lines.

    ``valid`` is false for lines without a 32-bit integer second token.
    """
    t = tokens(F.col("line"))
    score = parse_int32(F.get(t, 1))
    return lines.select("line_id", "line", F.get(t, 0).alias("key"), score.alias("score"),
                        score.isNotNull().alias("valid"))
