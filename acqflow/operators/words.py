"""Tokens and word frequencies of text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.functions.text import tokens


def tokenize(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """One row per token: id, 1-based position in the line, token text."""
    return lines.select(id_col, F.posexplode(tokens(F.col(text_col))).alias("pos", "token")) \
        .select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def word_count(texts: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences per distinct token, exact and case-sensitive.

    Partial aggregation merges each task's counts before the shuffle, so a very
    frequent word costs one row per task, not one per occurrence.
    """
    words = texts.select(F.explode(tokens(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("count"))
