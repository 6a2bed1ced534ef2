"""Mixing of sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqflow.llm.shared import SPACES, row_key, stored

SEED = "mix"


def word_count(text: str) -> Column:
    """Number of words; 0 for null and for a text without any."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that the mix should take from each source: source, source_size, target.

    ``sizes`` has source and size. Sources in code point order, null last, get
    ``weights`` (above 0) in turn and divide ``share`` times all words by weight. None gets
    more than ``most`` times its own words; what it can't take goes to the others,
    again by weight. So each target is the smaller of that bound and weight x level,
    with one level for all. Sorted by the level at which they reach their bound,
    the sources up to some place are full, which fixes the level. The sorted
    table has one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(ordered) - 1) % len(weights)]
    bound = totals.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("bound"))
    fills = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = bound.withColumn("level", level)
    # The first source that its level does not fill sets the level for itself and all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("bound"), F.struct(
        F.col("bound") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(F.least("bound", F.col("weight") * open_level), "bound")
                         .alias("target"))


def _rate() -> Column:
    """How often a source's documents are taken on average; once each where it has no words."""
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))


def _copies(rate: Column, key: Column) -> Column:
    """The whole part of ``rate``, and one more where a number drawn from ``key`` lies below its fraction."""
    drawn = F.pmod(F.xxhash64(F.lit(SEED), key), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("long")


def with_copies(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, source, size, source_size, target, copies.

    A source's documents are repeated target / source_size times: the whole part
    of that rate for every document, and once more where a number drawn from the
    hash of its id and text lies below the fraction. Reruns draw the same numbers.
    An empty or null text has size 0. A source without words has target 0, and its documents one copy each.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"),
                               row_key("doc_id", "text").alias("key")), "document-sizes")
    targets = source_targets(sizes, weights, share, most)
    return (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", _copies(_rate(), F.col("key")).alias("copies")))


def mixed(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``docs`` (doc_id, text, source and others) with every document as often as ``with_copies`` says.

    Each source's rate is stored first. Spark sees the size of that table and, unless there are
    very many sources, sends it to the documents, which then draw their copies where they are read.
    """
    targets = source_targets(docs.select("source", word_count("text").alias("size")), weights, share, most)
    rates = stored(targets.select(F.col("source").alias("source_"), _rate().alias("rate_")), "source-rates")
    copies = _copies(rates["rate_"], row_key("doc_id", "text")).cast("int")
    row = F.struct(*[docs[c] for c in docs.columns])
    return (docs.join(rates, docs["source"].eqNullSafe(rates["source_"]))
            .select(F.explode(F.array_repeat(row, copies)).alias("row")).select("row.*"))
