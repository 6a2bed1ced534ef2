"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). Its result is written to the
cluster's shared folder and read back as the next stage's documents, so a lost
executor costs no finished stage. All stages but the last return the columns of
the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.llm import jobs, language_id, mixing, packing, simhash, suffix_dedup
from acqflow.llm.shared import stored
from acqflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognised language, which becomes their ``lang``; texts without letters go.

    The languages are learnt from the documents' own ``lang``. Where that is null throughout
    there is nothing to recognise: all texts with letters stay, and so does their ``lang``.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs, model)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that also occur elsewhere; documents that consist of them go."""
    cut = suffix_dedup.without_repeats(docs, jobs.REPEAT_BYTES)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(suffix_dedup.valid_text("kept"))
    return (cut.withColumn("text", text).filter(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources have their target weights."""
    return mixing.mixed(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_MOST)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of a fixed number of tokens."""
    return jobs.packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, on the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
