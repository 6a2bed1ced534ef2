"""The corpus operators applied to the standard tables.

Each job takes (spark, data_dir) and returns a DataFrame with one row per
document, page or vector; what it computes and its settings stand in its docstring.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.llm import (
    conversation_trie, embedding_neighbours, language_id, mixing, packing, periodic_runs, quality_model, quality_rules,
    secrets, simhash, suffix_dedup, url_filter,
)
from acqflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
DOCUMENT_END = 1
QUALITY_THRESHOLD = 0.3
NEAR_COSINE = 0.98
REPEAT_BYTES = 200
INDEX_BATCHES = 4
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE, MIX_MOST = 1.5, 2.0
LISTED_URLS = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
               ("org", "/fr/", "allow")]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) packed into sequences of 4096 tokens: the place and a checksum of each piece."""
    pieces = packing.token_pieces(docs, tokenizer_path(), DOCUMENT_END, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as best fit finds."""
    return packed(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints of 3-word shingles are linked by steps of at most 2 bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four folds out of five."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(docs, labels.filter(_fold(5) != 0))
    return quality_model.with_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three folds out of four."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(_fold(4) != 2))
    return language_id.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "lang_spans")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host and path, the listed rule that fits its url best, and whether it may be used."""
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    return url_filter.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), listed).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus, with sources weighed 3, 1, 2 in turn, takes of each document."""
    copies = mixing.with_copies(read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning leaves enough of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.with_quality(docs).drop("text", "clean_text")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label linked from cosine 0.98 on; the smallest id of each component is kept."""
    found = embedding_neighbours.near_vectors(read_table(spark, data_dir, "embeddings"), NEAR_COSINE)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of repeated 200-byte strings, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.without_repeats(docs, REPEAT_BYTES, INDEX_BATCHES).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Of each document (doc_id, text) the number of its periodic runs, the one with most periods, and digests.

    Of several runs with as many periods, the first to start counts, then that of the smallest period.
    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the text
    without the repeats.
    """
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.with_runs(docs.select("doc_id", "text")).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def _joined_digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which arrive in order; only the running digest is kept."""
    last, digest = None, None
    for batch in rows:
        done = []
        for *key, piece in zip(*(batch[c].to_pylist() for c in (*conversation_trie.KEY, "piece")), strict=True):
            if key != last:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, d, strict=True)) for d in done], schema=_DIGESTS)
    if last:
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, (*last, digest.hexdigest()), strict=True))], schema=_DIGESTS)


_DIGESTS = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])


def trie_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each beginning that conversations share, with its subtree's leaves and savings.

    ``ends_sha256`` covers the ids of the conversations that end there, in order and joined by commas.
    """
    nodes, ends = conversation_trie.prefix_trie(turns, conversations)
    # Ids are distinct, so a range of them is a small list, however many conversations end alike.
    ranges = ends.groupBy(*conversation_trie.KEY, F.floor(F.col("conv_id") / 1024).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("piece"))
    digests = (ranges.repartition(*conversation_trie.KEY).sortWithinPartitions(*conversation_trie.KEY, "range")
               .mapInArrow(_joined_digests, "high long, low long, ends_sha256 string"))
    return nodes.join(digests, list(conversation_trie.KEY), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "preorder")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document: counts of the patterns' spans, and all spans as text.

    Spans read ``kind:start:end``, in characters, joined by commas.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.fit(docs)).drop("text")
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = F.filter("secrets", lambda s: s["kind"] != secrets.TAGGED)
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secrets.PATTERNS],
        F.sha2(listed(own).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
