"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqflow.llm.components import connected_components
from acqflow.llm.shared import row_key, stored

BITS = 64
SEED = 42
_PIECE = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 of all word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _PIECE):
        bits = np.unpackbits(hashes[at:at + _PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, row, fingerprint long) for each row of ``docs`` (doc_id, text); ``row`` is the key of both."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "row", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), row_key("doc_id", "text").alias("row"), "text").mapInArrow(
        batches, "doc_id long, row long, fingerprint long")


def _flips(most: int) -> list[int]:
    """Signed 64-bit masks with at most ``most`` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds distinct values in ``fingerprint``. Each is sent to every
    variant within half the distance; two close ones meet at a variant between
    them. A variant can only be reached by the fingerprints of its own small
    ball, so no meeting place is large. There, one fingerprint is linked to each
    other one, which connects them as well as all pairs would.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = F.array(*[F.lit(m) for m in _flips(far)])
    sent = (prints.select("fingerprint", F.explode(masks).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
                    (F.bit_count("flip") > near).alias("outer")))
    meeting = Window.partitionBy("variant").orderBy("outer", "fingerprint")
    return (sent.withColumn("a", F.first("fingerprint").over(meeting))
            .filter((F.col("a") != F.col("fingerprint"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= max_bits))
            .select("a", F.col("fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (long), component_id, component, row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, itself included.
    Null, empty and blank texts have fingerprint 0 and are linked like any others.
    A row without doc_id is linked too; ``component_id`` is null only where no row
    of the component has one. ``component`` is the component's smallest fingerprint
    and ``row`` the key of doc_id and text. Further columns of ``docs`` are ignored.
    """
    rows = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    named = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = stored(named.join(first, "component").select("fingerprint", "component_id", "component"), "fingerprint-components")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "row")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with exactly one row of each component: the one that names it.

    Where several texts carry that doc_id, or no row of the component has one,
    the row with the smallest key stays; of equal rows, one.
    """
    named = near_duplicates(docs, shingle_words, max_bits).filter("doc_id <=> component_id")
    kept = (named.groupBy("component", "component_id", "row").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("component", "component_id").agg(F.min(F.struct("row", "rows")).alias("first"))
            .select(F.col("component_id").alias("_id"), F.col("first.row").alias("_row"), F.col("first.rows").alias("_rows")))
    rows = docs.withColumn("_key", row_key("doc_id", "text")).join(kept, F.expr("_key = _row AND doc_id <=> _id"))
    return (rows.filter("_rows = 1").unionByName(rows.filter("_rows > 1").dropDuplicates(["_key", "_id"]))
            .select(*docs.columns))
