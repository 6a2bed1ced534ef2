"""Removal of passages that occur more than once, found with a family of suffix indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.llm.shared import row_key, stored
from acqflow.llm.suffix_sampling import CHUNK_BYTES, sampled_runs, window_starts

# Passages that share a suffix and are compared in one task; more of them are compared window by window.
GROUP = 8192
RUN = "suffix long, passage long, doc long, start long, windows long, again array<long>"
PLACES = "IF(again IS NULL, 1, 1 + size(again))"


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes one after another, and where each begins; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def suffix_array(docs: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes of a batch of documents (doc, text), in the order of their hashed prefixes.

    A passage that a document repeats is one row: ``start`` is the first place, ``again`` has the others or is null.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = batch["doc"].to_numpy()
            for runs in sampled_runs(*_bytes_of(batch["text"]), length):
                key = np.stack([runs["text"], runs["suffix"], runs["passage"]])
                order = np.lexsort((runs["start"], *key))
                later = np.append(False, (np.diff(key[:, order]) == 0).all(axis=0))
                first = np.flatnonzero(~later)
                places = np.diff(np.append(first, len(order))) - 1
                again = pa.ListArray.from_arrays(np.append(0, np.cumsum(places)).astype(np.int32),
                                                 pa.array(runs["start"][order[later]]), mask=pa.array(places == 0))
                as_read = np.argsort(order[first])
                one = order[first][as_read]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[one]) for c in (runs["suffix"], runs["passage"], ids[runs["text"]], runs["start"], runs["windows"])),
                     again.take(pa.array(as_read))], names=["suffix", "passage", "doc", "start", "windows", "again"])
    return docs.select("doc", "text").mapInArrow(batches, RUN).sortWithinPartitions("suffix")


class SuffixIndex:
    """Suffix arrays of growing size: (number of batches, suffixes), largest first.

    A new batch is merged past all levels to find suffixes that start alike, and
    becomes the last level. Before the next one comes, levels of equal size merge
    into one of twice the size. So a suffix is rewritten a logarithmic number of
    times, and a scan meets a logarithmic number of levels.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.shared: list[DataFrame] = []

    def add(self, docs: DataFrame, length: int) -> DataFrame:
        """Index a batch; returns the suffixes that it shares with itself or with earlier batches."""
        self._merge_equal_levels()
        new = stored(suffix_array(docs, length), "suffix-level")
        own = new.groupBy("suffix").agg(F.sum(F.expr(PLACES)).alias("n"))
        # Each level and the new suffixes pass by each other in order, every suffix once.
        found = [own.select("suffix").hint("merge").join(level.select("suffix").distinct(), "suffix", "left_semi")
                 for _, level in self.levels]
        shared = stored(reduce(DataFrame.unionByName, found, own.filter("n > 1").select("suffix")).distinct(), "shared-suffixes")
        self.levels.append((1, new))
        self.shared.append(shared)
        return shared

    def _merge_equal_levels(self) -> None:
        size, merged = self.levels.pop() if self.levels else (0, None)
        alone = True
        while self.levels and self.levels[-1][0] == size:
            merged, size, alone = merged.unionByName(self.levels.pop()[1]), 2 * size, False
        if merged is not None:
            self.levels.append((size, merged if alone else stored(merged.sortWithinPartitions("suffix"), "suffix-level")))

    def matches(self) -> DataFrame:
        """All indexed suffixes that some other one starts like."""
        rows = reduce(DataFrame.unionByName, [level for _, level in self.levels])
        return rows.join(reduce(DataFrame.unionByName, self.shared).distinct(), "suffix", "left_semi")


def _cut_out(length: int):
    """The bytes of each run of windows, cut out of its document."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            data, offsets = _bytes_of(batch["text"])
            out: list[tuple] = []
            for doc, at, runs in zip(batch["doc"].to_pylist(), offsets.tolist(), batch["runs"], strict=False):
                for r in runs.as_py():
                    begin = at + r["start"]
                    out.append((r["suffix"], r["crowd"], doc, r["start"],
                                data[begin:begin + r["windows"] + length - 1].tobytes()))
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["suffix", "crowd", "doc", "start", "bytes"])
    return batches


def _windows(batch: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, place in the row and hash of every window of the rows' bytes."""
    found = list(window_starts(*_bytes_of(batch["bytes"].combine_chunks()), length))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate([f[k] for f in found]) for k in range(3))


def _spans(batch: pa.Table, row: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """For each row its first repeated window's start and its last one's end. All windows of a
    row hold the same suffix, so the bytes that they cover have no gap."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    last = np.append(first[1:], len(row))[:len(first)] - 1
    origin = batch["start"].to_numpy()[row[first]]
    return pa.RecordBatch.from_arrays([pa.array(batch["doc"].to_numpy()[row[first]]), pa.array(origin + place[first]),
                                       pa.array(origin + place[last] + length)], names=["doc", "start", "end"])


def _repeated_in_groups(length: int):
    """Compares passages that arrive sorted by suffix; equal windows always have the same suffix."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def compared(table: pa.Table) -> pa.RecordBatch:
            row, place, code = _windows(table, length)
            order = np.argsort(code, kind="stable")
            same = code[order][1:] == code[order][:-1]
            again = np.zeros(len(code), dtype=bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            return _spans(table, row[again], place[again], length)

        for batch in rows:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) < CHUNK_BYTES // 2:
                continue
            table = pa.Table.from_batches(waiting)
            suffix = table["suffix"].to_numpy()
            whole = int(np.searchsorted(suffix, suffix[-1]))  # the last group may go on
            if whole:
                yield compared(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
        if waiting:
            yield compared(pa.Table.from_batches(waiting))
    return batches


def _all_windows(length: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, len(batch), 1024):
                part = pa.Table.from_batches([batch.slice(at, 1024)])
                row, place, code = _windows(part, length)
                yield pa.RecordBatch.from_arrays([pa.array(part["doc"].to_numpy()[row]), pa.array(part["start"].to_numpy()[row] + place),
                                                  pa.array(code)], names=["doc", "start", "code"])
    return batches


def repeated_spans(docs: DataFrame, length: int, batches: int = 2) -> DataFrame:
    """(doc, start, end): bytes of ``docs`` (doc, text) covered by a ``length``-byte string that starts elsewhere too.

    Spans of a document may overlap. The documents go into a suffix index in
    ``batches`` parts. Where suffixes start alike, the passages around them are
    compared: those that are equal as a whole are repeated as a whole. Of the
    others, one of each kind is cut out of its text, and its windows are compared with those of its group.
    """
    index = SuffixIndex()
    for part in range(batches):
        index.add(docs.filter(F.pmod(F.xxhash64("doc"), F.lit(batches)) == part), length)
    matches = stored(index.matches(), "suffix-matches")
    kinds = stored(matches.groupBy("suffix", "passage").agg(
        F.sum(F.expr(PLACES)).alias("n"),
        F.min(F.struct("doc", "start", "windows")).alias("one")), "passages")
    places = F.explode(F.expr("IF(again IS NULL, array(start), array_append(again, start))")).alias("start")
    whole = (matches.join(kinds.filter("n > 1").select("suffix", "passage"), ["suffix", "passage"])
             .select("doc", "windows", places)
             .select("doc", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")))

    crowds = kinds.groupBy("suffix").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    runs = (kinds.join(crowds, "suffix").groupBy(F.col("one.doc").alias("doc"))
            .agg(F.collect_list(F.struct("suffix", "crowd", "one.start", "one.windows")).alias("runs")))
    cut = stored(docs.join(runs, "doc").select("doc", "text", "runs").mapInArrow(
        _cut_out(length), "suffix long, crowd long, doc long, start long, bytes binary"), "passage-bytes")
    span = "doc long, start long, end long"
    few = (cut.filter(F.col("crowd") <= GROUP).repartition("suffix").sortWithinPartitions("suffix")
           .mapInArrow(_repeated_in_groups(length), span))
    windows = cut.filter(F.col("crowd") > GROUP).mapInArrow(_all_windows(length), "doc long, start long, code long")
    again = windows.groupBy("code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("code")
    many = windows.join(again, "code").select("doc", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(few).unionByName(many)


def _without(spans: list[dict] | None, text: bytes) -> tuple[bytes, int]:
    """``text`` without its spans, and how many separate runs they make."""
    kept, at, runs, open_end = [], 0, 0, -1
    for begin, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if begin > open_end:
            runs += 1
            kept.append(text[at:begin])
        at = open_end = max(open_end, end)
    return b"".join([*kept, text[at:]]), runs


def without_repeats(docs: DataFrame, length: int = 200, batches: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and others) with kept (binary), n_bytes, n_removed and n_spans.

    ``kept`` is the text's UTF-8 bytes without each byte that a ``length``-byte string
    covers which also starts at another place of any document. Matches never
    cross documents; all are judged on the texts as given, so no occurrence stays.
    A null text counts as empty. Equal rows are copies of each other.
    """
    added = {"kept": "binary", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint"}
    docs = docs.drop(*added)
    given = docs.columns
    keyed = docs.withColumn("doc_", row_key("doc_id", "text"))
    spans = repeated_spans(keyed.select(F.col("doc_").alias("doc"), "text"), length, batches)
    spans = spans.groupBy(F.col("doc").alias("doc_")).agg(F.collect_list(F.struct("start", "end")).alias("spans_"))
    rows = keyed.join(spans, "doc_", "left").drop("doc_")

    def cut(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            out = []
            for text, own in zip(batch["text"], batch["spans_"], strict=True):
                whole = (text.as_py() or "").encode()
                kept, runs = _without(own.as_py(), whole)
                out.append((kept, len(whole), len(whole) - len(kept), runs))
            columns = [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in given), *columns], names=[*given, *added])

    schema = docs.limit(0).selectExpr("*", *[f"CAST(NULL AS {t}) AS {c}" for c, t in added.items()]).schema
    return rows.mapInArrow(cut, schema)


def valid_text(kept: str) -> Column:
    """``kept`` as text; characters that a cut went through, and replacement characters, are left out."""
    return F.translate(F.make_valid_utf8(F.col(kept).cast("string")), "\uFFFD", "")
