"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from acqflow.llm.shared import stored
from acqflow.operators.ordering import with_position

_CACHED_WORDS = 300_000
_CACHED_LENGTH = 64  # longer words are not remembered
# Words whose parts are found without the tokenizer's own, slower normalisation: ASCII and Western accented letters.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def _byte_letters() -> dict[int, str]:
    """Characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts for a lower-casing byte-level BPE that drops white space.

    Such a tokenizer never joins characters across a space, so the ids of a text
    are those of its words, and words seen before come from caches of bounded size.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            if len(part) > _CACHED_LENGTH:
                return self._tokens(part)
            if len(self.parts) >= _CACHED_WORDS:
                self.parts = {}
            self.parts[part] = self._tokens(part)
        return self.parts[part]

    def _tokens(self, part: str) -> bytes:
        written = part if part.isascii() else "".join(self.letters[b] for b in part.encode())
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._part, _PARTS.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        if len(self.words) >= _CACHED_WORDS:
            self.words = {}
        new = set(words).difference(self.words)
        for word in new:
            self.words[word] = self._word(word)
        ids = b"".join(map(self.words.__getitem__, words))
        for word in new:
            if len(word) > _CACHED_LENGTH:
                del self.words[word]
        return ids


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a worker process: its later tasks find it loaded, with the words seen so far."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most ``max_tokens`` token ids.

    A document is its token ids and then ``end_id``; a null text is empty. Only a
    longer document is cut. Columns: doc_id, piece (from 0), start (ids of the
    document before the piece), length, token_ids (little-endian unsigned 32-bit).
    Every row of ``docs`` gives its own pieces, repeated rows included.
    """
    names = ["doc_id", "piece", "start", "length", "token_ids"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in rows:
            out, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    out.append((doc_id, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > 1 << 24:
                    yield _batch(out, names)
                    out, size = [], 0
            yield _batch(out, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, piece int, start long, length long, token_ids binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length, longest first, each where it fits best.

    Pieces are placed by number, not one by one: sequences with the same room
    form ranges, and pieces of one length fill a range at once. Rows of the plan,
    in the order of pieces from longest to shortest: first piece, first sequence,
    pieces in each sequence, offset of the first one, length. Its size depends on the number of
    lengths, not on the number of pieces.
    """
    rooms: list[int] = []  # sorted rooms that some sequence has
    ranges: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, how many)
    plan, placed, opened = [], 0, 0

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in ranges:
                insort(rooms, room)
                ranges[room] = []
            ranges[room].append((first, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[at]
            else:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = room // length
            used = min(count, -(-left // each))
            now = min(left, used * each)
            plan.append((placed, first, each, capacity - room, length))
            full, rest = divmod(now, each)
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + used, count - used)
            placed += now
            left -= now
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in as few sequences as best fit needs.

    ``pieces`` has doc_id, piece, start and length (1 to ``capacity``); its other
    columns are kept, but for older ones of the new names. The plan comes from the number of pieces of each length
    (``capacity`` numbers at most). Sorting by length gives each piece its rank,
    and the rank its planned slot; pieces of a frequent length are spread over many tasks.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    columns = pieces.columns

    def places(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            rank = batch["_rank"].to_numpy() - 1
            first, sequence, each, offset, length = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1].T
            nth, within = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(sequence + nth),
                                              pa.array(offset + within * length)],
                                             names=[*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    order = [F.col("length").desc(), *[F.col(c) for c in columns if c != "length"]]
    return with_position(pieces, order, "_rank").mapInArrow(places, schema)
