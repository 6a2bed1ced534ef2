"""Stretches of a text that repeat with a period, such as a phrase said over and over.

A run is a stretch of consecutive words in which words one period apart are the
same; it holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words, and no
neighbouring word continues it. Every run is found, whatever its period.

The search works at dyadic scales. At scale B each block of B words is compared
with all places 1 to 2B words (B to 2B, above the smallest scale) further on, by
a convolution that sums the squared differences of the words' numbers. A sum of
zero is an occurrence of the block, and its distance is a candidate period, which
is then extended to both sides as far as it holds. A run of period q between B
and 2B is long enough to hold a whole block and its next occurrence, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

MIN_WORDS = 24
MIN_PERIODS = 3
SMALLEST_BLOCK = 8
# Of longer blocks this many words are compared, and their windows are cut into parts of this length.
LONGEST_BLOCK = 512
PRIME = 786433  # 3 * 2**18 + 1; sums of 32 products of residues are exact in double precision
ROOT = 10  # generates all residues but zero
_COLUMNS = 32  # side of the matrices that a transform is made of
_CHUNK_WORDS = 1 << 17  # words of short texts that are searched together
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, in place; a multiple of the prime may stay as the prime itself."""
    x -= np.floor(x * (1 / PRIME)) * PRIME
    return x


@lru_cache
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Row x column table of the ``size``-th root of one to the power row * column."""
    root = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    power = [1]
    while len(power) < size:
        power.append(power[-1] * root % PRIME)
    return np.array(power, dtype=np.float64)[np.outer(np.arange(rows), np.arange(columns)) % size]


def _transformed(a: np.ndarray, size: int, inverse: bool) -> np.ndarray:
    """Number-theoretic transform of each row of ``a``, which stands for ``size`` numbers, zeros at the end left out."""
    columns = min(size, _COLUMNS)
    rows = size // columns
    if rows > 1:
        a = a.reshape(len(a), -1, columns)
        a = _reduced(np.matmul(_powers(rows, rows, a.shape[1], inverse), a))
        a = _reduced(a * _powers(size, rows, columns, inverse)).reshape(-1, columns)
    return _reduced(a @ _powers(columns, a.shape[1], columns, inverse)).reshape(-1, size)


def _first_half_back(a: np.ndarray, size: int) -> np.ndarray:
    """The first half of each row whose transform (as made above, times its size) is ``a``."""
    columns = min(size, _COLUMNS)
    rows = size // columns
    if rows == 1:
        return _reduced(a @ _powers(columns, columns, size // 2, True))
    a = _reduced(a.reshape(-1, columns) @ _powers(columns, columns, columns, True)).reshape(-1, rows, columns)
    a = _reduced(a * _powers(size, rows, columns, True))
    return _reduced(np.matmul(_powers(rows, rows // 2, rows, True), a)).reshape(-1, size // 2)


def occurrences(value: np.ndarray, squares: np.ndarray, blocks: np.ndarray, first: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances from ``first`` to ``first + length - 1`` at which a block's words come again.

    ``value`` has a residue for each word, ``squares`` the running sums of their
    squares. Sums are exact modulo the prime: no occurrence is missed, and one false one in ``PRIME`` places appears.
    """
    size = 2 * length
    scale = 2 * pow(size, -1, PRIME) % PRIME
    found = []
    for at in range(0, len(blocks), max(1, (1 << 16) // size)):
        own = blocks[at:at + max(1, (1 << 16) // size)]
        block = _reduced(sliding_window_view(value, length)[own] * scale)
        window = sliding_window_view(value, size)[own + first]
        products = _reduced(_transformed(block, size, True) * _transformed(window, size, False))
        ends = sliding_window_view(squares, length)
        energy = (ends[own + first + length] - ends[own + first] + (squares[own + length] - squares[own])[:, None])
        row, distance = np.nonzero(_reduced(energy - _first_half_back(products, size)) % PRIME == 0)
        found.append((own[row], distance + first))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


class _Extension:
    """How far words stay equal to those a distance further on, by hashes of prefixes."""

    def __init__(self, code: np.ndarray):
        self.code = code
        mixed = (code.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        self.power = np.full(len(code) + 1, _BASE)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.zeros(len(code) + 1, dtype=np.uint64)
        np.cumsum((mixed ^ (mixed >> np.uint64(29))) * self.power[:-1], out=self.sums[1:])

    def _same(self, begin: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[begin]) * self.power[distance]
                == self.sums[end + distance] - self.sums[begin + distance])

    def runs(self, at: np.ndarray, distance: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the stretches around ``at``, between ``low`` and ``high``, that have ``distance`` as a period."""
        begin, end = at.copy(), at.copy()
        last = high - distance
        for k in reversed(range(int((high - low).max(initial=1)).bit_length())):
            to = np.minimum(end + (1 << k), last)
            end = np.where(self._same(end, to, distance), to, end)
            to = np.maximum(begin - (1 << k), low)
            begin = np.where(self._same(to, begin, distance), to, begin)
        return begin, end + distance


def periodic_runs(code: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts of ``sizes`` words, given as word numbers one after another.

    Rows (begin, end, smallest period), sorted; begin and end count from the first text's first word.
    """
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    longest = int(np.max(sizes, initial=0))
    runs = np.zeros((0, 3), dtype=np.int64)
    if longest < MIN_WORDS:
        return runs
    scattered = (code.astype(np.uint64) + np.uint64(1)) * _BASE
    value = np.concatenate([(scattered >> np.uint64(32)).astype(np.int64) % PRIME, np.zeros(3 * LONGEST_BLOCK, np.int64)])
    squares = np.concatenate([[0], np.cumsum(value * value % PRIME)])
    value = value.astype(np.float64)
    extension = _Extension(code)
    block = SMALLEST_BLOCK
    while block == SMALLEST_BLOCK or MIN_PERIODS * block <= longest:
        blocks = np.arange(0, len(code), block)
        text = np.searchsorted(bounds, blocks, side="right") - 1
        # How far known runs reach from each block on; all that repeats in them is known.
        reach = np.concatenate([[0], np.maximum.accumulate(runs[:, 1])])[np.searchsorted(runs[:, 0], blocks, side="right")]
        length = min(block, LONGEST_BLOCK)
        found = []
        for first in range(1 if block == SMALLEST_BLOCK else block, 2 * block, length):
            open_ = (blocks + first + length <= bounds[text + 1]) & (reach < blocks + first + 2 * length - 1)
            at, distance = occurrences(value, squares, blocks[open_], first, length)
            own = at // block
            new = (at + distance + length <= bounds[text[own] + 1]) & (reach[own] < at + distance + length)
            found.append((at[new], distance[new], text[own[new]]))
        at, distance, text = (np.concatenate([f[k] for f in found]) for k in range(3))
        begin, end = extension.runs(at, distance, bounds[text], bounds[text + 1])
        long = end - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * distance)
        new = np.stack([begin[long], end[long], distance[long]], axis=1)
        runs = np.unique(np.concatenate([runs, new]), axis=0)
        # A multiple of a run's period gives the same stretch again, after its period.
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
        block *= 2
    return runs


def _collapsed(words: list[bytes], code: np.ndarray, runs: np.ndarray) -> bytes:
    """A text's words joined by spaces, of each run only the first period."""
    if len(runs):
        steps = np.zeros(len(code) + 1, dtype=np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 1], -1)
        code = code[np.cumsum(steps)[:-1] == 0]
    return b" ".join([words[c] for c in code.tolist()])


def _numbered(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word, a part of the text at a time so that a long one never stands as single words."""
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + (1 << 20))
        while end < len(text) and text[end] not in b"\t\n\v\f\r ":
            end += 1
        parts.append(np.array([numbers.setdefault(w, len(numbers)) for w in text[at:end].split()], dtype=np.int64))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text and any other columns) with runs and collapsed.

    ``runs`` lists (start, length, period) in words, by start, then period; words
    are separated by ASCII white space and counted from 0. ``collapsed`` is the text's words joined
    by single spaces, without what a run repeats after its first period. A null
    text has no words. New columns replace older ones of their names.
    """
    added = {"runs": "array<struct<start: long, length: long, period: long>>", "collapsed": "string"}
    docs = docs.drop(*added)
    row = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(part: pa.RecordBatch, codes: list[np.ndarray], numbers: dict[bytes, int]) -> pa.RecordBatch:
        sizes = np.array([len(c) for c in codes])
        runs, words = periodic_runs(np.concatenate(codes), sizes), list(numbers)
        listed, texts, origin = [], [], 0
        for code, at in zip(codes, np.cumsum(sizes).tolist(), strict=True):
            own = runs[np.searchsorted(runs[:, 0], origin):np.searchsorted(runs[:, 0], at)] - [origin, origin, 0]
            own = own[np.lexsort((own[:, 2], own[:, 0]))]
            listed.append([{"start": b, "length": e - b, "period": p} for b, e, p in own.tolist()])
            texts.append(_collapsed(words, code, own))
            origin = at
        return pa.RecordBatch.from_arrays(
            [*part.columns, pa.array(listed, pa.list_(row)), pa.array(texts, pa.binary()).cast(pa.string())],
            names=[*part.schema.names, *added])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            first, codes, numbers, waiting = 0, [], {}, 0
            for i, text in enumerate(batch["text"]):
                codes.append(_numbered(text.as_buffer().to_pybytes() if text.is_valid else b"", numbers))
                waiting += len(codes[-1])
                if waiting >= _CHUNK_WORDS or i == len(batch) - 1:
                    yield searched(batch.slice(first, i + 1 - first), codes, numbers)
                    first, codes, numbers, waiting = i + 1, [], {}, 0

    schema = docs.limit(0).selectExpr("*", *[f"CAST(NULL AS {t}) AS {c}" for c, t in added.items()]).schema
    return docs.mapInArrow(batches, schema)
