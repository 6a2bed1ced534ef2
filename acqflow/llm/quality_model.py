"""A quality classifier: a factorisation machine over words, structure and metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 15
RANK = 8
SYMBOLS = b"#*$%&|<>"
# Bounds between the levels of a share; structure statistics are used by level.
LEVELS = np.array([0.0005, 0.002, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
STATISTICS = ("symbols", "capitals", "digits", "exclamations", "distinct words", "repeated neighbours",
              "repeated lines", "word length", "size", "recorded size")
FEATURES = WORD_BUCKETS + len(STATISTICS) * (len(LEVELS) + 2)
_CACHED_WORDS, _CACHED_LENGTH = 300_000, 64


class _WordCodes(dict):
    """CRC-32 of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        code = zlib.crc32(word.encode("utf-8", "replace"))
        if len(word) <= _CACHED_LENGTH:
            self[word] = code
        return code


_CODES = _WordCodes()


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: its distinct words, hashed, and the level of each statistic."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    codes = np.fromiter(map(_CODES.__getitem__, words), np.int64, len(words))
    capitals, letters = raw[65:91].sum(), raw[65:91].sum() + raw[97:123].sum()
    size, count = max(1, len(text)), max(1, len(words))
    distinct = np.unique(codes)
    shares = np.array([
        raw[list(SYMBOLS)].sum() / size, capitals / max(1, letters), raw[48:58].sum() / size, raw[33] / count,
        len(distinct) / count, (codes[1:] == codes[:-1]).sum() / count, 1 - len(set(lines)) / len(lines),
        size / count / 20, np.log2(1 + len(words)) / 20,
        -1 if n_chars is None or n_chars < 0 else np.log2(1 + n_chars) / 25,
    ])
    levels = np.where(shares < 0, len(LEVELS) + 1, np.searchsorted(LEVELS, shares))
    structure = WORD_BUCKETS + np.arange(len(STATISTICS)) * (len(LEVELS) + 2) + levels
    hashed = np.unique(distinct % WORD_BUCKETS)
    return (np.concatenate([hashed, structure]),
            np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), np.ones(len(structure))]))


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + sum w x + sum over pairs <v_i, v_j> x_i x_j)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Margins of rows that begin at ``starts``, their factor sums, and the weighted factors.

        All pairs cost no more than all features: the sum over pairs is half the
        square of the sum less the sum of the squares.
        """
        weighted = self.factors[index] * value[:, None]
        sums = np.add.reduceat(weighted, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(weighted**2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs, sums, weighted

    def score(self, text: str | None, n_chars: int | None) -> float:
        index, value = features(text, n_chars)
        weighted = self.factors[index] * value[:, None]
        margin = self.bias + self.weights[index] @ value + 0.5 * ((weighted.sum(axis=0)**2).sum() - (weighted**2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -40, 40))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 800, rate: float = 0.08,
          decay: float = 1e-4, batch: int = 64, seed: int = 7) -> FactorisationMachine:
    """Logistic loss by AdaGrad over shuffled batches; the same rows give the same model."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, RANK)))
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-2), np.full((FEATURES, RANK), 1e-2), 1e-2
    order = np.zeros(0, dtype=np.int64)
    for _ in range(steps if rows else 0):
        if len(order) < min(batch, len(rows)):
            order = random.permutation(len(rows))
        chosen, order = order[:batch], order[batch:]
        index, value = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
        sizes = np.array([len(rows[i][0]) for i in chosen])
        starts = np.cumsum(sizes) - sizes
        margin, sums, weighted = model.margin(index, value, starts)
        error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels[chosen]) / len(chosen)
        each = np.repeat(error, sizes) * value
        used, place = np.unique(index, return_inverse=True)
        step_w = np.bincount(place, each, len(used)) + decay * model.weights[used]
        pulls = each[:, None] * (np.repeat(sums, sizes, axis=0) - weighted)
        step_v = np.stack([np.bincount(place, pulls[:, k], len(used)) for k in range(RANK)], axis=1)
        step_v += decay * model.factors[used]
        seen_w[used] += step_w**2
        seen_v[used] += step_v**2
        seen_b += error.sum()**2
        model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
        model.factors[used] -= rate * step_v / np.sqrt(seen_v[used])
        model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> FactorisationMachine:
    """Learn from at most ``sample_rows`` rows of ``labels`` (doc_id, label 0 or 1), drawn by hash.

    ``docs`` has doc_id, text and n_chars. Only the features of the drawn documents
    reach the driver. Without any labelled document every score is one half.
    """
    drawn = labels.dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [features(t.as_py(), n) for t, n in zip(batch["text"], batch["n_chars"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], *(pa.array([f[k] for f in found], pa.list_(t))
                                                    for k, t in ((0, pa.int64()), (1, pa.float64())))],
                names=["doc_id", "label", "index", "value"])

    rows = (docs.select("doc_id", "text", F.col("n_chars").cast("long")).join(F.broadcast(drawn), "doc_id")
            .select("doc_id", F.col("label").cast("double"), "text", "n_chars")
            .mapInArrow(batches, "doc_id long, label double, index array<long>, value array<double>")
            .toPandas().sort_values("doc_id", kind="stable"))
    return train(list(zip(rows["index"], rows["value"], strict=True)), rows["label"].to_numpy())


def with_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text, n_chars); a null text counts as empty."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scores = [model.score(t.as_py(), n) for t, n in zip(batch["text"], batch["n_chars"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long")).mapInArrow(
        batches, "doc_id long, score double")
