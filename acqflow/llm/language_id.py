"""Language of texts and of the spans inside mixed texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_COST = 24.0  # log-likelihood that a change of language has to gain
_SLICE = 1 << 20  # letters scored at once
_IMPOSSIBLE = -200.0  # score of a word in a language that does not use the script

# First code points of Unicode ranges that separate scripts.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai and lao": 0x0E00, "tibetan and burmese": 0x0F00, "georgian": 0x10A0, "jamo": 0x1100,
    "ethiopic": 0x1200, "khmer and mongolian": 0x1780, "latin extended": 0x1E00, "greek extended": 0x1F00,
    "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "yi": 0xA000, "hangul": 0xAC00, "other": 0xD7B0,
}


@lru_cache(maxsize=1)
def _script_of() -> np.ndarray:
    """For each code point, 0 if it is no letter, else 1 and the number of its script."""
    script = np.searchsorted(list(SCRIPTS.values()), np.arange(0x110000), side="right")
    return np.where([chr(c).isalpha() for c in range(0x110000)], script, 0).astype(np.uint8)


def letter_features(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a text: trigram bucket of each letter, first letter of each word, script of each word.

    A letter stands for the three characters around it; anything that is no
    letter counts as a space and ends a word. No word is split between slices.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    script = _script_of()[codes]
    letter = script > 0
    codes = np.where(letter, codes, 32).astype(np.uint32)
    grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
             + codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    grams = grams[letter[1:-1]]
    begins = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    first = np.cumsum(ends - begins) - (ends - begins)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(first, first[at] + _SLICE)))
        end = first[to] if to < len(first) else len(grams)
        yield grams[first[at]:end], first[at:to] - first[at], script[begins[at:to]] - 1
        at = to


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram bucket and the scripts in use, per language."""

    languages: list[str]
    trigrams: np.ndarray  # language x bucket
    scripts: np.ndarray  # script x language: 0 where used, else the score of an impossible word

    def word_scores(self, text: str) -> np.ndarray:
        """Word x language scores of a text."""
        parts = [np.stack([np.add.reduceat(own[bucket], first) for own in self.trigrams], axis=1) + self.scripts[script]
                 for bucket, first, script in letter_features(text)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), dtype=np.float32)

    def label_words(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word when every change of language costs ``SWITCH_COST``."""
        best = int(scores.sum(axis=0, dtype=np.float64).argmax())
        ahead = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
        low = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
        if (ahead - low).max() <= SWITCH_COST / 2:
            return np.full(len(scores), best)  # no stretch in another language could pay for a change
        total = np.zeros(scores.shape[1])
        came = np.empty(scores.shape, dtype=np.int16)
        own = np.arange(scores.shape[1])
        for i, row in enumerate(scores):
            top = int(total.argmax())
            came[i] = np.where(total >= total[top] - SWITCH_COST, own, top)
            total = np.maximum(total, total[top] - SWITCH_COST) + row
        labels = np.empty(len(scores), dtype=np.int64)
        labels[-1] = total.argmax()
        for i in range(len(scores) - 1, 0, -1):
            labels[i - 1] = came[i, labels[i]]
        return labels

    def predict(self, text: str | None) -> tuple[str, float, list[dict]]:
        """Language of most words, its score, and the spans (first word, number of words, language)."""
        scores = self.word_scores(text or "" if self.languages else "")
        if not scores.size:
            return UNKNOWN, 0.0, []
        labels = self.label_words(scores)
        counts = np.bincount(labels, minlength=len(self.languages))
        main = int(counts.argmax())
        total = scores[labels == main].sum(axis=0, dtype=np.float64)
        sure = 1 / np.exp(np.clip(total - total[main], -50, 50)).sum()
        edges = np.flatnonzero(np.diff(labels, prepend=-1))
        spans = [{"first_word": a, "words": b - a, "lang": self.languages[labels[a]]}
                 for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(labels)], strict=True)]
        return self.languages[main], float(min(1.0, sure) * counts[main] / len(labels)), spans


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang); rows with a null in either are passed over.

    Tasks count trigram buckets and scripts per language; the driver gets these
    sums only, at most ``BUCKETS`` numbers for each language.
    """
    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        letters = 0

        def add_up() -> None:
            for lang, parts in waiting.items():
                sums[lang] = sums.get(lang, 0) + np.bincount(np.concatenate(parts), minlength=BUCKETS + len(SCRIPTS))
            waiting.clear()

        for batch in rows:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                for bucket, _, script in letter_features(text.as_py()):
                    waiting.setdefault(lang, []).extend((bucket, BUCKETS + script.astype(np.uint32)))
                    letters += len(bucket)
                    if letters > _SLICE:
                        add_up()
                        letters = 0
        add_up()
        for lang, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(own[used])], names=["lang", "feature", "n"])

    rows = (labelled.select("text", "lang").dropna().mapInArrow(counted, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    rare = scripts < 0.01 * scripts.sum(axis=0)
    nobody = rare.all(axis=1, keepdims=True)  # a script that no language uses tells nothing
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32).T.copy(),
                         np.where(rare & ~nobody, _IMPOSSIBLE, 0).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (text and any other columns) with lang_pred, score (0 to 1) and lang_spans.

    The script of a word narrows its languages, trigrams score them, and a change
    of language has to pay for itself, so that stray words do not count while
    real passages in another language become spans. A text that is null or has no
    letter is ``und`` with score 0. New columns replace older ones of their names.
    """
    added = {"lang_pred": "string", "score": "double",
             "lang_spans": "array<struct<first_word: long, words: long, lang: string>>"}
    docs = docs.drop(*added)
    types = [pa.string(), pa.float64(),
             pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("lang", pa.string())]))]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [model.predict(t.as_py()) for t in batch["text"]]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    schema = docs.limit(0).selectExpr("*", *[f"CAST(NULL AS {t}) AS {c}" for c, t in added.items()]).schema
    return docs.mapInArrow(batches, schema)
