"""Secrets in texts: fixed patterns, and a conditional random field that learns from what they find."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.llm.shared import stored

# Kinds of spans in the order in which they are listed, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
TAGGED = "tagged"
# What a text must hold for any pattern to fit; most texts are passed over by this.
_MAYBE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"
TOKEN = re.compile(r"\S+")
AROUND = "\"'`,;:.!?()[]{}<>*#$%&|="  # marks that a token may carry on either side
_SECRET = re.compile(r"[\w+/](?:[\w+/.-]*[\w+/-])?=*")
_LETTERS = re.compile(r"[^\W\d_]*")

OUTSIDE, BEGIN, INSIDE = range(3)
WORDS = 1 << 12  # buckets of hashed words
LEVELS = 12
# A token's features: its word, length, kinds of characters, and how evenly these are mixed and used.
OWN = 5
FEATURES = WORDS + 16 + 32 + 2 * 16
# The same features tell something else for the token before, the last word before, and the token after.
ROLES = ("own", "before", "word", "after")
FILE = 3  # shares of code symbols and of digits in the text, and its size
SIZE = len(ROLES) * FEATURES + FILE * LEVELS
WINDOW = 24  # tokens of a training example
CAUTION = 2.0  # log-odds that a token's labels have to gain before they count as a secret
CLEAN_SHARE = 64  # one in so many texts without secrets serves as an example of such
_SLICE = 1 << 20  # characters that are tagged at a time
_CACHED_TOKENS, _CACHED_LENGTH = 300_000, 64
_PLAIN = 24  # letters of a word that are told apart
_MULTIPLIERS = (np.uint32(0x9E3779B1) * (2 * np.arange(_PLAIN, dtype=np.uint32) + 1)) ** np.uint32(3)


def _shape(token: str) -> tuple[int, int, int]:
    """Which kinds of characters a token has, how often they change, and how many different ones there are."""
    kind = "".join("d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else "=" if c in "=:" else "s" for c in token)
    changes = sum(a != b for a, b in zip(kind, kind[1:], strict=False))
    return (sum(1 << i for i, k in enumerate("dlu=s") if k in kind), 1 + min(14, 16 * changes // max(1, len(kind))),
            1 + min(14, 16 * len(set(token)) // max(1, min(len(token), 64))))


def token_features(tokens: list[str]) -> np.ndarray:
    """Token x feature numbers. Marks around a token don't count; its word is its first letters, in lower case."""
    length = np.fromiter(map(len, tokens), np.int64, len(tokens))
    core = np.strings.strip(np.array(tokens, dtype=f"U{_PLAIN}"), AROUND).astype(f"U{_PLAIN}")
    kinds = np.where(np.strings.islower(core), 2, np.where(np.strings.isupper(core), 4, 6))
    features = np.stack([0 * kinds, np.minimum(15, np.log2(length + 1) * 2), kinds, 0 * kinds, 0 * kinds], axis=1).astype(np.int64)
    for i in np.flatnonzero(~np.strings.isalpha(core) | (length >= _PLAIN)).tolist():
        whole = tokens[i].strip(AROUND)
        core[i] = _LETTERS.match(whole)[0][:_PLAIN]
        features[i, 2:] = _shape(whole)
    letters = np.strings.lower(core).astype(f"U{_PLAIN}").view(np.uint32).reshape(-1, _PLAIN)
    features[:, 0] = (letters * _MULTIPLIERS).sum(axis=1, dtype=np.uint32) >> np.uint32(20)
    return features + [0, WORDS, WORDS + 16, WORDS + 48, WORDS + 64]


def file_features(text: str) -> np.ndarray:
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    shares = (counts[list(b"{}[]();=<>")].sum() / size, counts[48:58].sum() / size)
    levels = [min(LEVELS - 1, int(s * 1000).bit_length()) for s in shares] + [min(LEVELS - 1, size.bit_length() // 2)]
    return len(ROLES) * FEATURES + np.arange(FILE) * LEVELS + levels


def pattern_spans(text: str) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, start of the secret, its end) of all patterns, by start, then kind as listed."""
    found = [(m.start(), order, kind, m) for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, *m.span(), *m.span(PATTERNS[kind][1])) for _, _, kind, m in sorted(found, key=lambda f: f[:2])]


def _is_word(features: np.ndarray) -> np.ndarray:
    """Whether tokens have a letter or digit."""
    return (features[:, 2] - WORDS - 16) % 8 > 0


def _neighbours(is_word: np.ndarray) -> np.ndarray:
    """For each token the place of the last word before it, -1 if there is none."""
    last = np.maximum.accumulate(np.where(is_word, np.arange(len(is_word)), -1))
    return np.append(-1, last[:-1])


def _with_neighbours(features: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Token x feature numbers: its own, two each of the token before, the last word before and the token after, the file's."""
    rows = np.full((len(features) + WINDOW, OWN + 6 + FILE), -1)
    count = len(features)
    rows[:count, :OWN] = features
    near = features[:, [0, 2]]
    rows[1:count, OWN:OWN + 2] = near[:-1] + FEATURES
    word = _neighbours(_is_word(features))
    rows[:count, OWN + 2:OWN + 4] = np.where(word[:, None] >= 0, near[word] + 2 * FEATURES, -1)
    rows[:max(0, count - 1), OWN + 4:OWN + 6] = near[1:] + 3 * FEATURES
    rows[:count, OWN + 6:] = whole
    return rows


def training_examples(text: str) -> Iterator[tuple[list[int], list[int]]]:
    """Windows around the secrets that patterns find, and around other tokens: long ones, ones of odd shape, and any."""
    spans = [s[3:] for s in pattern_spans(text)]
    for start, end in spans[:8] or [(0, len(text))]:
        tokens = list(TOKEN.finditer(text, max(0, start - 400), min(len(text), end + 400)))
        features = token_features([m[0] for m in tokens])
        labels = np.zeros(len(tokens), dtype=np.int64)
        for a, b in spans:
            inside = [i for i, m in enumerate(tokens) if m.start() < b and m.end() > a]
            labels[inside] = [BEGIN, *[INSIDE] * (len(inside) - 1)][:len(inside)]
        if not tokens:
            continue
        rows, padded = _with_neighbours(features, file_features(text)), np.append(labels, np.zeros(WINDOW, dtype=np.int64))
        odd = np.flatnonzero((features[:, 3] > WORDS + 48) & (labels == 0))
        long = np.argsort(-np.array([len(m[0]) for m in tokens]) * (labels == 0), kind="stable")
        for place in {0, *np.flatnonzero(labels)[:1].tolist(), *odd[::len(odd) // 4 + 1].tolist(), *long[:1].tolist()}:
            first = max(0, place - WINDOW // 2)
            yield rows[first:first + WINDOW].ravel().tolist(), padded[first:first + WINDOW].tolist()


class _Numbers(dict):
    """Numbers tokens in the order in which they first come; ``new`` lists those that came since it was last emptied."""

    def __init__(self) -> None:
        self.given, self.new = 0, []

    def __missing__(self, token: str) -> int:
        self[token] = number = self.given
        self.given += 1
        self.new.append(token)
        return number


@dataclass
class SecretTagger:
    """Scores of features for each label, and of each label after another."""

    weights: np.ndarray  # feature x label
    follows: np.ndarray  # label x next label

    def __post_init__(self) -> None:
        by_role = self.weights[:len(ROLES) * FEATURES].reshape(len(ROLES), FEATURES, 3)
        self.by_role = by_role
        follows = self.follows
        # The most that any label can gain over OUTSIDE from its neighbours' labels.
        self.gain = float(max((follows[a, y] + follows[y, b] - follows[a, 0] - follows[0, b]) for a in range(3) for b in range(3)
                              for y in (1, 2)))
        self.gain = max(self.gain, float(max(follows[a, y] - follows[a, 0] for a in range(3) for y in (1, 2))),
                        float(max(follows[y, b] - follows[0, b] for b in range(3) for y in (1, 2))), 0.0)
        self.known, self.scores = _Numbers(), np.zeros((0, 13), dtype=np.float32)

    def _rows(self, tokens: list[str]) -> np.ndarray:
        """Numbers of the tokens in ``scores``; short ones keep theirs for later texts."""
        if len(self.known) > _CACHED_TOKENS:
            self.known = _Numbers()
        codes = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
        new, self.known.new = self.known.new, []
        if new:
            base = self.known.given - len(new)
            if self.known.given > len(self.scores):
                self.scores = np.resize(self.scores, (2 * self.known.given, 13))
            features = token_features(new)
            own = self.scores[base:self.known.given]
            own[:, :3] = self.by_role[0, features].sum(axis=1)
            own[:, 3:12] = self.by_role[1:, features[:, [0, 2]]].sum(axis=2).transpose(1, 0, 2).reshape(-1, 9)
            own[:, 12] = _is_word(features)
            for token in new:
                if len(token) > _CACHED_LENGTH:
                    del self.known[token]
        return codes

    def labels(self, tokens: list[str], whole: np.ndarray) -> np.ndarray:
        """The best labels of a chain of tokens."""
        codes = self._rows(tokens)
        score = self.scores[codes, :3] + self.weights[whole].sum(axis=0).astype(np.float32)
        score[:, OUTSIDE] += CAUTION
        score[1:] += self.scores[codes[:-1], 3:6]
        score[:-1] += self.scores[codes[1:], 9:12]
        word = _neighbours(self.scores[codes, 12] > 0)
        score[word >= 0] += self.scores[codes[word[word >= 0]], 6:9]
        # A token whose own score outweighs all that its neighbours can add is outside in the best chain; between such
        # tokens the labels are decoded apart.
        open_ = score[:, 0] - np.maximum(score[:, 1], score[:, 2]) <= self.gain
        labels = np.zeros(len(tokens), dtype=np.int64)
        if not open_.any():
            return labels
        edges = np.flatnonzero(np.diff(open_.astype(np.int8), prepend=0, append=0))
        for begin, end in edges.reshape(-1, 2).tolist():
            labels[begin:end] = self._decoded(score[begin:end], begin > 0, end < len(tokens))
        return labels

    def _decoded(self, score: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
        """Viterbi; the tokens on either side, where there are any, are outside."""
        follows, best, came = self.follows.tolist(), None, []
        for row in score.tolist():
            if best is None:
                best = [row[y] + (follows[OUTSIDE][y] if after_outside else 0) for y in range(3)]
                continue
            origin = [max(range(3), key=lambda x, y=y: best[x] + follows[x][y]) for y in range(3)]
            best = [best[origin[y]] + follows[origin[y]][y] + row[y] for y in range(3)]
            came.append(origin)
        last = max(range(3), key=lambda y: best[y] + (follows[y][OUTSIDE] if before_outside else 0))
        path = [last]
        for origin in reversed(came):
            path.append(origin[path[-1]])
        return path[::-1]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of the tagged secrets. Texts of over a million characters are tagged in parts that end at white space."""
        whole, at = file_features(text), 0
        while at < len(text):
            end = min(len(text), at + _SLICE)
            while end < len(text) and not text[end].isspace():
                end += 1
            tokens = text[at:end].split()
            labels = self.labels(tokens, whole) if tokens else np.zeros(0)
            if labels.any():
                start = None
                for label, match in zip(labels.tolist(), TOKEN.finditer(text, at, end), strict=True):
                    if start is not None and label != INSIDE:
                        yield start, stop
                        start = None
                    secret = label and max(_SECRET.finditer(match[0]), key=lambda m: len(m[0]), default=None)
                    if secret:
                        start, stop = (match.start() + secret.start() if start is None else start), match.start() + secret.end()
                if start is not None:
                    yield start, stop
            at = end


def train(features: np.ndarray, labels: np.ndarray, steps: int = 500, rate: float = 0.2, decay: float = 2e-4, batch: int = 128,
          seed: int = 3) -> SecretTagger:
    """Largest likelihood of whole label chains, by AdaGrad over shuffled windows.

    ``features`` is window x token x feature number (-1 for none), ``labels`` window x token.
    """
    random = np.random.default_rng(seed)
    whole = np.zeros((SIZE, 3))
    whole[len(ROLES) * FEATURES:, OUTSIDE] = 1.0  # without evidence a token is outside
    used, dense = np.unique(np.append(features.ravel(), -1), return_inverse=True)
    dense = dense[:-1].reshape(features.shape)
    weights, follows = whole[used], np.zeros((3, 3))
    weights[0] = 0  # stands for a missing feature
    seen_w, seen_f = np.full_like(weights, 1e-2), np.full_like(follows, 1e-2)
    for _ in range(steps if len(labels) else 0):
        own = random.integers(0, len(labels), min(batch, len(labels)))
        x, y = dense[own], labels[own]
        score = weights[x].sum(axis=2)
        ahead, back = np.zeros(score.shape), np.zeros(score.shape)
        ahead[:, 0] = score[:, 0]
        for t in range(1, score.shape[1]):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1) + score[:, t]
            back[:, -t - 1] = np.logaddexp.reduce(follows + (score[:, -t] + back[:, -t])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + back - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + follows + (score + back)[:, 1:, None] - total[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        error = np.repeat((chance - np.eye(3)[y]).reshape(-1, 3), x.shape[2], axis=0)
        step = np.stack([np.bincount(x.ravel(), error[:, k], len(used)) for k in range(3)], axis=1) / len(own) + decay * weights
        seen_w += step**2
        weights -= rate * step / np.sqrt(seen_w)
        weights[0] = 0
        pairs = pairs / len(own) + decay * follows
        seen_f += pairs**2
        follows -= rate * pairs / np.sqrt(seen_f)
    whole[used[1:]] = weights[1:]
    return SecretTagger(whole, follows)


def fit(docs: DataFrame, sample_windows: int = 6000) -> SecretTagger:
    """Learn from the secrets that patterns find in ``docs`` (text): at most ``sample_windows`` windows, drawn by hash.

    All texts are searched; only the drawn windows' feature numbers reach the driver. Where no pattern fits
    anywhere there is nothing to learn, and nothing is tagged.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            hit = pc.fill_null(pc.match_substring_regex(batch["text"], _MAYBE), False).to_pylist()
            found = [e for text, own in zip(batch["text"], hit, strict=True)
                     if own or (text.is_valid and zlib.crc32(text.as_buffer()) % CLEAN_SHARE == 0)
                     for e in training_examples(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in range(2)],
                                             names=["features", "labels"])

    found = docs.select("text").mapInArrow(batches, "features array<int>, labels array<int>").distinct()
    found = stored(found.withColumn("draw", F.xxhash64("features", "labels")), "secret-windows")
    # The draws alone are sorted, so that no more than the drawn windows are sent anywhere.
    last = found.select("draw").orderBy("draw").limit(sample_windows).agg(F.max("draw")).first()[0]
    drawn = found.filter(F.col("draw") <= F.lit(last)).orderBy("draw", "features", "labels").toPandas()
    features = np.array(drawn["features"].tolist(), dtype=np.int64).reshape(len(drawn), WINDOW, -1)
    return train(features, np.array(drawn["labels"].tolist(), dtype=np.int64).reshape(len(drawn), WINDOW))


def with_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``docs`` (text and any other columns) with secrets: (kind, start, end) in characters, by start, then kind.

    Kinds are those of ``PATTERNS``, whose spans cover the whole match, and ``tagged`` for what the tagger
    finds apart from them. A null text has none. A column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    learnt = bool(tagger.follows.any())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            maybe = pc.fill_null(pc.match_substring_regex(batch["text"], _MAYBE), False).to_pylist()
            listed = []
            for value, hit in zip(batch["text"], maybe, strict=True):
                text = value.as_py() or ""
                own = [s[:3] for s in pattern_spans(text)] if hit else []
                more = [(TAGGED, a, b) for a, b in tagger.spans(text) if not any(s < b and e > a for _, s, e in own)] if learnt else []
                order = [*PATTERNS, TAGGED]
                listed.append([{"kind": k, "start": s, "end": e}
                               for k, s, e in sorted(own + more, key=lambda x: (x[1], order.index(x[0])))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(listed, pa.list_(span))], names=[*batch.schema.names, "secrets"])

    schema = docs.limit(0).selectExpr("*", "CAST(NULL AS array<struct<kind: string, start: long, end: long>>) AS secrets").schema
    return docs.mapInArrow(batches, schema)
