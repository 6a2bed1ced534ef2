"""Secrets in texts: patterns, against plain regular expressions, and what the tagger adds."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from acqflow.llm import jobs, secrets
from tests.llm.texts import frame, words


def made_up(kind, r):
    """A credential made up for the test."""
    if kind == "access":
        return "AKIA" + "".join(r.choice("ABCDEFGHJKMNPQRSTUVWXYZ23456789") for _ in range(16))
    return "".join(r.choice("0123456789abcdef") for _ in range(r.randint(16, 50)))


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(8)
    texts = []
    for i in range(700):
        own = words(60, i).split()
        at = r.randint(5, 50)
        if i % 3 == 0:
            own[at:at] = [r.choice(['token = "{}"', "password={}", "secret: {}", "{}"]).format(made_up("hex", r))]
        elif i % 3 == 1:
            own[at:at] = [f"mail.{i}@example.com", str(r.randint(0, 10**9)), "2024-01-05", f"v{i}.2"]
        texts.append(" ".join(own))
    return [(i, t, None, None, None, None) for i, t in enumerate(texts)]


def expected(text):
    """Kind, start and end of every pattern's match, by start, then kind as listed."""
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}")
             for m in re.finditer(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f[2] for f in sorted(found)]


ODD = [None, "", "token=", "token=short", "token=token=abcdefgh", "token:token:abcdefghij", 'API_KEY": "abcdefgh', "apikey='12345678'",
       "é" * 9 + " secret = Ab_c.d=-/+ ü", "AKIA" + "A" * 11, "AKIA" + "B2" * 8, "xx" + "0a" * 16 + "-" + "0a" * 15, "PASSWD:  12345678\n" * 2,
       "a" * 300_000, "= " * 30_000, "toKen=12345678 ſecret=12345678"]  # made-up credentials


def test_patterns_match_plain_expressions(spark):
    docs = frame(spark, [(i, t, None, None, None, None) for i, t in enumerate(ODD)]).withColumnRenamed("score", "secrets")
    tagger = secrets.train(np.zeros((0, secrets.WINDOW, 14), np.int64), np.zeros((0, secrets.WINDOW), np.int64))
    for row in secrets.with_secrets(docs, tagger).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets] == expected(row.text or "")


def test_tagger_finds_unseen_forms_and_spares_plain_words(spark, corpus):
    tagger = secrets.fit(frame(spark, corpus))
    r = random.Random(99)
    hits, false = 0, 0
    for i in range(100):
        before, after, secret = words(30, 1000 + i), words(30, 2000 + i), made_up("hex", r)[:31]  # too short for the pattern
        found = [f"{before} token {secret} {after}"[a:b] for a, b in tagger.spans(f"{before} token {secret} {after}")]
        hits += secret in found
        false += len(list(tagger.spans(f"{before} mail.{i}@example.com 2023-04-0{i % 9} {after}")))
    assert hits >= 90 and false <= 5


def test_chain_is_decoded_as_a_whole(monkeypatch):
    """Decoding between sure tokens gives the best of all label chains."""
    monkeypatch.setattr(secrets, "CAUTION", 0.0)
    random_ = np.random.default_rng(2)
    tagger = secrets.SecretTagger(random_.normal(0, 0.7, (secrets.SIZE, 3)), random_.normal(0, 1, (3, 3)))
    whole = np.arange(3) + len(secrets.ROLES) * secrets.FEATURES
    for text in ("one two 3 four!", "a1 = b2 c3 d", "x", "p q r s t u"):
        tokens = text.split()
        rows = secrets._with_neighbours(secrets.token_features(tokens), whole)[:len(tokens)]
        score = np.where(rows[..., None] >= 0, tagger.weights[rows], 0).sum(axis=1)
        best = max(itertools.product(range(3), repeat=len(tokens)), key=lambda y: sum(score[range(len(tokens)), list(y)])
                   + sum(tagger.follows[a, b] for a, b in zip(y, y[1:], strict=False)))
        assert tuple(tagger.labels(tokens, whole)) == best


def test_registered_columns(spark, corpus, tmp_path):
    rows = [*corpus[:200], *[(1000 + i, t, None, None, None, None) for i, t in enumerate(ODD[:12])]]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    for doc_id, text, *_ in rows:
        want, row = expected(text or ""), got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("tagged")] == want
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
