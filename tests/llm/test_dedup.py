"""Removal of copies, near copies and repeated passages, against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from acqflow.llm import embedding_neighbours, simhash, suffix_dedup
from acqflow.llm.components import connected_components
from tests.llm.texts import documents, frame


def groups(n, linked):
    """Smallest member of each item's component, by repeated merging."""
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 160)}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def repeated_bytes(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        covered = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                covered[i:i + length] = True
        yield covered


@pytest.mark.parametrize(("batches", "group"), [(1, 8192), (4, 8192), (2, 1)])
def test_repeated_passages(spark, monkeypatch, batches, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    docs = documents()
    texts = [(d[1] or "").encode() for d in docs]
    want = Counter()
    for d, t, covered in zip(docs, texts, repeated_bytes(texts, 200), strict=True):
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        want[d[0], np.frombuffer(t, np.uint8)[~covered].tobytes(), len(t), int(covered.sum()), runs] += 1
    got = suffix_dedup.without_repeats(frame(spark), 200, batches)
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()) == want
    assert got.columns[:6] == frame(spark).columns


def test_levels_hold_doubled_numbers_of_batches(spark):
    index, docs = suffix_dedup.SuffixIndex(), frame(spark).selectExpr("coalesce(doc_id, -1) AS doc", "text")
    held = []
    for _ in range(5):
        index.add(docs, 200)
        held.append([size for size, _ in index.levels])
    assert held == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]


def test_cut_characters_leave_valid_text(spark):
    row = spark.createDataFrame([(bytearray("aéb".encode()[:2] + b"b"),)], "kept binary")
    assert row.select(suffix_dedup.valid_text("kept")).first()[0] == "ab"


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark):
    docs = documents()
    prints = [fingerprint(d[1]) for d in docs]
    root = groups(len(docs), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    want = Counter()
    for d, p, r in zip(docs, prints, root, strict=True):
        ids = [x[0] for x, y in zip(docs, root, strict=True) if y == r and x[0] is not None]
        want[d[0], p, min(ids, default=None)] += 1
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame(spark)).collect())
    assert got == want
    kept = simhash.without_near_duplicates(frame(spark))
    names = [min((x[0] for x, y in zip(docs, root, strict=True) if y == r and x[0] is not None), default=None) for r in set(root)]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(names)
    assert None in names
    assert kept.columns == frame(spark).columns


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_fingerprints_within_a_distance_are_linked(spark, bits):
    r = np.random.default_rng(bits)
    base = [int(x) for x in r.integers(-2**63, 2**63 - 1, 5)]
    values = sorted({b ^ int(sum(1 << int(k) for k in r.choice(63, r.integers(0, 5), replace=False))) for b in base for _ in range(12)})
    root = groups(len(values), lambda i, j: ((values[i] ^ values[j]) % 2**64).bit_count() <= bits)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits)
    parts = {r.node: r.component for r in connected_components(links).collect()}
    assert [parts.get(v, v) for v in values] == [values[r] for r in root]


@pytest.mark.parametrize("tile", [4096, 7])
def test_near_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_neighbours, "TILE", tile)
    r = np.random.default_rng(1)
    centres = r.standard_normal((4, 16))
    rows = [(i, (centres[i % 4] + r.standard_normal(16) * r.choice([0, 0.05, 0.12])).tolist(), i % 8 // 4) for i in range(120)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] + [1.0] * 15, 0), (203, rows[0][1], None),
             (204, [None] + [1.0] * 15, 0), (205, [], 0), (206, [1.0, 2.0], 0), (207, [2.0, 4.0], 0), (None, rows[0][1], 0)]
    good = [x for x in rows if x[0] is not None and x[2] is not None and x[1] and None not in x[1] and np.isfinite(x[1]).all() and any(x[1])]

    def linked(i, j):
        (_, a, m), (_, b, n) = good[i], good[j]
        return i != j and m == n and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    root = groups(len(good), linked)
    want = {g[0]: (sum(linked(i, j) for j in range(len(good))), good[root[i]][0]) for i, g in enumerate(good)}
    want |= {x[0]: (0, x[0]) for x in rows if x[0] not in want}
    got = embedding_neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want
    assert max(n for n, _ in want.values()) > 5


def test_near_vectors_of_extreme_length_and_under_one_id(spark):
    rows = [(1, [1e200, 1e200], 0), (2, [3e-200, 3e-200], 0), (2, [1.0, 1.01], 0), (3, [1.0, -1.0], 0), (3, [-1.0, 0.0], 0)]
    got = embedding_neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98)
    assert Counter(map(tuple, got.collect())) == Counter([(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3)])
