"""The corpus jobs on small made-up tables, column by column, against plain Python versions."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from acqflow.llm import jobs, url_filter
from tests.llm.test_dedup import groups, repeated_bytes
from tests.llm.texts import documents, frame, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(doc_id, folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    frame(spark).drop("score").write.parquet(f"{folder}/documents.parquet")
    return folder


def run(job, spark, folder, types):
    """The job's rows, once its first columns have the promised names and types."""
    found = job(spark, str(folder))
    assert ", ".join(f"{c} {t}" for c, t in found.dtypes).startswith(types)
    return found.collect()


def test_repeats_as_digests(spark, data_dir):
    rows = run(jobs.documents_without_repeats, spark, data_dir,
               "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    texts = [(d[1] or "").encode() for d in documents()]
    want = Counter()
    for d, text, covered in zip(documents(), texts, repeated_bytes(texts, 200), strict=True):
        kept = bytes(np.frombuffer(text, np.uint8)[~covered])
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        want[d[0], len(text), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r) for r in rows) == want


def best_fit(lengths, capacity):
    """Number of sequences when pieces are placed one by one, longest first, where least room is left."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_packed_pieces(spark, data_dir):
    rows = run(jobs.packed_documents, spark, data_dir, "doc_id bigint, piece int, start bigint, length bigint, "
               "ids_crc32 bigint, sequence_id bigint, offset bigint")
    tokenizer, want = Tokenizer.from_file(jobs.tokenizer_path()), Counter()
    for doc_id, text, *_ in documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.update((doc_id, at // 4096, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                    for at in range(0, len(ids), 4096))
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
    assert len(places) == best_fit([r.length for r in rows], 4096)


def test_page_verdicts(spark, tmp_path):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = [f"{scheme}{host}{path}{rest}" for scheme in ("http://", "HTTPS://", "") for rest in ("", "?q=://x.net/", "#/en/")
            for host in ("net", "Example.NET", "a.example.net", "badexample.net", "example.com", "x.example.com", "b.org", "org.uk", "")
            for path in ("", "/", "/en/", "/en", "/de/1/2", "/fr/", "/en/x/fr/")]
    urls += [None, "", "://", "http://é.net/ü", "http://a.net:80/", "http://" + "a." * 3000 + "net/" + "b/" * 3000, urls[0]]
    spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    rows = run(jobs.page_verdicts, spark, tmp_path, "page_id bigint, host string, path string, rule string, verdict string")
    assert len(rows) == len(urls)
    for r in rows:
        at = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), at[1]), at[2]) if at else ("", "")
        fits = [h + p for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        verdict = next((v for (h, p), v in rules.items() if h + p == rule), "allow")
        assert tuple(r) == (r.page_id, host, path, rule, verdict)


@pytest.mark.parametrize("blocks", [1, 1 << 15])
def test_long_list_of_addresses(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "FEWEST_BLOCKS", blocks)
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", blocks)  # a filter far too small lets all pass; the exact join decides
    listed = {f"h{i % 40}.test/{i}/": ("allow", "block")[i % 3 > 0] for i in range(900)}
    rules = spark.createDataFrame([(k[:k.index("/")], k[k.index("/"):], v) for k, v in listed.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame([(f"http://www.h{i % 50}.test/{i}/x",) for i in range(1500)], "url string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    keys = {u: u[len("http://www."):-1] for u in found}
    assert found == {u: (k if k in listed else None, listed.get(k, "allow")) for u, k in keys.items()}


def test_filter_grows_with_the_list_up_to_a_bound():
    sizes = [url_filter.filter_blocks(n) for n in (0, 4, 1_000_000, 10**9)]
    assert sizes == [url_filter.FEWEST_BLOCKS, url_filter.FEWEST_BLOCKS, 250_000, url_filter.MOST_BLOCKS]


def shared_out(sizes, weights, share, most):
    """Targets by giving each open source its part of what is left, until none is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / total for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("parts", [(50, 30, 15, 5), (5, 5, 5, 85), (1, 97, 1, 1), (25, 25, 25, 25)])
def test_source_mix(spark, tmp_path, parts):
    sources = np.repeat(np.array(["b", "é", None, "B"], dtype=object), parts)
    rows = [(i, words(3 + i % 11, i) if i % 50 else None, None, sources[i % 100], 0, None) for i in range(2000)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = run(jobs.source_mix, spark, tmp_path, "doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    size, sizes, taken = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}, Counter(), Counter()
    for r in rows:
        sizes[r[3]] += size[r[0]]
    target = shared_out(sizes, (3, 1, 2), 1.5, 2)
    assert len(found) == len(rows)
    for r in found:
        source = sources[r.doc_id % 100]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source]) and abs(r.target - target[source]) < 1e-6
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.15 * target[s] + 60 for s in target)
    assert sorted(found) == sorted(jobs.source_mix(spark, str(tmp_path)).collect())


def test_quality_never_learns_from_its_held_out_fold(spark, tmp_path):
    rows = [(i, words(30, i) + (" ***" * 9 if i % 2 else ""), None, None, 0, None) for i in range(150)] + [(150, None, None, None, None, None)]
    scores = []
    for flipped in (0, 1):
        folder = tmp_path / str(flipped)
        frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, i % 2 ^ (flipped and fold(i, 5) == 0), 0) for i in range(150)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = run(jobs.document_quality, spark, folder, "doc_id bigint, held_out boolean, score double, predicted int")
        assert len(found) == len(rows)
        assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in found)
        scores.append({r.doc_id: r.score for r in found})
    assert scores[0] == scores[1] and all((scores[0][i] > 0.5) == i % 2 for i in range(150))


def test_languages_never_learn_from_their_held_out_fold(spark, tmp_path):
    letters = {"aa": "abcdefg", "bb": "mnopqrs"}
    rows = [(i, words(20, i, letters[lang]), "zz" if fold(i, 4) == 2 else lang, None, 0, None)
            for i, lang in enumerate(["aa", "bb"] * 100)] + [(900, "12 !?", "aa", None, 0, None), (901, None, "aa", None, 0, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = run(jobs.document_languages, spark, tmp_path, "doc_id bigint, held_out boolean, lang_pred string, score double")
    want = {i: ("und" if i >= 900 else ("aa", "bb")[i % 2]) for i, *_ in rows}
    assert {r.doc_id: r.lang_pred for r in found} == want
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in found)


def test_rules_and_their_base(spark, tmp_path):
    clean = [f"The {a} stood by the {b}, and nobody in the whole town knew why it was there." for a, b in
             (("mill", "river"), ("tower", "gate"), ("cart", "well"), ("bench", "wall"))]
    texts = {**{i: " ".join(clean[:i]) for i in range(1, 5)}, 10: "One two three four five six seven eight nine ten.",
             11: "One two three four five six seven eight nine.", 12: None, 13: "na " * 400,
             # 10 of 50 words repeat, which the base allows, then 10 of 49
             20: f"{words(5, 1)} {words(40, 2)} {words(5, 1)}", 21: f"{words(5, 1)} {words(39, 2)} {words(5, 1)}"}
    frame(spark, [(i, t, None, None, 0, None) for i, t in texts.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = run(jobs.document_rules, spark, tmp_path, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
               "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
    assert len(rows) == len(texts)
    for r in rows:
        own = WORD.findall(texts[r.doc_id] or "")
        windows = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        again = {i + k for i in range(len(own) - 4) if windows[tuple(own[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(own), len(again))
        assert r.base_failed == (len(own) < 10 or 100 * len(again) > 20 * len(own))
        assert not (r.base_failed and r.kept)
    found = {r.doc_id: r for r in rows}
    assert found[1].kept and found[10].kept and not found[20].base_failed
    assert all(found[i].base_failed for i in (11, 12, 13, 21))


def test_fingerprints_and_their_components(spark, data_dir):
    def fingerprint(text):
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))
    rows = run(jobs.simhash_components, spark, data_dir, "doc_id bigint, fingerprint string, component_id bigint")
    docs = documents()
    codes = [fingerprint(d[1]) for d in docs]
    root = groups(len(docs), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 2)
    smallest = {r: min((d[0] for d, own in zip(docs, root, strict=True) if own == r and d[0] is not None), default=None) for r in root}
    assert Counter(tuple(r) for r in rows) == Counter((d[0], f"{c:016x}", smallest[r]) for d, c, r in zip(docs, codes, root, strict=True))


def test_linked_vectors(spark, tmp_path):
    random = np.random.default_rng(5)
    base = random.standard_normal((30, 12))
    near = np.concatenate([base, base + 0.06 * random.standard_normal((30, 12)), base[:5] * 3])
    vectors = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    vectors += [(100, None, 0), (101, [0.0] * 12, 0), (102, [None, *vectors[0][1][1:]], 0), (103, vectors[0][1], None),
                (104, [float("nan")] * 12, 0), (105, vectors[0][1], 0)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = run(jobs.embedding_components, spark, tmp_path, "vec_id bigint, n_links bigint, component_id bigint, kept boolean")

    def unit(v):
        v = np.array([np.nan] if v is None else v, dtype=float).astype(np.float32).astype(float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None
    units = [unit(v) for _, v, _ in vectors]

    def linked(i, j):
        return (i != j and vectors[i][2] is not None and vectors[i][2] == vectors[j][2] and units[i] is not None
                and units[j] is not None and units[i] @ units[j] >= 0.98)
    n, ids = len(vectors), [v[0] for v in vectors]
    want = {ids[i]: (sum(linked(i, j) for j in range(n)), ids[r]) for i, r in enumerate(groups(n, linked))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert 0 < sum(links for links, _ in want.values())
