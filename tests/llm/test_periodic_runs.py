"""Periodic runs of words, against a search that tries every period."""

import random

import numpy as np
import pytest

from acqflow.llm import jobs, periodic_runs
from tests.llm.texts import documents, frame


def every_run(words):
    """(start, length, smallest period) of all runs, one period after another."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_texts(count):
    r = random.Random(5)
    for _ in range(count):
        words = [r.choice("abcd"[:r.randint(1, 4)]) for _ in range(r.randint(0, 300))]
        for _ in range(r.randint(0, 3)):
            start = r.randint(0, len(words))
            period = r.randint(1, max(1, (len(words) - start) // 3))
            for i in range(start + period, r.randint(start, len(words))):
                words[i] = words[i - period]
        yield " \n".join(words)


@pytest.mark.parametrize("longest_block", [8, 16, 512])
def test_long_blocks_are_compared_in_part(monkeypatch, longest_block):
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", longest_block)
    texts = [t.split() for t in repetitive_texts(100)]
    found = periodic_runs.periodic_runs(np.array([ord(w) for t in texts for w in t]), np.array([len(t) for t in texts]))
    want, at = [], 0
    for text in texts:
        want += [(at + start, at + start + length, period) for start, length, period in every_run(text)]
        at += len(text)
    assert sorted(map(tuple, found.tolist())) == sorted(want)


def test_all_runs_are_found(spark):
    texts = [*repetitive_texts(300), *[d[1] for d in documents()], "x " * 5000, ("ab " * 60 + "c ") * 40]
    docs = spark.createDataFrame([(t, i, "old") for i, t in enumerate(texts)], "text string, doc_id long, runs string").coalesce(1)
    got = {r.doc_id: r for r in periodic_runs.with_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        want = every_run(words)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == without_repeats(words, want) and got[i].text == text


def test_digests_name_the_run_with_most_periods(spark):
    text = "a b " * 15 + "x " + "c d e " * 12 + "y " + "f g " * 18
    rows = jobs.run_digests(frame(spark, [(1, text, None, None, None, None), (2, None, None, None, None, None)])).collect()
    got = {r.doc_id: r for r in rows}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 68, 36, 2, 18000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[2].runs_sha256 == got[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(spark):
    assert jobs.run_digests(frame(spark, [])).count() == 0
