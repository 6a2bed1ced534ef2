"""Shared beginnings of conversations, against a trie built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from acqflow.llm import conversation_trie, jobs, list_ranking

TURNS = "conv_id long, turn long, role string, text string, depth string"


def made_up_chats(count):
    """Chat turns made up for the test: few different sentences, so that many beginnings agree."""
    r = random.Random(3)
    rows = []
    for conv in range(count):
        said = [r.choice(["hi", "how are you", "", None]) for _ in range(r.choice([0, 1, 2, 3, 3, 12]))]
        rows += [(conv * 7 % 64, i or None, ["user", None][i % 2], text, "old") for i, text in enumerate(said)]
    return rows + [(None, 1, "user", "nobody's", "old")]


def expected(rows, everyone):
    chats = {c: [] for c in everyone}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats[conv].append((turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in chats.items():
        said = tuple(t[1:] for t in sorted(turns))
        ends[said].append(conv)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
            if depth:
                children[said[:depth - 1]].add(said[:depth])
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + own)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *totals[n],
             hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize(("block", "stretch"), [(1 << 18, 1024), (64, 2)])
def test_nodes_and_totals(spark, monkeypatch, block, stretch):
    monkeypatch.setattr(list_ranking, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "_STRETCH", stretch)
    rows, everyone = made_up_chats(60), range(64)
    got = jobs.trie_digests(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in everyone], "conv_id long")).collect()
    assert {tuple(r)[:8] for r in got} == expected(rows, everyone)
    assert sorted(r.preorder for r in got) == list(range(len(got)))


def test_repeated_turns_and_no_turns(spark):
    rows = [(5, 1, "user", "a b", None), (5, 1, "user", "a b", None), (3, 1, "user", "a b", None)]  # made-up turns
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in nodes.collect()} == {(3, 0, 2, 2), (3, 1, 2, 2), (5, 2, 1, 0)}
    assert {(r.conv_id, r.depth) for r in ends.collect()} == {(3, 1), (5, 2)}
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_sums_along_a_list(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "BLOCK", 50)
    order = random.Random(1).sample(range(1000), 300)
    links = [(a, b, a) for a, b in zip(order, [*order[1:], -1], strict=True)]
    got = {r.node: r.w for r in list_ranking.sums_to_the_end(spark.createDataFrame(links, "node long, after long, w long"), ["w"]).collect()}
    assert got == {a: sum(order[i:]) for i, a in enumerate(order)}
