"""Sums along a linked list that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.llm.shared import stored

BLOCK = 1 << 18  # list elements that one task links up at a time


def _chains(node: np.ndarray, after: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links up the elements at hand: each one's first and last element here, and the weights from it to that last one."""
    count = len(node)
    order = np.argsort(node)
    place = np.minimum(np.searchsorted(node, after, sorter=order), count - 1)
    follower = np.where(node[order[place]] == after, order[place], count)
    first, last = np.arange(count + 1), np.arange(count + 1)
    first[follower[follower < count]] = np.flatnonzero(follower < count)
    follower = np.append(follower, count)
    last[:-1] = np.where(follower[:-1] < count, follower[:-1], last[:-1])
    sums = np.concatenate([weights, np.zeros((1, weights.shape[1]), dtype=np.int64)])
    while (follower[:-1] < count).any():
        sums += sums[follower]
        follower, last, first = follower[follower], last[last], first[first]
    return first[:-1], last[:-1], sums[:-1]


def _shortened(links: DataFrame, weights: list[str]) -> DataFrame:
    """Each element with the head of its chain, the weights between the head and it, and, for heads, the chain as one element."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def linked() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            node, after = table["node"].to_numpy(), table["after"].to_numpy()
            first, last, sums = _chains(node, after, np.stack([table[w].to_numpy() for w in weights], axis=1))
            own = first == np.arange(len(node))
            value = np.where(own[:, None], sums, sums[first] - sums)
            columns = [node, node[first], after[last], *value.T]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "head", "after", *weights])

        for batch in rows:
            waiting.append(batch)
            if sum(len(b) for b in waiting) >= BLOCK:
                yield linked()
                waiting.clear()
        if sum(len(b) for b in waiting):
            yield linked()
    return links.mapInArrow(batches, ", ".join(f"{c} long" for c in ["node", "head", "after", *weights]))


def sums_to_the_end(links: DataFrame, weights: list[str]) -> DataFrame:
    """For each element of a list the sums of ``weights`` from it, itself included, to the end.

    ``links`` has node, after (the next element, -1 at the end) and the weights, all long.
    In each round every element goes to the task of itself or of its follower,
    whichever comes first in an order drawn anew. Elements that meet their
    followers there become one, a third of them at least, until one is left.
    Then the sums are handed back from the heads of the chains to their
    members. No task holds more than ``BLOCK`` elements at a time.
    """
    rounds = []
    left = links.count()
    while left > (1 if rounds else 0):
        def drawn(column: str, turn: int = len(rounds)):
            return F.struct(F.xxhash64(F.lit(turn), column).alias("draw"), F.col(column).alias("element"))
        meeting = F.when(F.col("after") < 0, drawn("node")).otherwise(F.least(drawn("node"), drawn("after")))
        tasks = -(-left // BLOCK)
        dealt = links.repartition(tasks, meeting) if tasks > 1 else links.repartition(1)
        rounds.append(stored(_shortened(dealt, weights), "list-round"))
        links = rounds[-1].filter("node = head").select("node", "after", *weights)
        left = links.count()
    sums = links.select("node", *weights)
    for found in reversed(rounds):
        heads = sums.select(F.col("node").alias("head"), *[F.col(w).alias(f"{w}_of_head") for w in weights])
        members = (found.filter("node <> head").join(heads, "head")
                   .select("node", *[(F.col(f"{w}_of_head") - F.col(w)).alias(w) for w in weights]))
        sums = stored(sums.unionByName(members), "list-sums")
    return sums
