"""Delivery-quality measures against brute-force versions on made-up messages."""

import datetime as dt
import random

import pytest

from acqflow.operators import quality

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(seed: int):
    # Made-up deliveries: three shards, offsets in order, arrival mostly increasing
    # with some messages delayed.
    rng = random.Random(seed)
    rows = []
    for shard in range(3):
        t = T0
        for offset in range(200):
            t += dt.timedelta(seconds=rng.randint(0, 30))
            late = dt.timedelta(seconds=rng.randint(1, 600)) if rng.random() < 0.1 else dt.timedelta(0)
            rows.append(((shard << 40) + offset, t - late))
    return rows


def _brute(rows):
    out = {}
    by_shard = {}
    for seq, at in sorted(rows):
        by_shard.setdefault(seq >> 40, []).append((seq & ((1 << 40) - 1), at))
    for shard, items in by_shard.items():
        best = None
        for offset, at in items:
            lateness = 0 if best is None or best <= at else int((best - at).total_seconds() * 1e6)
            out[(shard, offset)] = lateness
            best = at if best is None else max(best, at)
    return out


@pytest.mark.parametrize("block_bits", [2, 5, 16])
def test_late_arrivals_match_brute_force(spark, block_bits):
    rows = _messages(block_bits)
    df = spark.createDataFrame(rows, "seq long, arrival_ts timestamp")
    got = {(r.shard, r.offset): r.lateness_us
           for r in quality.late_arrivals(df, block_bits).collect()}
    assert got == _brute(rows)


def test_retries_by_hour(spark):
    # Made-up payloads: one sent three times, one once, one twice across an hour.
    rows = [("a", T0), ("a", T0 + dt.timedelta(minutes=5)), ("a", T0 + dt.timedelta(hours=2)),
            ("b", T0 + dt.timedelta(minutes=70)), ("c", T0 + dt.timedelta(minutes=59)),
            ("c", T0 + dt.timedelta(minutes=61))]
    rows = [(seq, *row) for seq, row in enumerate(rows)]
    # The first message is delivered twice, which is no retry.
    df = spark.createDataFrame([*rows, rows[0]], "seq long, value string, arrival_ts timestamp")
    got = {r.hour: (r.payloads, r.deliveries, r.retries) for r in quality.retries_by_hour(df).collect()}
    assert got == {"2026030200": (2, 5, 3), "2026030201": (1, 1, 0)}
