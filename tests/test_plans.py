"""Physical plans: built-in operators, partial aggregation and pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from acqflow.operators.registry import IdentityRegistry, parts_of
from acqflow.plans import acquisition, analytics, quality, registry_jobs, reports, rollups
from acqflow.sources.tables import read_registry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    (acquisition, "new_users_by_interval"), (acquisition, "classify_events"),
    (acquisition, "seen_identity_count"), (acquisition, "hourly_rollup"),
    (rollups, "rollup_all_hours"), (analytics, "word_count"), (analytics, "top_k_per_group"),
    (analytics, "secondary_sort"), (analytics, "lenient_int"), (registry_jobs, "new_users_with_history"),
    (reports, "top_channels_per_app"), (reports, "approx_distinct_identities"),
]


@pytest.mark.parametrize("mod,name", CORE, ids=[n for _, n in CORE])
def test_no_python_in_core_plans(spark, sf001, mod, name):
    text = plan(getattr(mod, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in text


def test_first_seen_is_partial_aggregate_not_window(spark, sf001):
    text = plan(acquisition.first_seen(spark, sf001))
    assert "Window" not in text
    assert "partial_min" in text


def test_log_scan_prunes_message_key(spark, sf001):
    text = plan(acquisition.new_users_by_interval(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "msg_key" not in scan and "value" in scan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    text = plan(analytics.top_k_per_group(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(analytics.top_k(spark, sf001))


def test_secondary_sort_is_range_partitioned(spark, sf001):
    assert "rangepartitioning" in plan(analytics.secondary_sort(spark, sf001))


def test_word_count_combines_before_shuffle(spark, sf001):
    assert "partial_count" in plan(analytics.word_count(spark, sf001))


@pytest.mark.parametrize("job", [acquisition.event_status_totals, acquisition.returning_events_by_interval])
def test_status_counts_only_join_the_registry(spark, sf001, job):
    joins = [line for line in plan(job(spark, sf001)).splitlines() if "Join" in line]
    assert joins and all("LeftAnti" in line for line in joins)


@pytest.mark.parametrize("job", [quality.client_retries_by_hour, quality.client_clock_lag])
def test_payload_text_is_not_shuffled(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "first(" in text and "first(value" not in text


def test_stored_output_reads_prune_partitions(spark, tmp_path):
    from acqflow.operators import counts
    from acqflow.plans import rollups
    from acqflow.streaming.new_users import NewUserJob
    # Made-up interval rows on two days.
    rows = [("1002", "1002", "c1", "1.0", "201811221200", "201811221209", 2),
            ("1002", "1002", "c1", "1.0", "201811230000", "201811230009", 1)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in counts.INTERVAL_COLUMNS[:-1])
                               + ", new_users bigint")
    job = NewUserJob(spark=spark, registry_root=str(tmp_path / "r"), output_path=str(tmp_path / "o"),
                     rejects_path=str(tmp_path / "x"))
    job.write_counts(df, 0)
    text = plan(job.output_rows(days=["20181123"]))
    assert "PartitionFilters: [isnotnull(day" in text and "20181123" in text
    assert job.output_rows(days=["20181123"]).count() == 1
    lines = spark.createDataFrame([("f", 0, "1002\t1002\tc1\t1.0\t201811221200\t201811221209\t2")],
                                  "path string, line_no int, line string")
    rollups.run_period_rollup(lines, "2018112212", str(tmp_path / "h"), str(tmp_path / "hr"))
    text = plan(rollups.read_period_rollup(spark, str(tmp_path / "h"), "2018112212"))
    assert "PartitionFilters: [isnotnull(day" in text and "2018112212" in text


def test_registry_anti_join_reuses_first_event_partitioning(spark, sf001):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = [spark.conf.get(k) for k in keys]
    try:
        spark.conf.set(keys[0], "-1")
        spark.conf.set(keys[1], "false")
        text = plan(acquisition.new_users_vs_history(spark, sf001))
        lines = text.splitlines()
        join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line and "LeftAnti" in line)
        # Below the join, the first-event side reaches its final aggregate before any exchange.
        below = [line for line in lines[join + 1:] if "Exchange" in line or "Aggregate" in line]
        assert "Aggregate" in below[0]
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)


def test_a_lookup_reads_one_part_of_the_registry(spark, sf001, tmp_path):
    registry = IdentityRegistry(spark, str(tmp_path))
    registry.import_history(read_registry(spark, sf001))
    one = spark.createDataFrame([("a device", "1001")], "phone_udid string, appkey string")
    registry.write_batch(0, one.selectExpr("*", "'c' AS cpid", "'1' AS phone_softversion", "now() AS arrival_ts", "1L AS seq"))
    parts = parts_of(one)
    known = registry.known_before(1, parts)
    assert len(parts) == 1
    history, batches = [line for line in plan(known).splitlines() if "FileScan parquet" in line]
    assert re.search(rf"PartitionFilters: \[[^]]*part#\d+ = {parts[0]}\)", history)
    assert f"EqualTo(part,{parts[0]})" in batches
    files = {r[0] for r in known.select(F.input_file_name()).collect()}
    assert all("/batches/" in f or f"/part={parts[0]}/" in f for f in files)
