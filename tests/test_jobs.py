"""Stored outputs: reruns are idempotent and replace only their own partitions."""

import os

import pytest
from pyspark.sql import functions as F

from acqflow.functions.labels import validate_period
from acqflow.operators import counts, identity
from acqflow.operators.registry import IdentityRegistry
from acqflow.plans import acquisition, registry_jobs, reports, rollups
from acqflow.plans.registry_jobs import backfill, log_events, merge_log_identities
from acqflow.sinks import fs
from acqflow.sinks.snapshots import SnapshotTable
from acqflow.sinks.upsert import insert_new_keys, read_table
from acqflow.sources.tables import read_app_log, read_interval_lines, read_registry
from acqflow.streaming.new_users import read_records
from tests.oracle import spark_rows


@pytest.mark.parametrize("bad", ["2026030", "20260304123", "2026-03-04", "20261304", "2026030425", "", None])
def test_period_validation_rejects(bad):
    with pytest.raises(ValueError):
        validate_period(bad)


def test_period_validation_accepts():
    assert validate_period("20260304") == "20260304"
    assert validate_period("2026030412") == "2026030412"


def test_period_job_refuses_before_reading(spark, tmp_path):
    never_read = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "interval_lines.parquet"))
    with pytest.raises(ValueError):
        rollups.run_period_rollup(never_read, "2026-03-04", str(tmp_path / "o"), str(tmp_path / "r"))
    assert not os.path.exists(tmp_path / "o")


def test_period_job_rerun_replaces_only_its_period(spark, sf001, tmp_path):
    lines = read_interval_lines(spark, sf001)
    out, rej = str(tmp_path / "rollup"), str(tmp_path / "rejects")
    rollups.run_period_rollup(lines, "2026030412", out, rej)
    rollups.run_period_rollup(lines, "2026030413", out, rej)
    first = spark_rows(rollups.read_period_rollup(spark, out, "2026030412"))
    other = spark_rows(rollups.read_period_rollup(spark, out, "2026030413"))
    rollups.run_period_rollup(lines, "2026030412", out, rej)
    assert spark_rows(rollups.read_period_rollup(spark, out, "2026030412")) == first
    assert spark_rows(rollups.read_period_rollup(spark, out, "2026030413")) == other
    # A rerun with no valid input for the period empties it instead of keeping stale rows.
    rollups.run_period_rollup(lines.limit(0), "2026030412", out, rej)
    assert rollups.read_period_rollup(spark, out, "2026030412").count() == 0
    assert spark_rows(rollups.read_period_rollup(spark, out, "2026030413")) == other
    assert sorted(fs.list_dirs(spark, out)) == ["day=20260304"]


def test_backfill_rerun_identical_and_day_only(spark, sf001, tmp_path):
    out = str(tmp_path / "backfill")
    ev, hist = log_events(spark, sf001), read_registry(spark, sf001)
    backfill(spark, ev, hist, "20260304", out)
    backfill(spark, ev, hist, "20260305", out)
    first = spark_rows(read_records(spark, f"{out}/day=20260304"))
    other = spark_rows(read_records(spark, f"{out}/day=20260305"))
    backfill(spark, ev, hist, "20260304", out)
    assert spark_rows(read_records(spark, f"{out}/day=20260304")) == first
    assert spark_rows(read_records(spark, f"{out}/day=20260305")) == other
    assert all(r[4].startswith("20260304") for r in first)


def test_registry_merge(spark, sf001, tmp_path):
    registry = IdentityRegistry(spark, str(tmp_path / "reg"))
    history = read_registry(spark, sf001)
    registry.import_history(history)
    added = merge_log_identities(registry, log_events(spark, sf001))
    assert added > 0
    before = spark_rows(registry.identities())
    assert merge_log_identities(registry, log_events(spark, sf001)) == 0
    assert spark_rows(registry.identities()) == before
    assert fs.list_dirs(spark, registry.batches_path) == ["batch_id=0"]
    merged = registry.identities()
    assert merged.count() == merged.select(*identity.IDENTITY).distinct().count()
    hist_max = history.agg(F.max("batch_id")).first()[0]
    assert merged.filter("source = 'log'").agg(F.min("batch_id")).first()[0] > hist_max
    compact = spark_rows(identity.compact_registry(history))
    assert spark_rows(merged.filter("source = 'history'").select("phone_udid", "appkey", "batch_id")) == compact


def test_attribution_insert_only(spark, tmp_path):
    schema = registry_jobs.ATTRIBUTION_SCHEMA
    path = str(tmp_path / "attr")
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up identities and attributions.
    first = spark.createDataFrame([("d1", "1001", "c1", "1.0", t0), (None, "1001", "c2", "1.0", t0)], schema)
    assert insert_new_keys(spark, path, first, identity.IDENTITY, schema) == 2
    later = spark.createDataFrame([("d1", "1001", "OTHER", "9.9", t0), ("d2", "1001", "c3", "1.0", t0),
                                   (None, "1001", "OTHER", "9.9", t0)], schema)
    assert insert_new_keys(spark, path, later, identity.IDENTITY, schema) == 1
    assert insert_new_keys(spark, path, later, identity.IDENTITY, schema) == 0
    got = {(r.phone_udid, r.cpid) for r in read_table(spark, path, schema).collect()}
    assert got == {("d1", "c1"), (None, "c2"), ("d2", "c3")}


def test_snapshot_swap_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "snap"))
    table.write(spark.range(3))
    assert table.read().count() == 3
    # A snapshot folder without a commit marker is invisible to readers.
    os.makedirs(tmp_path / "snap" / "v=7")
    assert table.latest() == 0
    table.write(spark.range(5))
    assert table.read().count() == 5


def test_interval_text_roundtrip_keeps_odd_text(spark, tmp_path):
    # Made-up interval rows with spaces, empty and null fields.
    rows = [("1002", "1002", "app store", "1.0", "201811221200", "201811221209", 2),
            ("1002", "1002", "", None, "201811221200", "201811221209", 1),
            (None, None, "null ", " 1.0", "201811230000", "201811230009", 7)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in counts.INTERVAL_COLUMNS[:-1])
                               + ", new_users bigint")
    path = str(tmp_path / "txt")
    reports.write_interval_text(df, path)
    from acqflow.streaming.new_users import read_interval_output
    back = spark_rows(read_interval_output(spark, path).select(*counts.INTERVAL_COLUMNS))
    assert back == spark_rows(df)
    # Rewriting one day replaces only that day's folder.
    reports.write_interval_text(df.filter("start_minute LIKE '20181122%'").limit(1), path)
    assert read_interval_output(spark, path, days=["20181123"]).count() == 1
    assert read_interval_output(spark, path, days=["20181122"]).count() == 1


def test_sink_day_partitioned_equals_hourly(spark, sf001):
    got = reports.sink_day_partitioned(spark, sf001)
    want = acquisition.hourly_rollup(spark, sf001).withColumn("day", F.substring("period", 1, 8))
    assert spark_rows(got.select(*sorted(got.columns))) == spark_rows(want.select(*sorted(want.columns)))
    assert dict(got.dtypes)["day"] == "string" and dict(got.dtypes)["period"] == "string"


def test_batch_job_rerun_same_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "batch")
    log, hist = read_app_log(spark, sf001), read_registry(spark, sf001)
    job = registry_jobs.run_batch_job(spark, log, hist, root, batch_id=0)
    first = spark_rows(job.totals())
    job = registry_jobs.run_batch_job(spark, log, hist, root, batch_id=0)
    assert spark_rows(job.totals()) == first
    assert spark_rows(job.totals()) == spark_rows(registry_jobs.new_users_with_history(spark, sf001))
    reg = job.registry.identities()
    assert reg.count() == reg.select(*identity.IDENTITY).distinct().count()


def test_registry_compaction_keeps_lookups(spark, tmp_path):
    import datetime as dt
    registry = IdentityRegistry(spark, str(tmp_path / "reg"))
    # Made-up registry history and batches.
    history = spark.createDataFrame([("h1", "1001", -1), ("h1", "1001", 4), (None, "1002", 2)],
                                    "phone_udid string, appkey string, batch_id long")
    registry.import_history(history)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schema = "phone_udid string, appkey string, cpid string, phone_softversion string, arrival_ts timestamp, seq long"
    for b, ids in enumerate([["a", "b"], ["c"], [None], ["d", ""]]):
        registry.write_batch(b, spark.createDataFrame([(i, "1001", "c1", "1.0", t0, b) for i in ids], schema))
    before = {n: spark_rows(registry.known_before(n)) for n in range(5)}
    everything = spark_rows(registry.identities())
    # An attempt that never committed is ignored by readers.
    os.makedirs(tmp_path / "reg" / "compacted" / "upto=3-deadbeef")
    registry.compact(1)
    assert registry.latest_compaction()[0] == 1
    for n in range(5):
        assert spark_rows(registry.known_before(n)) == before[n], n
    assert spark_rows(registry.identities()) == everything
    assert ("h1", "1001", -1, "history") in everything
    assert (None, "1001", 5 + 2, "log") in everything


def test_stream_with_compaction_equals_batch(spark, sf0001, tmp_path):
    from acqflow.streaming.jobs import start_new_user_stream
    from acqflow.sources.log_stream import read_log_files
    from acqflow.streaming.new_users import NewUserJob
    from acqflow.sources.tables import APP_LOG_SCHEMA
    root = str(tmp_path)
    log = read_app_log(spark, sf0001)
    # Deliver the log in four time-ordered files, one batch each.
    order = log.orderBy("arrival_ts", "seq").collect()
    quarter = (len(order) + 3) // 4
    for i in range(4):
        chunk = order[i * quarter:(i + 1) * quarter]
        spark.createDataFrame(chunk, APP_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    job = NewUserJob(spark=spark, registry_root=f"{root}/reg", output_path=f"{root}/out",
                     rejects_path=f"{root}/rej", compact_every=1)
    job.registry.import_history(read_registry(spark, sf0001))
    start_new_user_stream(job, read_log_files(spark, f"{root}/landing", 1), f"{root}/ckpt",
                          {"availableNow": True}).awaitTermination()
    assert job.registry.latest_compaction()[0] == 2
    assert spark_rows(job.totals()) == spark_rows(registry_jobs.new_users_with_history(spark, sf0001))
    reg = job.registry.identities()
    assert reg.count() == reg.select(*identity.IDENTITY).distinct().count()
