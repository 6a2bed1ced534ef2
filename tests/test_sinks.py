"""Sink variants write what they are given and read it back unchanged."""

import pytest

from acqflow.operators import counts
from acqflow.streaming.new_users import NewUserJob, read_interval_output, read_records
from acqflow.streaming.variants import LatestBatchJob, PerBatchDirectoryJob
from tests.oracle import spark_rows

COLUMNS = ", ".join(f"{c} string" for c in counts.INTERVAL_COLUMNS[:-1]) + ", new_users bigint"

# Made-up interval rows with awkward text in the channel and version fields. The
# text "null" is left out: the tab format writes SQL NULL as that text.
ODD_ROWS = [
    ("1002", "1002", "a,b", '1."0"', "201811221200", "201811221209", 2),
    ("1002", "1002", "", None, "201811221200", "201811221209", 1),
    ("1003", "1003", " padded ", "1.0 ", "201811221210", "201811221219", 3),
    (None, None, "tab\there", "x", "201811230000", "201811230009", 4),
]


def _job(cls, spark, root, **kw):
    return cls(spark=spark, registry_root=f"{root}/reg", output_path=f"{root}/out",
               rejects_path=f"{root}/rej", **kw)


def test_comma_records_round_trip(spark, tmp_path):
    job = _job(NewUserJob, spark, str(tmp_path), sep=",", drop_unknown=False)
    df = spark.createDataFrame(ODD_ROWS, COLUMNS)
    job.write_counts(df, 0)
    back = read_interval_output(spark, job.output_path, ",").select(*counts.INTERVAL_COLUMNS)
    assert spark_rows(back) == spark_rows(df)


def test_tab_records_round_trip_and_replay(spark, tmp_path):
    job = _job(NewUserJob, spark, str(tmp_path))
    rows = [r for r in ODD_ROWS if "\t" not in (r[2] or "")]
    df = spark.createDataFrame(rows, COLUMNS)
    job.write_counts(df, 3)
    job.write_counts(df, 3)           # a replayed batch rewrites its own partitions
    back = job.output_rows().select(*counts.INTERVAL_COLUMNS)
    assert spark_rows(back) == spark_rows(df)
    assert spark_rows(job.totals()) == spark_rows(df)


def test_per_batch_directories(spark, tmp_path):
    job = _job(PerBatchDirectoryJob, spark, str(tmp_path))
    df = spark.createDataFrame(ODD_ROWS[:3], COLUMNS)
    job.write_counts(df, 0)
    job.write_counts(df, 0)
    later = spark.createDataFrame(ODD_ROWS[3:], COLUMNS)
    job.write_counts(later, 1)
    from acqflow.sinks.fs import list_dirs
    assert list_dirs(spark, job.output_path) == ["counts-201811221219-0", "counts-201811230009-1"]
    assert read_records(spark, f"{job.output_path}/counts-201811221219-0").count() == 3


def test_latest_batch_replaces_previous(spark, tmp_path):
    job = _job(LatestBatchJob, spark, str(tmp_path))
    job.write_counts(spark.createDataFrame(ODD_ROWS[:3], COLUMNS), 0)
    job.write_counts(spark.createDataFrame(ODD_ROWS[2:3], COLUMNS), 1)
    back = read_records(spark, job.output_path).select(*counts.INTERVAL_COLUMNS)
    assert spark_rows(back) == spark_rows(spark.createDataFrame(ODD_ROWS[2:3], COLUMNS))


def test_stream_output_rollup_for_chosen_hours(spark, tmp_path):
    from acqflow.plans.streams import ROLLUP_SCHEMA, rollup_stream_output
    job = _job(NewUserJob, spark, str(tmp_path))
    job.write_counts(spark.createDataFrame(ODD_ROWS[:2], COLUMNS), 0)
    job.write_counts(spark.createDataFrame(ODD_ROWS[:1] + ODD_ROWS[3:], COLUMNS), 1)
    out = str(tmp_path / "hourly")
    rollup_stream_output(spark, job.output_path, out, hours=["2018112212"])
    got = spark.read.schema(ROLLUP_SCHEMA).parquet(out)
    assert {r.period for r in got.collect()} == {"2018112212"}
    # Both batches wrote the 12:00 window of channel "a,b": their rows add up.
    assert {(r.cpid, r.new_users) for r in got.collect()} == {("a,b", 4), ("", 1)}


def test_rollup_of_the_hours_that_a_batch_changed(spark, tmp_path):
    from acqflow.plans.streams import ROLLUP_SCHEMA, changed_hours, rollup_stream_output
    job, out, whole = _job(NewUserJob, spark, str(tmp_path)), str(tmp_path / "hourly"), str(tmp_path / "whole")
    def row(start, end, n):
        return "1", "1", "c", "1", start, end, n
    job.write_counts(spark.createDataFrame([row("201811201200", "201811201209", 1), row("201811221250", "201811221259", 2)], COLUMNS), 0)
    rollup_stream_output(spark, job.output_path, out)
    job.write_counts(spark.createDataFrame([row("201811221250", "201811221259", 4), row("201811221300", "201811221309", 8)], COLUMNS), 1)
    hours = changed_hours(spark, job.output_path, [1])
    assert hours == ["2018112212", "2018112213"]
    files = {f for f in job.output_rows(["20181121", "20181122"]).inputFiles()}
    assert files and all("/day=20181122/" in f for f in files)
    rollup_stream_output(spark, job.output_path, out, hours)
    rollup_stream_output(spark, job.output_path, whole)
    stored = spark.read.schema(ROLLUP_SCHEMA)
    assert spark_rows(stored.parquet(out)) == spark_rows(stored.parquet(whole))
    assert {r.new_users for r in stored.parquet(out).collect()} == {1, 6, 8}


def test_batches_of_one_window_keep_their_own_folders(spark, tmp_path):
    job = _job(PerBatchDirectoryJob, spark, str(tmp_path))
    for batch_id in (0, 1):
        job.write_counts(spark.createDataFrame(ODD_ROWS[:2], COLUMNS), batch_id)
    assert read_records(spark, f"{job.output_path}/counts-*").count() == 4


def test_rerun_of_a_batch_replaces_all_of_its_days(spark, tmp_path):
    job = _job(NewUserJob, spark, str(tmp_path))
    first = [("1", "1", "c", "1", "201811222350", "201811222359", 2), ("1", "1", "c", "1", "201811230000", "201811230009", 3)]
    job.write_counts(spark.createDataFrame(first, COLUMNS), 0)
    job.write_counts(spark.createDataFrame(first[:1], COLUMNS), 0)
    assert [r.new_users for r in job.totals().collect()] == [2]


def test_rollup_of_midnight_and_of_an_emptied_hour(spark, tmp_path):
    from acqflow.plans.streams import ROLLUP_SCHEMA, rollup_stream_output
    job, out = _job(NewUserJob, spark, str(tmp_path)), str(tmp_path / "hourly")
    across = [("1", "1", "c", "1", "201811222355", "201811230004", 2)]  # a window off the grid, over midnight
    job.write_counts(spark.createDataFrame(across, COLUMNS), 0)
    rollup_stream_output(spark, job.output_path, out, hours=["2018112300"])
    stored = spark.read.schema(ROLLUP_SCHEMA)
    assert [(r.period, r.new_users) for r in stored.parquet(out).collect()] == [("2018112300", 2)]
    job.write_counts(spark.createDataFrame([("1", "1", "c", "1", "201811230100", "201811230109", 2)], COLUMNS), 0)
    rollup_stream_output(spark, job.output_path, out, hours=["2018112300"])
    assert stored.parquet(out).count() == 0


@pytest.mark.parametrize("sep", ["\t", ","])
def test_records_keep_any_text(spark, tmp_path, sep):
    job = _job(NewUserJob, spark, str(tmp_path))
    job.sep = sep
    odd = ["a\tb", "a\nb", "a\rb", "null", None, "", "\\t", "\\z", "\\0", "a,\"b\"", " c "]
    rows = [("1", "1", text, text, "201811221200", "201811221209", 1) for text in odd]
    job.write_counts(spark.createDataFrame(rows, COLUMNS), 0)
    assert {(r.cpid, r.phone_softversion) for r in job.totals().collect()} == {(t, t) for t in odd}


def test_stopped_history_import_is_done_again(spark, tmp_path):
    from acqflow.operators.registry import IdentityRegistry
    (tmp_path / "history" / "_temporary").mkdir(parents=True)
    registry = IdentityRegistry(spark, str(tmp_path))
    registry.import_history(spark.createDataFrame([("u", "1", 0)], "phone_udid string, appkey string, batch_id long"))
    assert registry.history().count() == 1
