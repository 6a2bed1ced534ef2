"""Growth reports and the import of old output, on made-up rows worked out by hand."""

import pytest

from acqflow.plans import growth, migration
from acqflow.plans.registry_jobs import log_events
from acqflow.sources.tables import read_registry
from tests.oracle import duck, spark_rows, sql_rows
from tests.tables import payload, ts, write_tables


def message(seq, at, device, app="1", channel="c"):
    return seq, ts(f"2026-03-{at}"), None, payload(phone_udid=device, appkey=app, cpid=channel, phone_softversion="1.0")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up log: a comes on the 2nd and stays, b comes on the 2nd only, c is in the registry for another app.
    log = [message(1, "02 00:05", "a"), message(2, "02 00:15", "b"), message(3, "02 00:25", "a"), message(4, "03 10:00", "a", channel="d"),
           message(5, "05 00:00", "a"), message(6, "03 00:15", "a", app="2"), message(7, "03 23:59", "c"), message(8, "03 00:00", None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("growth")), app_log=log, seen=[("c", "9", 0)])


def test_retention(spark, folder):
    got = {tuple(r) for r in growth.retention_by_channel(spark, folder).collect()}
    assert got == {("1", "c", "20260302", 0, 2, 2, 1.0), ("1", "c", "20260302", 1, 2, 1, 0.5), ("1", "c", "20260302", 3, 2, 1, 0.5),
                   ("2", "c", "20260303", 0, 1, 1, 1.0), ("1", "c", "20260303", 0, 2, 2, 1.0)}


def test_new_devices(spark, folder):
    got = {tuple(r) for r in growth.new_devices_by_channel_day(spark, folder).collect()}
    assert got == {("1", "c", "20260302", 2, 2, 0), ("2", "c", "20260303", 1, 0, 1), ("1", "c", "20260303", 2, 1, 1)}


def test_so_far_today(spark, folder):
    rows = {(r.appkey, r.start_minute): tuple(r)[2:] for r in growth.new_users_so_far_today(spark, folder).collect()}
    assert len(rows) == 3 * 144
    assert rows["1", "202603020000"] == (1, 1, 0) and rows["1", "202603022350"] == (0, 2, 0)
    assert rows["1", "202603030000"] == (1, 1, 1) and rows["1", "202603032350"] == (1, 2, 2)
    assert rows["2", "202603030000"] == (0, 0, 0) and rows["2", "202603030010"] == (1, 1, 0)


def test_user_base_from_summaries(spark, sf001, tmp_path):
    """Within 2 % of the exact numbers, also where a day is stored later than the others."""
    events, path = log_events(spark, sf001), str(tmp_path / "days")
    early = growth.day_number(events["arrival_ts"]) < 20517
    for part in (early, ~early):
        growth.store_day_summaries(events.filter(part), path)
    stored = spark.read.schema("appkey string, users binary, day int").parquet(path)
    got = spark_rows(growth.growth(stored, read_registry(spark, sf001)))
    want = sql_rows(duck(sf001), growth.USER_BASE_SQL)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert all(abs(a - b) <= 0.02 * b for g, w in zip(got, want, strict=True) for a, b in zip(g[2:], w[2:], strict=True))


def test_import_of_both_forms_and_reruns(spark, tmp_path):
    tab, comma = "1\t1\tc\t1.0\t202603020000\t202603020009\t{}", "1,1,c,1.0,202603020000,202603020009,{}\t"
    lines = [("f", 0, tab.format(100)), ("f.rerun", 0, tab.format(1)), ("g", 0, comma.format(2) + "\r"), ("g", 1, comma.format(4)),
             ("g", 2, comma.format("8x")), ("h", 0, "1,1,c,d,1.0,202603020000,202603020009,16\t"), ("h", 1, tab.format(0).replace("c", "null"))]
    rows = spark.createDataFrame(lines, "path string, line_no int, line string")
    for _ in range(2):
        migration.import_interval_lines(rows, f"{tmp_path}/counts", f"{tmp_path}/rejects")
        got = {(r.cpid, r.new_users) for r in spark.read.parquet(f"{tmp_path}/counts").collect()}
        assert got == {("c", 7), (None, 0)}
        assert {(r.path, r.line_no) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()} == {("g", 2), ("h", 0)}
