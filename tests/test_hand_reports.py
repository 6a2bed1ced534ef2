"""Reports over the made-up hand log, with answers worked out by hand.

The log has nine new identities besides u8, which the registry holds; one of them
(u4) first appears with the unknown-app marker.
"""

import pytest

from acqflow.plans import acquisition, analytics, registry_jobs, reports, rollups
from tests.tables import hand_log, payload, ts, write_tables

DAY = "20181122"


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand-reports"))
    return write_tables(spark, folder, app_log=hand_log(), seen=[("u8", "1002", -1)])


def same(df, want):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(want, key=repr)


def test_top_channels_per_app(spark, hand_dir):
    same(reports.top_channels_per_app(spark, hand_dir), [
        ("1002", DAY, 1, "c1", 5), ("1002", DAY, 2, "app store", 1), ("1002", DAY, 3, "auto_update", 1),
        ("1003", DAY, 1, "c1", 1)])


def test_top_apps_by_new_users(spark, hand_dir):
    same(reports.top_apps_by_new_users(spark, hand_dir), [(1, "1002", 8), (2, "1003", 1)])


def test_new_users_by_channel_day(spark, hand_dir):
    same(reports.new_users_by_channel_day(spark, hand_dir), [
        ("c1", DAY, 5), (None, DAY, 1), ("auto_update", DAY, 1), ("app store", DAY, 1)])


def test_new_users_by_version_day(spark, hand_dir):
    same(reports.new_users_by_version_day(spark, hand_dir), [("1002", "1.0", DAY, 7), ("1003", "1.0", DAY, 1)])


def test_channel_share_per_app_day(spark, hand_dir):
    same(reports.channel_share_per_app_day(spark, hand_dir), [
        ("1002", DAY, "c1", 4, 7, 4 / 7), ("1002", DAY, None, 1, 7, 1 / 7), ("1002", DAY, "auto_update", 1, 7, 1 / 7),
        ("1002", DAY, "app store", 1, 7, 1 / 7), ("1003", DAY, "c1", 1, 1, 1.0)])


def test_new_users_by_network_day(spark, tmp_path):
    # Made-up messages: u1 starts on wifi and moves on, u2 names no network, u3 is known.
    log = [(1, ts("2018-11-22 10:00:00"), None, payload(phone_udid="u1", appkey="1002", net="wifi")),
           (2, ts("2018-11-22 11:00:00"), None, payload(phone_udid="u1", appkey="1002", net="4g")),
           (3, ts("2018-11-23 00:00:00"), None, payload(phone_udid="u2", appkey="1002")),
           (4, ts("2018-11-23 00:00:00"), None, payload(phone_udid="u3", appkey="1002", net="4g"))]
    folder = write_tables(spark, str(tmp_path), app_log=log, seen=[("u3", "1002", 4)])
    same(reports.new_users_by_network_day(spark, folder), [("1002", "wifi", DAY, 1), ("1002", None, "20181123", 1)])


def test_returning_events_by_interval(spark, hand_dir):
    def row(cpid, version, start, end, n):
        return "1002", "1002", cpid, version, DAY + start, DAY + end, n
    same(acquisition.returning_events_by_interval(spark, hand_dir), [
        row("c2", "1.1", "1200", "1209", 1), row("c2", "1.0", "1210", "1219", 1), row("c1", "1.0", "1210", "1219", 2),
        row("c9", "1.0", "1300", "1309", 1), row("c1", "1.0", "1300", "1309", 1)])


def test_event_status_totals(spark, hand_dir):
    same(acquisition.event_status_totals(spark, hand_dir), [
        (DAY + "1200", 3, 1, 0, 4), (DAY + "1210", 3, 3, 1, 7), (DAY + "1250", 2, 0, 0, 2), (DAY + "1300", 1, 2, 3, 6)])


def test_registry_replay_batches(spark, hand_dir):
    same(registry_jobs.registry_replay_batches(spark, hand_dir), [(DAY + "12", 7), (DAY + "13", 1)])


def test_seen_identity_count(spark, hand_dir):
    same(acquisition.seen_identity_count(spark, hand_dir), [(10, 1)])


def test_known_app_events(spark, hand_dir):
    same(acquisition.known_app_events(spark, hand_dir).select("seq"), [(n,) for n in (1, 2, 4, 5, 10, 12, 13, 14, 16)])


def test_daily_rollup(spark, hand_dir):
    same(acquisition.daily_rollup(spark, hand_dir).select("appkey", "cpid", "period", "new_users"), [
        ("1002", "c1", DAY, 5), ("1002", None, DAY, 1), ("1002", "auto_update", DAY, 1), ("1002", "app store", DAY, 1),
        ("1003", "c1", DAY, 1)])


def test_top_part_keys_per_supplier(spark, tmp_path):
    rows = [(1, 5), (1, 5), (1, 9), (1, 2), (2, None), (None, 3), (2, 4)]
    spark.createDataFrame(rows, "l_suppkey long, l_partkey long").write.parquet(f"{tmp_path}/lineitem.parquet")
    same(analytics.top_k_per_group_lineitem(spark, str(tmp_path)), [(1, 1, 9), (1, 2, 5), (1, 3, 5), (2, 1, 4)])


def test_period_rollup_keeps_rejects_of_its_own_files(spark, tmp_path):
    # Made-up sink files: two hours, and a file whose name tells no time.
    lines = spark.createDataFrame(
        [("out/20181122120900_part-00000", 0, "update\t0"), ("out/20181122130900_part-00000", 0, "update\t0"),
         ("out/other", 0, "")], "path string, line_no int, line string")
    for period in (DAY + "12", DAY):
        rollups.run_period_rollup(lines, period, str(tmp_path / "o"), str(tmp_path / "r"))
    kept = {p: sorted(r.path for r in spark.read.parquet(str(tmp_path / "r" / f"period={p}")).collect())
            for p in (DAY + "12", DAY)}
    assert kept == {DAY + "12": ["out/20181122120900_part-00000", "out/other"],
                    DAY: ["out/20181122120900_part-00000", "out/20181122130900_part-00000", "out/other"]}
