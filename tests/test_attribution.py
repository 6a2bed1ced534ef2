"""Credit and usage reports, on made-up rows worked out by hand."""

import pytest

from acqflow.plans import attribution, usage
from tests.tables import UNKNOWN, payload, ts, write_tables


def message(seq, at, device, app="1", channel="c", version="1.0"):
    return seq, ts(f"2026-03-{at}"), None, payload(phone_udid=device, appkey=app, cpid=channel, phone_softversion=version)


@pytest.fixture(scope="module")
def write(spark, tmp_path_factory):
    return lambda log, seen=(): write_tables(spark, str(tmp_path_factory.mktemp("log")), app_log=log, seen=list(seen))


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_users_credited_twice(spark, write):
    log = [message(1, "02 00:00", "ab"), message(2, "02 00:01", "AB", channel="d"), message(3, "02 00:02", "Ab", app=" 1 "),
           message(4, "02 00:03", "x", channel=UNKNOWN), message(5, "02 00:04", "X"),       # known, though never credited
           message(6, "02 00:05", "H"), message(7, "02 00:06", "h"), message(8, "02 00:07", "h", app="2"),
           message(9, "02 00:08", None), message(10, "02 00:09", ""), message(11, "02 00:10", "É"), message(12, "02 00:11", "é"),
           message(13, "02 00:12", "ab", app="1\t"), message(14, "02 00:13", "y"), message(15, "02 00:14", "Y", channel=UNKNOWN)]
    folder = write(log, [("h", "1", -1), ("h", "1", 4), ("q", "1", 0)])
    got = {(r.phone_udid, r.appkey, r.cpid, r.first_ts.minute, r.known_from) for r in attribution.double_credited_users(spark, folder).collect()}
    assert got == {("AB", "1", "d", 1, "log"), ("Ab", " 1 ", "c", 2, "log"), ("X", "1", "c", 4, "log"), ("H", "1", "c", 5, "history")}


def test_credit_by_contact(spark, write):
    log = [message(1, "02 00:00", "a"), message(2, "02 00:01", "a", channel="d"), message(3, "02 00:02", "a", channel=None),
           message(3, "02 00:02", "a", channel=None), message(4, "02 00:03", "a"),          # one message delivered twice
           message(5, "02 00:00", None, channel="d"), message(6, "02 00:01", None, channel=UNKNOWN),
           message(7, "02 00:00", "u", channel=UNKNOWN), message(8, "02 00:01", "u"), message(9, "02 00:00", "old")]
    got = rows(attribution.multi_touch_attribution(spark, write(log, [("old", "1", 0)])))
    assert got == {("1", "c", 1, 1, 1, 0.5), ("1", "d", 1, 0, 2, 0.75), ("1", None, 0, 0, 1, 0.25), ("1", UNKNOWN, 0, 1, 1, 0.5)}


def test_apps_that_share_devices(spark, write):
    log = [message(1, "02 00:00", "a", app="1"), message(2, "02 00:00", "a", app="2"), message(3, "02 00:00", "a", app="2"),
           message(4, "02 00:00", "b", app="2"), message(5, "02 00:00", None, app="1"), message(6, "02 00:00", "", app="2"),
           message(7, "02 00:00", "a", app=UNKNOWN), message(8, "02 00:00", "a", app=None), message(9, "02 00:00", "A", app="4")]
    folder = write(log, [("b", "3", 0), ("b", "3", 1), (None, "2", 0), ("a", "1", 0)])
    assert rows(usage.app_overlap(spark, folder)) == {("1", "2", 2, 4, 2), ("2", "3", 4, 1, 1)}


def test_version_changes(spark, write):
    log = [message(1, "02 00:00", "a"), message(2, "02 00:01", "a", version="2"), message(3, "02 00:02", "a", version=None),
           message(4, "02 00:03", "a"), message(5, "02 00:04", "a", version="2"),           # 1.0 to 2 twice, and back once
           message(6, "02 23:59", "b"), message(7, "03 00:00", "b"), message(8, "03 05:00", "b", version="2"),
           message(8, "03 05:00", "b", version="2"), message(9, "04 00:00", "a", version="3"), message(10, "04 00:00", "a", app="2"),
           message(11, "02 00:00", None), message(12, "02 00:30", None, version="2"), message(13, "02 00:10", "", version="5")]
    assert rows(usage.version_changes_by_day(spark, write(log))) == {
        ("1", "20260302", "1.0", "2", 2), ("1", "20260302", "2", "1.0", 1), ("1", "20260303", "1.0", "2", 1), ("1", "20260304", "2", "3", 1)}


@pytest.mark.parametrize("report", [attribution.double_credited_users, attribution.multi_touch_attribution,
                                    usage.app_overlap, usage.version_changes_by_day])
def test_empty_log(spark, write, report):
    assert rows(report(spark, write([]))) == set()
