"""Hand-sized cases: a few made-up messages whose counts are worked out by hand."""

import pytest

from acqflow.plans import acquisition, analytics, rollups
from tests.tables import hand_log, write_tables

@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    return write_tables(spark, folder, app_log=hand_log(), seen=[("u8", "1002", -1)])


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_interval_counts(spark, hand_dir):
    got = rows(acquisition.new_users_by_interval(spark, hand_dir),
               "appkey", "cpid", "start_minute", "end_minute", "new_users")
    want = sorted([
        ("1002", "c1", "201811221200", "201811221209", 2),
        ("1003", "c1", "201811221200", "201811221209", 1),
        ("1002", "c1", "201811221210", "201811221219", 1),
        ("1002", None, "201811221210", "201811221219", 1),
        ("1002", "auto_update", "201811221250", "201811221259", 1),
        ("1002", "app store", "201811221250", "201811221259", 1),
        ("1002", "c1", "201811221300", "201811221309", 2),
    ], key=repr)
    assert got == want


def test_hourly_rollup(spark, hand_dir):
    got = rows(acquisition.hourly_rollup(spark, hand_dir).filter("period = '2018112212'"),
               "appkey", "cpid", "new_users")
    want = sorted([("1002", "c1", 3), ("1003", "c1", 1), ("1002", None, 1),
                   ("1002", "auto_update", 1), ("1002", "app store", 1)], key=repr)
    assert got == want


def test_statuses_add_up(spark, hand_dir):
    statuses = dict(rows(acquisition.classify_events(spark, hand_dir), "seq", "status"))
    assert statuses[1] == "new" and statuses[3] == "returning" and statuses[6] == "returning"
    assert statuses[7] == "new" and statuses[8] == "returning"           # marker does not change status
    assert statuses[9] == "error" and statuses[17] == "error" and statuses[18] == "error"
    assert statuses[19] == "error" and statuses[16] == "returning"       # u8 is in the registry
    assert statuses[15] == "returning"                                   # a retry is not a new user
    assert len(statuses) == 19


def test_registry_removes_known_identity(spark, hand_dir):
    fresh = rows(acquisition.new_users_vs_history(spark, hand_dir), "phone_udid", "appkey")
    assert ("u8", "1002") not in fresh
    assert (None, "1002") in fresh


def test_rejects_and_events_partition_the_log(spark, hand_dir):
    good = {r.seq for r in acquisition.parse_events(spark, hand_dir).collect()}
    bad = {r.seq for r in acquisition.rejected_events(spark, hand_dir).collect()}
    assert not good & bad
    assert good | bad == set(range(1, 20))
    assert bad == {9, 17, 18, 19}
    two = acquisition.parse_events(spark, hand_dir).filter("seq = 2").first()
    assert two.appkey == "1002" and two.app_name == "1002"


@pytest.fixture(scope="module")
def lines_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lines"))
    # Made-up line files for the batch analytics.
    pairs = [(1, "1000 2"), (2, "2 10"), (3, "1000 1"), (4, "2 9 x"), (5, "-1 5"),
             (6, ""), (7, "onlyone"), (8, "3 x"), (9, "2147483648 1"), (10, "\t7\t8 tail")]
    prose = [(1, "b a b"), (2, ""), (3, "a b A"), (4, "  x y  ")]
    numbers = [(1, "9"), (2, "3"), (3, "9"), (4, "7"), (5, " 7"), (6, "+7"), (7, "007"),
               (8, "7.5"), (9, "2147483648"), (10, "-0"), (11, "１２"), (12, "")]
    scores = [(1, "a 90"), (2, "a 70"), (3, "a 90"), (4, "a 80"), (5, "b 60"), (6, "A 5"),
              (7, "c"), (8, "c x"), (9, "  b\t61 extra")]
    return write_tables(spark, folder, pair_lines=pairs, prose_lines=prose,
                        number_lines=numbers, score_lines=scores)


def test_secondary_sort_order(spark, lines_dir):
    got = [r.line for r in analytics.secondary_sort(spark, lines_dir).collect()]
    assert got == ["-1 5", "2 9 x", "2 10", "\t7\t8 tail", "1000 1", "1000 2"]


def test_word_count_sorted(spark, lines_dir):
    got = [(r.word, r["count"]) for r in analytics.word_count_sorted(spark, lines_dir).collect()]
    assert got == [("A", 1), ("x y", 1), ("a", 2), ("b", 3)]
    lines = [r.text for r in analytics.report_word_count_lines(spark, lines_dir).collect()]
    assert lines == ["A,1", "x y,1", "a,2", "b,3"]


def test_lenient_int(spark, lines_dir):
    got = dict(rows(analytics.lenient_int(spark, lines_dir), "line_id", "value"))
    assert got == {1: 9, 2: 3, 3: 9, 4: 7, 5: 0, 6: 7, 7: 7, 8: 0, 9: 0, 10: 0, 11: 12, 12: 0}


def test_top_k_and_line(spark, lines_dir):
    got = [(r.rank, r.value) for r in analytics.top_k(spark, lines_dir).orderBy("rank").collect()]
    assert got == [(1, 12), (2, 9), (3, 9)]
    assert analytics.report_top_k_line(spark, lines_dir).first().text == "[12, 9, 9]"


def test_top_k_per_group(spark, lines_dir):
    got = rows(analytics.top_k_per_group(spark, lines_dir), "key", "rank", "score")
    assert got == sorted([("a", 1, 90), ("a", 2, 90), ("a", 3, 80), ("b", 1, 61), ("b", 2, 60),
                          ("A", 1, 5)], key=repr)
    text = dict(rows(analytics.report_top_k_per_group_lines(spark, lines_dir), "key", "text"))
    assert text == {"a": "a:90,90,80,", "b": "b:61,60,", "A": "A:5,"}


def test_global_and_observed_sum(spark, lines_dir):
    total = 9 + 3 + 9 + 7 + 7 + 7 + 12
    g = analytics.global_sum(spark, lines_dir).first()
    o = analytics.observed_sum(spark, lines_dir).first()
    assert (g.total, g.n) == (total, 12) == (o.total, o.n)


def test_empty_top_k_line(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), number_lines=[])
    assert analytics.report_top_k_line(spark, folder).first().text == "[]"


def test_interval_line_validation(spark, tmp_path):
    # Made-up sink lines: good, comma, error prefix, update, blank, CR, junk count, text null.
    good = "1002\t1002\tapp store\t1.0\t201811221200\t201811221209\t3"
    lines = [("f", 0, good), ("f", 1, "1002,1002,c1,1.0,201811221200,201811221209,1\t"),
             ("f", 2, "redisException:1002\t1002\tc1\t1.0\t201811221200\t201811221209\t0"),
             ("f", 3, "update\t0"), ("f", 4, ""), ("f", 5, good + "\r"),
             ("f", 6, "1002\t1002\tc1\t1.0\t201811221200\t201811221209\t4x"),
             ("f", 7, "1002\t1002\tnull\t\t201811221200\t201811221209\t5")]
    folder = write_tables(spark, str(tmp_path), interval_lines=lines)
    valid = rows(rollups.valid_interval_rows(spark, folder), "line_no", "cpid", "phone_softversion", "new_users")
    assert valid == [(0, "app store", "1.0", 3), (5, "app store", "1.0", 3), (7, None, "", 5)]
    rejected = sorted(r.line_no for r in rollups.interval_line_rejects(spark, folder).collect())
    assert rejected == [1, 2, 3, 4, 6]


def test_invalid_lines_are_reported(spark, lines_dir):
    from acqflow.operators import ranking
    from acqflow.sources.tables import read_lines
    pairs = read_lines(spark, lines_dir, "pair_lines")
    bad = sorted(r.line_id for r in ranking.invalid_pair_lines(pairs).collect())
    assert bad == [6, 7, 8, 9]
    scores = sorted(r.line_id for r in analytics.invalid_score_lines(spark, lines_dir).collect())
    assert scores == [7, 8]
    path = analytics.report_invalid(ranking.invalid_pair_lines(pairs), "pairs")
    assert spark.read.parquet(path).count() == 4


def test_hourly_replay_grows_the_registry(spark, tmp_path):
    from acqflow.operators.registry import IdentityRegistry
    from acqflow.plans.registry_jobs import replay_hourly
    events = spark.createDataFrame(
        [(1, 3600, "a"), (2, 3700, "b"), (3, 7300, "a"), (4, 7400, "c"), (5, 7500, "old"), (6, 14400, "d")], "seq long, s long, phone_udid string"
    ).selectExpr("seq", "timestamp_seconds(s) AS arrival_ts", "phone_udid", "'1' AS appkey", "'1' AS app_name", "'x' AS cpid", "'1' AS phone_softversion")
    registry = IdentityRegistry(spark, str(tmp_path))
    registry.import_history(spark.createDataFrame([("old", "1", 0)], "phone_udid string, appkey string, batch_id long"))
    replay_hourly(registry, events)
    known = [sorted(r.phone_udid for r in registry.known_before(hour).collect()) for hour in (1, 2, 4, 5)]
    assert known == [["old"], ["a", "b", "old"], ["a", "b", "c", "old"], ["a", "b", "c", "d", "old"]]
    assert sorted(r.phone_udid for r in registry.batch(2).collect()) == ["c"]
