"""Invariants: totals reconcile, results do not depend on partitioning, order is delivered."""

from acqflow.plans import acquisition, analytics, reports
from tests.oracle import spark_rows


def test_status_totals_add_up(spark, sf001):
    rows = acquisition.event_status_totals(spark, sf001).collect()
    assert all(r.new_users + r.returning_events + r.error_events == r.total_messages for r in rows)
    distinct = acquisition.dedupe_messages(spark, sf001).count()
    assert sum(r.total_messages for r in rows) == distinct


def test_rollup_totals_agree(spark, sf001):
    rows = acquisition.rollup_consistency(spark, sf001).collect()
    assert rows and all(r.interval_total == r.hourly_total == r.daily_total for r in rows)
    total = sum(r.new_users for r in acquisition.new_users_by_interval(spark, sf001).collect())
    assert sum(r.interval_total for r in rows) == total


def test_independent_of_partition_count(spark, sf001):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set(key, n)
            results.append((spark_rows(acquisition.new_users_by_interval(spark, sf001)),
                            spark_rows(acquisition.classify_events(spark, sf001)),
                            spark_rows(analytics.top_k_per_group(spark, sf001))))
        assert results[0] == results[1]
    finally:
        spark.conf.set(key, old)


def _is_sorted(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_secondary_sort_delivers_order(spark, sf001):
    rows = analytics.secondary_sort(spark, sf001).collect()
    assert _is_sorted([(r.first, r.second) for r in rows])


def test_lineitem_sort_delivers_order(spark, sf001):
    rows = analytics.secondary_sort_lineitem(spark, sf001).collect()
    keys = [(r.l_suppkey is not None, r.l_suppkey or 0, r.l_partkey is not None, r.l_partkey or 0)
            for r in rows]
    assert _is_sorted(keys)


def test_word_count_report_order(spark, sf001):
    words = [(r["count"], r.word) for r in analytics.word_count_sorted(spark, sf001).collect()]
    assert _is_sorted([(c, w.encode()) for c, w in words])
    report = analytics.report_word_count_lines(spark, sf001).collect()
    assert [r.pos for r in report] == list(range(1, len(words) + 1))
    assert [r.text for r in report] == [f"{w},{c}" for c, w in words]


def test_sorted_interval_report_positions(spark, sf001):
    rows = reports.sorted_interval_report(spark, sf001).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        return (r.appkey is not None, r.appkey or "", r.start_minute, -r.new_users,
                r.cpid is not None, r.cpid or "", r.phone_softversion is not None,
                r.phone_softversion or "")
    keys = [key(r) for r in rows]
    assert _is_sorted(keys) and len(set(keys)) == len(keys)


def test_labels_do_not_depend_on_session_time_zone(spark, sf001):
    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = spark_rows(acquisition.new_users_by_interval(spark, sf001))
        labels = spark_rows(acquisition.time_labels(spark, sf001).drop("window_start"))
        spark.conf.set(key, "Asia/Shanghai")
        assert spark_rows(acquisition.new_users_by_interval(spark, sf001)) == utc
        assert spark_rows(acquisition.time_labels(spark, sf001).drop("window_start")) == labels
    finally:
        spark.conf.set(key, old)
