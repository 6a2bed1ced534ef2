"""Approximate summaries stay within their stated error bounds."""

from acqflow.plans import reports
from acqflow.plans.acquisition import NEW_USERS_BY_INTERVAL_SQL, PARSE_EVENTS_SQL
from tests.oracle import duck


def test_distinct_identities_within_five_percent(spark, sf001):
    got = {(r.appkey, r.day): r.identities for r in reports.approx_distinct_identities(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(reports.EXACT_DISTINCT_IDENTITIES_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_quantile_ranks_within_bound(spark, sf001):
    got = {r.appkey: r for r in reports.approx_interval_count_quantiles(spark, sf001).collect()}
    per = {}
    sql = ("SELECT appkey, sum(new_users) FROM (" + NEW_USERS_BY_INTERVAL_SQL +
           ") GROUP BY appkey, start_minute")
    for app, v in duck(sf001).execute(sql).fetchall():
        per.setdefault(app, []).append(v)
    assert got.keys() == per.keys()
    for app, values in per.items():
        values.sort()
        n = len(values)
        assert got[app].n == n
        for q, value in ((0.5, got[app].p50), (0.95, got[app].p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (app, q, value)


def test_top_channels_support_and_error(spark, sf001):
    got = {r.cpid: r.events for r in reports.approx_top_channels(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT cpid, count(*) FROM (" + PARSE_EVENTS_SQL + ") GROUP BY cpid").fetchall()
    total = sum(c for _, c in exact)
    for cpid, c in exact:
        if c >= 0.01 * total:
            assert cpid in got
        if c < 0.009 * total:
            assert cpid not in got
        if cpid in got:
            assert abs(got[cpid] - c) <= 0.001 * total


def test_client_clock_lag_within_rank_bound(spark, sf001):
    from acqflow.plans import quality
    got = {r.appkey: r for r in quality.client_clock_lag(spark, sf001).collect()}
    exact = {r[0]: r for r in duck(sf001).execute(quality.EXACT_CLOCK_LAG_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for app, (_, n, max_lag, over_day, values) in exact.items():
        row = got[app]
        assert (row.messages, row.over_a_day) == (n, over_day)
        assert abs(row.max_lag_sec - max_lag) < 1e-6
        for q, value in ((0.5, row.p50_lag_sec), (0.95, row.p95_lag_sec)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - value) < 1e-6]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (app, q, value)
