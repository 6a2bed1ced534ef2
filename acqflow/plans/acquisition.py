"""Batch jobs over the app log: parsing, identities, new-user counts and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.functions.labels import (
    DAY_LEN, HOUR_LEN, SECOND_FORMAT, end_minute_label, interval_start, minute_label,
    period_of, utc_format,
)
from acqflow.operators import counts, events, identity
from acqflow.plans.log_sql import interval_cte, with_log
from acqflow.session import run_dir
from acqflow.sinks.partitioned import materialize
from acqflow.sources.tables import read_app_log, read_registry


# --- messages and events -------------------------------------------------------

def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message position; redelivered copies removed, nothing parsed."""
    return events.dedupe_messages(read_app_log(spark, data_dir)).select(
        "seq", "arrival_ts", "msg_key", "value")


DEDUPE_MESSAGES_SQL = """
SELECT seq, any_value(arrival_ts) AS arrival_ts, any_value(msg_key) AS msg_key,
       any_value(value) AS value
FROM app_log GROUP BY seq"""


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app events, one per distinct seq whose payload is a JSON object."""
    return events.parse_events(read_app_log(spark, data_dir))


PARSE_EVENTS_SQL = with_log() + """
SELECT seq, arrival_ts, phone_udid, appkey, app_name, cpid, phone_softversion FROM events"""


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not one JSON object, once per seq, raw value kept.

    Written to a rejects table in the shared folder and returned from it.
    """
    return materialize(events.rejected_events(read_app_log(spark, data_dir)),
                       run_dir(spark, "rejected_events"))


REJECTED_EVENTS_SQL = with_log() + """
SELECT seq, arrival_ts, value FROM parsed WHERE NOT valid"""

# Every identity of the parsed events once.
DISTINCT_IDENTITIES_SQL = with_log() + """
SELECT DISTINCT phone_udid, appkey FROM events"""

# The log as delivered, duplicates included, without the message key.
LOG_STREAM_SQL = """
SELECT value, arrival_ts, seq FROM app_log"""


# --- identities ----------------------------------------------------------------

def _log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    # Duplicates of a message do not change any first event, so skip the dedupe shuffle.
    return events.parse_events(read_app_log(spark, data_dir), dedupe=False)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first event of every (device, app) identity over the whole log."""
    return identity.first_seen(_log_events(spark, data_dir))


FIRST_SEEN_SQL = with_log() + """
SELECT * FROM first_seen"""


def known_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First events without the unknown-app marker; the identity stays used up."""
    return identity.known_app_events(identity.first_seen(_log_events(spark, data_dir)))


KNOWN_APP_EVENTS_SQL = with_log() + """
SELECT * FROM known"""


def new_users_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First events of identities the registry does not hold."""
    return identity.new_first_events(_log_events(spark, data_dir), read_registry(spark, data_dir),
                                     drop_unknown=False)


NEW_USERS_VS_HISTORY_SQL = with_log() + """
SELECT * FROM fresh"""


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its event fields, written once to the shared folder.

    Its readers use it in two branches (all messages and first events); this way
    each payload is parsed once.
    """
    payloads = events.classify_payloads(read_app_log(spark, data_dir))
    return materialize(payloads.dropDuplicates(["seq"]), run_dir(spark, "messages"))


def _new_of(spark: SparkSession, data_dir: str, messages: DataFrame) -> DataFrame:
    return identity.new_first_events(messages.filter("valid"), read_registry(spark, data_dir), drop_unknown=False)


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message labelled new, returning or error."""
    statuses = identity.classify_messages(distinct_messages(spark, data_dir), read_registry(spark, data_dir))
    return statuses.select("seq", "arrival_ts", "status")


CLASSIFY_EVENTS_SQL = with_log() + """
SELECT seq, arrival_ts, status FROM statuses"""


def seen_identity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the seen-identity set after the log, and of the registry alone."""
    return identity.identity_counts(_log_events(spark, data_dir), read_registry(spark, data_dir))


SEEN_IDENTITY_COUNT_SQL = with_log() + """
SELECT (SELECT count(*) FROM (SELECT phone_udid, appkey FROM seen_identities
                              UNION SELECT phone_udid, appkey FROM events)) AS identities,
       (SELECT count(*) FROM (SELECT DISTINCT phone_udid, appkey FROM seen_identities))
         AS registry_identities"""


# --- counts ----------------------------------------------------------------------

def log_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per app, channel, version and 10-minute window, no prior history."""
    firsts = identity.new_first_events(_log_events(spark, data_dir))
    return counts.interval_counts(firsts)


def new_users_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_interval_counts(spark, data_dir)


def count_new_users(events_df: DataFrame, tie_break: list | tuple = ()) -> DataFrame:
    """Interval new-user counts of already-typed events, with no prior history.

    For event sources other than the JSON log: any frame with seq, arrival_ts
    and the four event fields. ``tie_break`` orders first events that share
    (arrival_ts, seq).
    """
    firsts = identity.new_first_events(events_df, tie_break=tie_break)
    return counts.interval_counts(firsts)


NEW_USERS_BY_INTERVAL_SQL = with_log(interval_cte("interval_counts", "known")) + """
SELECT * FROM interval_counts"""


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval new-user counts summed per app, channel, version and hour."""
    return counts.hourly(log_interval_counts(spark, data_dir))


HOURLY_ROLLUP_SQL = with_log(interval_cte("interval_counts", "known")) + """
SELECT appkey, app_name, cpid, phone_softversion, substr(end_minute, 1, 10) AS period,
       CAST(sum(new_users) AS BIGINT) AS new_users
FROM interval_counts GROUP BY ALL"""


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval new-user counts summed per app, channel, version and UTC day."""
    return counts.daily(log_interval_counts(spark, data_dir))


DAILY_ROLLUP_SQL = with_log(interval_cte("interval_counts", "known")) + """
SELECT appkey, app_name, cpid, phone_softversion, substr(end_minute, 1, 8) AS period,
       CAST(sum(new_users) AS BIGINT) AS new_users
FROM interval_counts GROUP BY ALL"""


def rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval, hourly and daily totals per app and day, side by side.

    The three inputs share the interval-count subplan, whose shuffles Spark
    reuses; the three totals are gathered with one union and one aggregate.
    """
    interval = log_interval_counts(spark, data_dir)
    hourly = counts.hourly(interval)
    daily = counts.daily(interval)

    def tagged(df: DataFrame, label: str, which: str) -> DataFrame:
        return df.select("appkey", period_of(F.col(label), DAY_LEN).alias("day"),
                         F.lit(which).alias("which"), "new_users")

    both = (tagged(interval, "end_minute", "interval")
            .unionByName(tagged(hourly, "period", "hourly"))
            .unionByName(tagged(daily, "period", "daily")))

    def total(which: str):
        return F.sum(F.when(F.col("which") == which, F.col("new_users"))).cast("long")

    return both.groupBy("appkey", "day").agg(
        F.coalesce(total("interval"), F.lit(0)).alias("interval_total"),
        F.coalesce(total("hourly"), F.lit(0)).alias("hourly_total"),
        F.coalesce(total("daily"), F.lit(0)).alias("daily_total"))


ROLLUP_CONSISTENCY_SQL = with_log(interval_cte("interval_counts", "known")) + """
, per_day AS (
  SELECT appkey, substr(end_minute, 1, 8) AS day, sum(new_users) AS n FROM interval_counts GROUP BY ALL
)
SELECT appkey, day, CAST(n AS BIGINT) AS interval_total, CAST(n AS BIGINT) AS hourly_total,
       CAST(n AS BIGINT) AS daily_total
FROM per_day"""


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval, hour, day and file labels of every window that received messages."""
    log = read_app_log(spark, data_dir)
    starts = log.select(interval_start(F.col("arrival_ts")).alias("window_start")).distinct()
    end = end_minute_label(F.col("window_start"))
    return starts.select(
        "window_start",
        minute_label(F.col("window_start")).alias("start_minute"),
        end.alias("end_minute"),
        period_of(end, HOUR_LEN).alias("hour_label"),
        period_of(end, DAY_LEN).alias("day_label"),
        utc_format(F.col("window_start") + F.expr("INTERVAL 9 MINUTES"), SECOND_FORMAT)
        .alias("file_label"),
    )


TIME_LABELS_SQL = """
WITH w AS (
  SELECT DISTINCT make_timestamp((epoch_us(arrival_ts) // 600000000) * 600000000) AS ws,
         to_timestamp((epoch_us(arrival_ts) // 600000000) * 600) AS window_start
  FROM app_log
)
SELECT window_start, strftime(ws, '%Y%m%d%H%M') AS start_minute,
       strftime(ws + INTERVAL 9 MINUTE, '%Y%m%d%H%M') AS end_minute,
       strftime(ws + INTERVAL 9 MINUTE, '%Y%m%d%H') AS hour_label,
       strftime(ws + INTERVAL 9 MINUTE, '%Y%m%d') AS day_label,
       strftime(ws + INTERVAL 9 MINUTE, '%Y%m%d%H%M') || '00' AS file_label
FROM w"""


def event_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: new + returning + error messages = all distinct messages."""
    messages = distinct_messages(spark, data_dir)
    return counts.status_totals(messages, _new_of(spark, data_dir, messages))


EVENT_STATUS_TOTALS_SQL = with_log() + """
SELECT strftime(make_timestamp((epoch_us(arrival_ts) // 600000000) * 600000000), '%Y%m%d%H%M') AS start_minute,
       count(*) FILTER (WHERE status = 'new') AS new_users,
       count(*) FILTER (WHERE status = 'returning') AS returning_events,
       count(*) FILTER (WHERE status = 'error') AS error_events,
       count(*) AS total_messages
FROM statuses GROUP BY 1"""


def returning_events_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning-user events per app, channel, version and window (marker kept)."""
    messages = distinct_messages(spark, data_dir)
    return counts.returning_counts(messages.filter("valid"), _new_of(spark, data_dir, messages))


RETURNING_EVENTS_BY_INTERVAL_SQL = with_log(
    interval_cte("returning_counts", "(SELECT * FROM statuses WHERE status = 'returning')")) + """
SELECT appkey, app_name, cpid, phone_softversion, start_minute, end_minute,
       new_users AS returning_events FROM returning_counts"""
