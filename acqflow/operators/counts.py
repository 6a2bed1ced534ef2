"""New-user counts per interval and their hourly and daily rollups.

Every grouping here is null-safe (Spark groups nulls together) and compares
text exactly. Counts are aggregates with map-side partial aggregation; labels
are formatted after aggregation, once per group rather than once per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.functions.labels import (
    DAY_LEN, HOUR_LEN, end_minute_label, interval_start, minute_label, period_of,
)

DIMENSIONS = ("appkey", "app_name", "cpid", "phone_softversion")
INTERVAL_COLUMNS = (*DIMENSIONS, "start_minute", "end_minute", "new_users")
PERIOD_COLUMNS = (*DIMENSIONS, "period", "new_users")


def interval_counts(first_events: DataFrame, minutes: int = 10, count_name: str = "new_users",
                    count: Column | None = None) -> DataFrame:
    """Rows per app, app name, channel, version and window with at least one event.

    ``start_minute`` is the window start, ``end_minute`` its last minute, both
    ``yyyyMMddHHmm`` in UTC. ``count`` is the aggregate reported, by default the number of rows.
    """
    start = interval_start(F.col("arrival_ts"), minutes).alias("window_start")
    count = F.count(F.lit(1)) if count is None else count
    grouped = first_events.groupBy(*DIMENSIONS, start).agg(count.cast("long").alias(count_name))
    return grouped.select(
        *DIMENSIONS,
        minute_label(F.col("window_start")).alias("start_minute"),
        end_minute_label(F.col("window_start"), minutes).alias("end_minute"),
        count_name,
    )


def rollup(interval: DataFrame, length: int, label_col: str = "end_minute") -> DataFrame:
    """Sum interval counts per dimensions and period = leading ``length`` label characters."""
    return (interval.groupBy(*DIMENSIONS, period_of(F.col(label_col), length).alias("period"))
            .agg(F.sum("new_users").cast("long").alias("new_users")))


def hourly(interval: DataFrame) -> DataFrame:
    return rollup(interval, HOUR_LEN)


def daily(interval: DataFrame) -> DataFrame:
    return rollup(interval, DAY_LEN)


def period_rollup(interval: DataFrame, period: str) -> DataFrame:
    """Sum the rows whose end label starts with ``period``, labelled with it.

    The prefix filter is applied before the aggregate and, on partitioned
    inputs, reaches the scan.
    """
    return (interval.filter(F.col("end_minute").startswith(period))
            .groupBy(*DIMENSIONS).agg(F.sum("new_users").cast("long").alias("new_users"))
            .select(*DIMENSIONS, F.lit(period).alias("period"), "new_users"))


def sum_by(counts: DataFrame, keys: list, value: str = "new_users") -> DataFrame:
    """Sum a count column over arbitrary key expressions."""
    return counts.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def status_totals(messages: DataFrame, new_events: DataFrame, minutes: int = 10) -> DataFrame:
    """Per window: new, returning and error messages, and all distinct messages.

    ``messages`` (arrival_ts, valid) has one row per message, ``new_events``
    (arrival_ts) the first event of each new identity. Whatever is neither new
    nor an error is returning, so the two are only counted, never joined.
    """
    both = (messages.select("arrival_ts", F.lit(1).alias("message"), (~F.col("valid")).cast("int").alias("error"),
                            F.lit(0).alias("new"))
            .unionByName(new_events.select("arrival_ts", F.lit(0).alias("message"), F.lit(0).alias("error"),
                                           F.lit(1).alias("new"))))
    start = interval_start(F.col("arrival_ts"), minutes).alias("window_start")
    return (both.groupBy(start).agg(*[F.sum(c).cast("long").alias(c) for c in ("new", "error", "message")])
            .select(minute_label(F.col("window_start")).alias("start_minute"), F.col("new").alias("new_users"),
                    (F.col("message") - F.col("error") - F.col("new")).alias("returning_events"),
                    F.col("error").alias("error_events"), F.col("message").alias("total_messages")))


def returning_counts(events: DataFrame, new_events: DataFrame, minutes: int = 10) -> DataFrame:
    """``interval_counts`` of the events that are not among ``new_events``, as returning_events.

    ``events`` has one row per valid message. Each new event takes one off its
    own group; groups without returning events are left out.
    """
    both = (events.select(*DIMENSIONS, "arrival_ts", F.lit(1).alias("n"))
            .unionByName(new_events.select(*DIMENSIONS, "arrival_ts", F.lit(-1).alias("n"))))
    return interval_counts(both, minutes, "returning_events", F.sum("n")).filter("returning_events > 0")
