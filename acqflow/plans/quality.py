"""Delivery-quality reports on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.operators import events, quality
from acqflow.plans.log_sql import with_log
from acqflow.sources.tables import read_app_log


def late_arrivals_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue shard and hour: messages that arrived before an earlier offset of their shard.

    First-event credit assumes a shard delivers in time order; this measures how
    often and by how much that fails.
    """
    messages = events.dedupe_messages(read_app_log(spark, data_dir).select("seq", "arrival_ts"))
    return quality.late_arrivals_by_hour(messages)


LATE_ARRIVALS_BY_SHARD_SQL = """
WITH m AS (SELECT DISTINCT seq, arrival_ts FROM app_log),
o AS (
  SELECT seq >> 40 AS shard, arrival_ts,
         max(epoch_us(arrival_ts)) OVER (PARTITION BY seq >> 40 ORDER BY seq & 1099511627775
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM m
)
SELECT shard, strftime(make_timestamp(epoch_us(arrival_ts)), '%Y%m%d%H') AS hour,
       count(*) AS messages,
       count(*) FILTER (WHERE prior > epoch_us(arrival_ts)) AS late_messages,
       coalesce(max(greatest(prior - epoch_us(arrival_ts), 0)), 0) / 1e6 AS max_lateness_sec
FROM o GROUP BY ALL"""


def client_retries_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of first delivery: distinct payloads, deliveries and client retries."""
    parsed = events.parsed_payloads(read_app_log(spark, data_dir).select("seq", "arrival_ts", "value"))
    return quality.retries_by_hour(parsed.filter(F.col("_p").isNotNull()))


CLIENT_RETRIES_BY_HOUR_SQL = with_log() + """
, per_payload AS (
  SELECT value, min(arrival_ts) AS first_ts, count(*) AS deliveries FROM parsed WHERE valid GROUP BY value
)
SELECT strftime(make_timestamp(epoch_us(first_ts)), '%Y%m%d%H') AS hour, count(*) AS payloads,
       CAST(sum(deliveries) AS BIGINT) AS deliveries, CAST(sum(deliveries - 1) AS BIGINT) AS retries
FROM per_payload GROUP BY 1"""


def client_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: how far client clocks trail arrival time (approximate quantiles).

    Devices whose clocks lag by days would mislabel any count keyed on client
    time; arrival time is what the counts use.
    """
    messages = events.parse_events(read_app_log(spark, data_dir), extra_fields=("ts",))
    return quality.clock_lag(messages.select("appkey", "arrival_ts", F.col("ts").alias("client_ts")))


# Exact per-app lag figures (the job's quantiles are approximate).
EXACT_CLOCK_LAG_SQL = with_log() + """
, lags AS (
  SELECT json_extract_string(obj, '$.appkey') AS appkey,
         (epoch_us(arrival_ts) - TRY_CAST(json_extract_string(obj, '$.ts') AS BIGINT) * 1000) / 1e6 AS lag_sec
  FROM objects WHERE valid
)
SELECT appkey, count(*) AS messages, max(lag_sec) AS max_lag_sec,
       count(*) FILTER (WHERE lag_sec > 86400) AS over_a_day, list(lag_sec ORDER BY lag_sec) AS sorted_lags
FROM lags WHERE lag_sec IS NOT NULL GROUP BY appkey"""
