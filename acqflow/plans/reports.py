"""Reports over the new-user counts: rankings, shares, sorted listings, sinks, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqflow.functions import render
from acqflow.functions.labels import DAY_LEN, DAY_FORMAT, utc_format
from acqflow.operators import approx, counts, events, identity, ranking
from acqflow.operators.interval_lines import RECORD_FIELDS
from acqflow.operators.ordering import with_position
from acqflow.plans.acquisition import log_interval_counts
from acqflow.plans.log_sql import interval_cte, with_log
from acqflow.plans.registry_jobs import NEW_USERS_WITH_HISTORY_SQL, new_users_with_history
from acqflow.session import run_dir
from acqflow.sinks.partitioned import overwrite_partitions
from acqflow.sources.tables import read_app_log, read_registry
from acqflow.streaming.new_users import read_interval_output



def _day():
    return F.substring("start_minute", 1, DAY_LEN).alias("day")


LOG_INTERVALS = with_log(interval_cte("interval_counts", "known"))
HISTORY_INTERVALS = NEW_USERS_WITH_HISTORY_SQL.split("SELECT * FROM interval_counts")[0]


# --- rankings ---------------------------------------------------------------------------

def top_channels_per_app(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per app and day, the k channels with the most new users."""
    per_channel = counts.sum_by(log_interval_counts(spark, data_dir),
                                ["appkey", _day(), "cpid"])
    ranked = ranking.top_k_per_group(per_channel, ["appkey", "day"], "new_users", k,
                                     tie_break=[F.col("cpid").asc_nulls_last()])
    return ranked.select("appkey", "day", "rank", "cpid", "new_users")


TOP_CHANNELS_PER_APP_SQL = LOG_INTERVALS + """
, per_channel AS (
  SELECT appkey, substr(start_minute, 1, 8) AS day, cpid, CAST(sum(new_users) AS BIGINT) AS new_users
  FROM interval_counts GROUP BY ALL
)
SELECT appkey, day, CAST(row_number() OVER (PARTITION BY appkey, day
                                            ORDER BY new_users DESC, cpid ASC NULLS LAST) AS INTEGER) AS rank,
       cpid, new_users
FROM per_channel QUALIFY rank <= 3"""


def top_apps_by_new_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k apps with the most new users over the whole log."""
    per_app = counts.sum_by(log_interval_counts(spark, data_dir), ["appkey"])
    order = [F.col("new_users").desc(), F.col("appkey").asc_nulls_last()]
    best = per_app.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "appkey", "new_users")


TOP_APPS_BY_NEW_USERS_SQL = LOG_INTERVALS + """
, per_app AS (SELECT appkey, CAST(sum(new_users) AS BIGINT) AS new_users FROM interval_counts GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY new_users DESC, appkey ASC NULLS LAST) AS INTEGER) AS rank,
       appkey, new_users
FROM per_app QUALIFY rank <= 10"""


# --- daily breakdowns of the registry-checked counts ---------------------------------------

def new_users_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new users per channel across all apps."""
    return counts.sum_by(new_users_with_history(spark, data_dir), ["cpid", _day()])


NEW_USERS_BY_CHANNEL_DAY_SQL = HISTORY_INTERVALS + """
SELECT cpid, substr(start_minute, 1, 8) AS day, CAST(sum(new_users) AS BIGINT) AS new_users
FROM interval_counts GROUP BY ALL"""


def new_users_by_version_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new users per app and app version."""
    return counts.sum_by(new_users_with_history(spark, data_dir),
                         ["appkey", "phone_softversion", _day()])


NEW_USERS_BY_VERSION_DAY_SQL = HISTORY_INTERVALS + """
SELECT appkey, phone_softversion, substr(start_minute, 1, 8) AS day,
       CAST(sum(new_users) AS BIGINT) AS new_users
FROM interval_counts GROUP BY ALL"""


def channel_share_per_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of an app's new users per day.

    The app-day total is a window sum over that app-day's channels only, a
    group bounded by the number of channels.
    """
    per_channel = counts.sum_by(new_users_with_history(spark, data_dir),
                                ["appkey", _day(), "cpid"])
    total = F.sum("new_users").over(Window.partitionBy("appkey", "day")).cast("long")
    return per_channel.select("appkey", "day", "cpid", "new_users", total.alias("app_total")) \
        .withColumn("share", F.col("new_users") / F.col("app_total"))


CHANNEL_SHARE_PER_APP_DAY_SQL = HISTORY_INTERVALS + """
, per_channel AS (
  SELECT appkey, substr(start_minute, 1, 8) AS day, cpid, CAST(sum(new_users) AS BIGINT) AS new_users
  FROM interval_counts GROUP BY ALL
)
SELECT appkey, day, cpid, new_users,
       CAST(sum(new_users) OVER (PARTITION BY appkey, day) AS BIGINT) AS app_total,
       new_users / sum(new_users) OVER (PARTITION BY appkey, day) AS share
FROM per_channel"""


def new_users_by_network_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new users per app and the network type (payload ``net``) of their first event.

    The registry-checked new identities of the log, without unknown apps; the
    network is taken from the same first event that decides channel and version.
    """
    log = read_app_log(spark, data_dir)
    ev = events.parse_events(log, dedupe=False, extra_fields=("net",))
    firsts = identity.new_first_events(ev, read_registry(spark, data_dir), carry=("net",))
    day = utc_format(F.col("arrival_ts"), DAY_FORMAT).alias("day")
    return firsts.groupBy("appkey", "net", day).agg(F.count(F.lit(1)).cast("long").alias("new_users"))


NEW_USERS_BY_NETWORK_DAY_SQL = with_log() + """
SELECT f.appkey, json_extract_string(o.obj, '$.net') AS net,
       strftime(make_timestamp(epoch_us(f.arrival_ts)), '%Y%m%d') AS day, count(*) AS new_users
FROM fresh_known f JOIN objects o ON o.seq = f.seq
GROUP BY ALL"""


# --- sorted listing ------------------------------------------------------------------------

def sorted_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval counts by app, interval, count from highest, channel and version, numbered."""
    order = [F.col("appkey").asc_nulls_first(), F.col("start_minute").asc(),
             F.col("new_users").desc(), F.col("cpid").asc_nulls_first(),
             F.col("phone_softversion").asc_nulls_first()]
    rows = log_interval_counts(spark, data_dir).select(
        "appkey", "start_minute", "cpid", "phone_softversion", "new_users")
    return with_position(rows, order)


SORTED_INTERVAL_REPORT_SQL = LOG_INTERVALS + """
SELECT row_number() OVER (ORDER BY appkey ASC NULLS FIRST, start_minute, new_users DESC,
                                   cpid ASC NULLS FIRST, phone_softversion ASC NULLS FIRST) AS pos,
       appkey, start_minute, cpid, phone_softversion, new_users
FROM interval_counts"""


# --- sinks read back ---------------------------------------------------------------------------

def write_interval_text(interval: DataFrame, path: str) -> None:
    """Tab-separated interval records in ``day=`` folders; a rewrite replaces only its days."""
    record = render.delimited_record([F.col(c) for c in RECORD_FIELDS])
    overwrite_partitions(interval.select(record.alias("value"), _day()), path, ["day"],
                         fmt="text")


def interval_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval counts written as day-partitioned text and read back unchanged."""
    path = run_dir(spark, "interval_text_roundtrip")
    write_interval_text(log_interval_counts(spark, data_dir), path)
    back = read_interval_output(spark, path)
    return back.select(*counts.INTERVAL_COLUMNS)


INTERVAL_TEXT_ROUNDTRIP_SQL = LOG_INTERVALS + """
SELECT * FROM interval_counts"""

PERIOD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in counts.DIMENSIONS]
    + [T.StructField("new_users", T.LongType()), T.StructField("day", T.StringType()),
       T.StructField("period", T.StringType())])


def write_periods(hourly: DataFrame, path: str) -> None:
    """Hourly rollups under ``day=/period=`` folders; only the periods written are replaced."""
    overwrite_partitions(hourly.withColumn("day", F.substring("period", 1, DAY_LEN)), path,
                         ["day", "period"])


def sink_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollups stored by day and period; a rerun of one period replaces only it.

    The first write stands for an early run of the first hour, made when only
    its first half-hour had arrived; the second write reruns that hour from
    complete input. Other periods are not touched by the rerun.
    """
    path = run_dir(spark, "sink_day_partitioned")
    interval = log_interval_counts(spark, data_dir).cache()
    hourly = counts.hourly(interval)
    first = hourly.agg(F.min("period")).first()[0]
    if first is not None:
        early = counts.hourly(interval.filter(F.col("start_minute") < first + "30")) \
            .filter(F.col("period") == first)
        write_periods(hourly.filter(F.col("period") != first).unionByName(early), path)
        write_periods(hourly.filter(F.col("period") == first), path)
    interval.unpersist()
    if first is None:
        return spark.createDataFrame([], PERIOD_SCHEMA).select(
            *counts.DIMENSIONS, "day", "period", "new_users")
    return spark.read.schema(PERIOD_SCHEMA).parquet(path).select(
        *counts.DIMENSIONS, "day", "period", "new_users")


SINK_DAY_PARTITIONED_SQL = LOG_INTERVALS + """
SELECT appkey, app_name, cpid, phone_softversion, substr(end_minute, 1, 8) AS day,
       substr(end_minute, 1, 10) AS period, CAST(sum(new_users) AS BIGINT) AS new_users
FROM interval_counts GROUP BY ALL"""


# --- approximate summaries -----------------------------------------------------------------------

def approx_distinct_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identities per app and UTC day (HyperLogLog++, 1% rsd)."""
    ev = events.parse_events(read_app_log(spark, data_dir), dedupe=False)
    day = utc_format(F.col("arrival_ts"), DAY_FORMAT).alias("day")
    return (ev.groupBy("appkey", day)
            .agg(approx.approx_distinct(F.struct("phone_udid", "appkey")).cast("double")
                 .alias("identities")))


EXACT_DISTINCT_IDENTITIES_SQL = with_log() + """
SELECT appkey, strftime(make_timestamp(epoch_us(arrival_ts)), '%Y%m%d') AS day,
       CAST(count(DISTINCT (phone_udid, appkey)) AS DOUBLE) AS identities
FROM events GROUP BY ALL"""


def approx_interval_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of per-interval new users per app."""
    per_interval = counts.sum_by(log_interval_counts(spark, data_dir), ["appkey", "start_minute"])
    q = approx.approx_quantiles(F.col("new_users"), [0.5, 0.95])
    return (per_interval.groupBy("appkey")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
            .select("appkey", "n", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95")))


def approx_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels carrying at least 1% of parsed events, from a bounded summary.

    With 20,000 counters an estimate is off by far less than 0.05% of the events, so
    reporting every channel whose estimate reaches 0.95% returns all channels at
    1% or more and none below 0.9%.
    """
    ev = events.parse_events(read_app_log(spark, data_dir))
    hitters = approx.heavy_hitters(ev, "cpid", support=0.0095, most=112, counters=20_000)
    return hitters.select(F.col("key").alias("cpid"), F.col("estimate").cast("long").alias("events"))
