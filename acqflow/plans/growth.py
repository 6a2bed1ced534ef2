"""Reports on how the user base grows: who stays, which devices are new, and how the day is going."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqflow.functions.labels import DAY_FORMAT, DAY_LEN, utc_format
from acqflow.operators import identity
from acqflow.plans.log_sql import interval_cte, with_log
from acqflow.plans.registry_jobs import log_events, new_users_with_history
from acqflow.session import run_dir
from acqflow.sinks.partitioned import overwrite_partitions
from acqflow.sources.tables import read_registry

DAY_MICROS = 86_400_000_000


def day_number(ts: Column) -> Column:
    """UTC days since 1970."""
    return F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int")


def day_of(number: Column) -> Column:
    """yyyyMMdd of a day number."""
    return F.date_format(F.date_from_unix_date(number), DAY_FORMAT)


# --- retention --------------------------------------------------------------------------

def retention(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Active identities of each cohort (app, channel, day of the first event) on each day after it began.

    Each identity's first event and its set of active days come from one aggregate, so messages are
    reduced to days before the shuffle and only counts are grouped by cohort.
    """
    firsts = identity.first_seen_keyed(events, also={"days": F.collect_set(day_number(F.col("arrival_ts")))})
    new = identity.known_app_events(identity.not_in_registry(firsts, registry))
    cohort = day_number(F.col("arrival_ts"))
    active = (new.select("appkey", "cpid", cohort.alias("cohort"), F.explode("days").alias("day"))
              .groupBy("appkey", "cpid", "cohort", (F.col("day") - F.col("cohort")).cast("int").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # All of a cohort are active on its first day.
    users = F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(Window.partitionBy("appkey", "cpid", "cohort"))
    return active.withColumn("cohort_users", users).select(
        "appkey", "cpid", day_of(F.col("cohort")).alias("cohort_day"), "day_no", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users that each channel brought on a day who came back on each later day."""
    return retention(log_events(spark, data_dir), read_registry(spark, data_dir))


RETENTION_BY_CHANNEL_SQL = with_log("""
 cohorts AS (SELECT *, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS began FROM fresh_known)
, active AS (SELECT DISTINCT c.phone_udid, c.appkey, c.cpid, c.began, CAST(make_timestamp(epoch_us(e.arrival_ts)) AS DATE) - c.began AS day_no
  FROM cohorts c JOIN events e ON e.phone_udid IS NOT DISTINCT FROM c.phone_udid AND e.appkey IS NOT DISTINCT FROM c.appkey)
, sizes AS (SELECT appkey, cpid, began, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
, days AS (SELECT appkey, cpid, began, day_no, count(*) AS active_users FROM active GROUP BY ALL)""") + """
SELECT d.appkey, d.cpid, strftime(d.began, '%Y%m%d') AS cohort_day, CAST(day_no AS INT) AS day_no, cohort_users, active_users,
       active_users / cohort_users AS retention
FROM days d JOIN sizes s ON s.appkey IS NOT DISTINCT FROM d.appkey AND s.cpid IS NOT DISTINCT FROM d.cpid AND s.began = d.began"""


# --- new devices ------------------------------------------------------------------------

def new_devices(events: DataFrame, registry: DataFrame) -> DataFrame:
    """New users per app, channel and day, split into new devices and devices known from another app.

    A device is new with the first event that it ever sent, so at most one of its identities brings
    it. Both levels come from the identities' first events; no events are joined.
    """
    firsts = identity.first_seen(events)
    users = identity.known_app_events(identity.not_in_registry(firsts, registry))
    by_device = firsts.groupBy("phone_udid").agg(F.min(F.struct("arrival_ts", "seq", "appkey", "cpid", "phone_softversion")).alias("first"))

    def device(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.coalesce("phone_udid", F.lit("")).alias("device"), F.col("phone_udid").isNull().alias("no_device"))
    known = device(registry.select("phone_udid")).drop("phone_udid")
    devices = identity.known_app_events(
        device(by_device).join(known, ["device", "no_device"], "left_anti").select("first.*"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = (users.select("appkey", "cpid", "arrival_ts", one.alias("new_users"), zero.alias("new_devices"))
            .unionByName(devices.select("appkey", "cpid", "arrival_ts", zero.alias("new_users"), one.alias("new_devices"))))
    sums = both.groupBy("appkey", "cpid", utc_format(F.col("arrival_ts"), DAY_FORMAT).alias("day")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("new_users", "new_devices")])
    return sums.withColumn("known_devices", F.col("new_users") - F.col("new_devices"))


def new_devices_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new users per app and channel, by whether their device was seen before in any app."""
    return new_devices(log_events(spark, data_dir), read_registry(spark, data_dir))


NEW_DEVICES_BY_CHANNEL_DAY_SQL = with_log("""
 judged AS (
  SELECT f.*, EXISTS (SELECT 1 FROM seen_identities r WHERE r.phone_udid IS NOT DISTINCT FROM f.phone_udid)
           OR EXISTS (SELECT 1 FROM first_seen e WHERE e.phone_udid IS NOT DISTINCT FROM f.phone_udid
                      AND (e.arrival_ts < f.arrival_ts OR (e.arrival_ts = f.arrival_ts AND e.seq < f.seq))) AS known
  FROM fresh_known f)""") + """
SELECT appkey, cpid, strftime(make_timestamp(epoch_us(arrival_ts)), '%Y%m%d') AS day, count(*) AS new_users,
       count(*) FILTER (NOT known) AS new_devices, count(*) FILTER (known) AS known_devices
FROM judged GROUP BY ALL"""


# --- the day so far ---------------------------------------------------------------------

SLOTS = 144  # ten-minute windows of a day


def so_far_today(interval: DataFrame) -> DataFrame:
    """Each app's new users per 10-minute window of every day that brought any, summed since midnight, beside the day before.

    ``interval`` has interval counts. Windows without new users, and the days before, are added as rows and
    combined by grouping, which matches null apps too.
    """
    minute = F.substring("start_minute", 11, 2).cast("int")
    slot = (F.substring("start_minute", DAY_LEN + 1, 2).cast("int") * 6 + F.floor(minute / 10)).cast("int")
    day = F.unix_date(F.to_date(F.substring("start_minute", 1, DAY_LEN), DAY_FORMAT))
    found = interval.select("appkey", day.alias("day"), slot.alias("slot"), "new_users")
    grid = found.select("appkey", "day").distinct().select(
        "appkey", "day", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"), F.lit(0).cast("long").alias("new_users"))
    filled = found.unionByName(grid).groupBy("appkey", "day", "slot").agg(F.sum("new_users").cast("long").alias("new_users"))
    since_midnight = Window.partitionBy("appkey", "day").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    sums = filled.withColumn("so_far", F.sum("new_users").over(since_midnight))
    none = F.lit(None).cast("long")
    both = sums.withColumn("day_before", none).unionByName(sums.select(
        "appkey", (F.col("day") + 1).alias("day"), "slot", none.alias("new_users"), none.alias("so_far"), F.col("so_far").alias("day_before")))
    label = F.concat(day_of(F.col("day")), F.lpad(F.floor(F.col("slot") / 6).cast("string"), 2, "0"), F.lpad((F.col("slot") % 6 * 10).cast("string"), 2, "0"))
    return (both.groupBy("appkey", "day", "slot").agg(*[F.max(c).alias(c) for c in ("new_users", "so_far", "day_before")])
            .filter("new_users IS NOT NULL")
            .select("appkey", label.alias("start_minute"), "new_users", "so_far", F.coalesce("day_before", F.lit(0)).alias("day_before")))


def new_users_so_far_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app's new users since midnight, every 10 minutes, beside the same time of the day before."""
    return so_far_today(new_users_with_history(spark, data_dir))


NEW_USERS_SO_FAR_TODAY_SQL = with_log(interval_cte("interval_counts", "fresh_known"), """
 found AS (SELECT appkey, strptime(start_minute, '%Y%m%d%H%M') AS start, sum(new_users) AS n FROM interval_counts GROUP BY ALL)
, days AS (SELECT DISTINCT appkey, date_trunc('day', start) AS day FROM found)
, grid AS (SELECT appkey, day, day + to_minutes(10 * slot) AS start FROM days, range(144) t(slot))""") + """
SELECT appkey, strftime(start, '%Y%m%d%H%M') AS start_minute,
       CAST(coalesce((SELECT sum(n) FROM found f WHERE f.appkey IS NOT DISTINCT FROM g.appkey AND f.start = g.start), 0) AS BIGINT) AS new_users,
       CAST(coalesce((SELECT sum(n) FROM found f WHERE f.appkey IS NOT DISTINCT FROM g.appkey AND f.start BETWEEN g.day AND g.start), 0) AS BIGINT) AS so_far,
       CAST(coalesce((SELECT sum(n) FROM found f WHERE f.appkey IS NOT DISTINCT FROM g.appkey
                      AND f.start BETWEEN g.day - INTERVAL 1 DAY AND g.start - INTERVAL 1 DAY), 0) AS BIGINT) AS day_before
FROM grid g"""


# --- user base from daily summaries -----------------------------------------------------

SKETCH_BITS = 16  # registers of a sketch, as a power of two: a standard error of 0.4 %


def store_day_summaries(events: DataFrame, path: str) -> None:
    """One sketch of the active identities per app and day, replacing the days present in ``events``."""
    number = day_number(F.col("arrival_ts")).alias("day")
    one = F.xxhash64(*identity.identity_keys()).alias("identity")
    sketches = events.select("appkey", number, one).groupBy("appkey", "day").agg(F.hll_sketch_agg("identity", F.lit(SKETCH_BITS)).alias("users"))
    overwrite_partitions(sketches, path, ["day"])


def growth(summaries: DataFrame, registry: DataFrame) -> DataFrame:
    """Weekly active users and user base per app and day, from stored summaries (appkey, day, users)."""
    base = (registry.select("appkey", F.xxhash64(*identity.identity_keys()).alias("identity")).groupBy("appkey")
            .agg(F.hll_sketch_agg("identity", F.lit(SKETCH_BITS)).alias("users")).withColumn("day", F.lit(-(1 << 30))))
    by_day = Window.partitionBy("appkey").orderBy("day")
    def union(window):
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).cast("double")
    return (summaries.select("appkey", "day", "users").unionByName(base)
            .select("appkey", "day", union(by_day.rangeBetween(-6, 0)).alias("active_week"),
                    union(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("user_base"))
            .filter(F.col("day") > -(1 << 30)).select("appkey", day_of(F.col("day")).alias("day"), "active_week", "user_base"))


def user_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's weekly active users and user base day by day, estimated from stored daily summaries."""
    path = run_dir(spark, "user_base_growth")
    store_day_summaries(log_events(spark, data_dir), path)
    return growth(spark.read.schema("appkey string, users binary, day int").parquet(path), read_registry(spark, data_dir))


# Exact numbers, which the estimates stay within 2 % of.
USER_BASE_SQL = with_log("""
 active AS (SELECT DISTINCT phone_udid, appkey, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS day FROM events)
, days AS (SELECT DISTINCT appkey, day FROM active)
, everyone AS (SELECT * FROM active UNION ALL SELECT phone_udid, appkey, DATE '1970-01-01' FROM seen_identities)""") + """
SELECT d.appkey, strftime(d.day, '%Y%m%d') AS day,
       CAST(count(DISTINCT (e.phone_udid, 0)) FILTER (e.day >= d.day - 6) AS DOUBLE) AS active_week,
       CAST(count(DISTINCT (e.phone_udid, 0)) AS DOUBLE) AS user_base
FROM days d JOIN everyone e ON e.appkey IS NOT DISTINCT FROM d.appkey AND e.day <= d.day
GROUP BY d.appkey, d.day"""
