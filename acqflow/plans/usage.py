"""Reports on how apps are used: devices that apps share, and moves between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqflow.functions.labels import DAY_FORMAT, utc_format
from acqflow.operators import identity
from acqflow.plans.log_sql import with_log
from acqflow.plans.registry_jobs import log_events
from acqflow.sources.tables import read_registry

# --- apps that share devices ------------------------------------------------------------

def shared_devices(identities: DataFrame) -> DataFrame:
    """Devices of each pair of apps that share any, from identities (repeats allowed).

    Devices are first counted by the set of apps they use. Pairs are then made once for each distinct set, and
    no set makes more pairs than the result has rows, not even that of a placeholder device found in every app.
    """
    used = identities.filter(~F.coalesce(F.col("appkey").contains(identity.UNKNOWN_APP_MARKER), F.lit(True)))
    sets = (used.groupBy("phone_udid").agg(F.array_sort(F.collect_set("appkey")).alias("apps"))
            .groupBy("apps").agg(F.count(F.lit(1)).alias("devices")))
    # An app pairs with itself too: these rows hold its own number of devices.
    later = F.slice("apps", F.col("pos") + 1, F.size("apps"))
    pairs = (sets.select("apps", "devices", F.posexplode("apps").alias("pos", "app_a"))
             .select("app_a", F.explode(later).alias("app_b"), "devices")
             .groupBy("app_a", "app_b").agg(F.sum("devices").alias("devices_both")))
    own = F.max(F.when(F.col("app_a") == F.col("app_b"), F.col("devices_both")))
    return (pairs.select("app_a", "app_b", own.over(Window.partitionBy("app_a")).alias("devices_a"),
                         own.over(Window.partitionBy("app_b")).alias("devices_b"), "devices_both")
            .filter("app_a != app_b"))


def app_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which apps share devices, to see where promoting one inside another would reach new people."""
    registered = read_registry(spark, data_dir).select(*identity.IDENTITY)
    return shared_devices(log_events(spark, data_dir).select(*identity.IDENTITY).unionByName(registered))


APP_OVERLAP_SQL = with_log("""
 used AS (SELECT phone_udid, appkey FROM events UNION SELECT phone_udid, appkey FROM seen_identities)
, named AS (SELECT * FROM used WHERE NOT contains(appkey, '未知应用'))
, sizes AS (SELECT appkey, count(*) AS devices FROM named GROUP BY appkey)""") + """
SELECT a.appkey AS app_a, b.appkey AS app_b, any_value(sa.devices) AS devices_a, any_value(sb.devices) AS devices_b, count(*) AS devices_both
FROM named a JOIN named b ON a.phone_udid IS NOT DISTINCT FROM b.phone_udid AND a.appkey < b.appkey
JOIN sizes sa ON sa.appkey = a.appkey JOIN sizes sb ON sb.appkey = b.appkey
GROUP BY a.appkey, b.appkey"""


# --- moves between versions -------------------------------------------------------------

STRETCH = "10 minutes"


def version_changes(events: DataFrame) -> DataFrame:
    """Identities per app that moved from one version to another, by UTC day of the first event with the later one.

    Events are compared within 10-minute stretches of an identity, then each stretch's first version with the last
    one before it, so that one task never has to order all events of a placeholder device. Redelivered copies
    stand side by side and change nothing.
    """
    user = list(identity.IDENTITY)
    dated = events.filter("phone_softversion IS NOT NULL").select(
        *user, F.window("arrival_ts", STRETCH)["start"].alias("stretch"), "arrival_ts", "seq", F.col("phone_softversion").alias("to_version"))
    in_order = Window.partitionBy(*user, "stretch").orderBy("arrival_ts", "seq")
    before = dated.withColumn("from_version", F.lag("to_version").over(in_order))
    move, at = F.struct("from_version", "to_version"), F.struct("arrival_ts", "seq")
    stretches = before.groupBy(*user, "stretch").agg(
        F.collect_set(F.when(F.col("from_version") != F.col("to_version"), move)).alias("moves"),
        F.min_by("to_version", at).alias("to_version"), F.max_by("to_version", at).alias("last_version"))
    joined = stretches.withColumn("from_version", F.lag("last_version").over(Window.partitionBy(*user).orderBy("stretch")))
    moves = joined.select(*user, utc_format(F.col("stretch"), DAY_FORMAT).alias("day"), F.explode(F.array_append("moves", move)).alias("move"))
    return (moves.select(*user, "day", "move.*").filter("from_version != to_version").distinct()
            .groupBy("appkey", "day", "from_version", "to_version").agg(F.count(F.lit(1)).alias("users")))


def version_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How an app's existing users move from one version to another each day."""
    return version_changes(log_events(spark, data_dir))


VERSION_CHANGES_BY_DAY_SQL = with_log("""
 moves AS (
  SELECT phone_udid, appkey, strftime(make_timestamp(epoch_us(arrival_ts)), '%Y%m%d') AS day,
         lag(phone_softversion) OVER (PARTITION BY phone_udid, appkey ORDER BY arrival_ts, seq) AS from_version,
         phone_softversion AS to_version
  FROM events WHERE phone_softversion IS NOT NULL)""") + """
SELECT appkey, day, from_version, to_version, count(DISTINCT (phone_udid, 0)) AS users
FROM moves WHERE from_version != to_version GROUP BY ALL"""
