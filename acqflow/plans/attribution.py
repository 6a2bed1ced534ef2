"""Reports on who earns the credit for new users: users paid for twice, and channels under other credit rules."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqflow.operators import events, identity
from acqflow.plans.log_sql import with_log
from acqflow.plans.registry_jobs import log_events
from acqflow.sources.tables import read_app_log, read_registry

# --- users credited twice ---------------------------------------------------------------

def double_credits(log: DataFrame, registry: DataFrame) -> DataFrame:
    """New identities whose user was known before under another spelling.

    Spellings of a user differ in the case of A to Z in the device or in spaces around the app. Events are
    reduced to identities first, so the windows see one row per spelling and registry entry, never a device's events.
    """
    seen = registry.select(*identity.IDENTITY, F.lit(True).alias("registered"))
    spellings = identity.first_seen(log).withColumn("registered", F.lit(False)).unionByName(seen, allowMissingColumns=True)
    user = [F.translate("phone_udid", ascii_uppercase, ascii_lowercase), F.trim("appkey")]
    by_user = Window.partitionBy(*user)
    at = F.when(~F.col("registered"), F.struct("arrival_ts", "seq"))
    judged = spellings.select(
        "*", at.alias("at"), F.min(at).over(by_user).alias("user_at"), F.max("registered").over(by_user).alias("user_registered"),
        F.max("registered").over(Window.partitionBy(*user, *identity.IDENTITY)).alias("itself_registered"))
    again = judged.filter(~F.col("itself_registered") & (F.col("user_registered") | (F.col("user_at") < F.col("at"))))
    return identity.known_app_events(again).select(
        *identity.IDENTITY, "cpid", F.col("arrival_ts").alias("first_ts"),
        F.when(F.col("user_registered"), "history").otherwise("log").alias("known_from"))


def double_credited_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users counted as new although their device was known to the app under another spelling."""
    return double_credits(log_events(spark, data_dir), read_registry(spark, data_dir))


DOUBLE_CREDITED_USERS_SQL = with_log(f"""
 heard AS (SELECT *, translate(phone_udid, '{ascii_uppercase}', '{ascii_lowercase}') AS device, trim(appkey, ' ') AS app FROM first_seen)
, registered AS (SELECT DISTINCT translate(phone_udid, '{ascii_uppercase}', '{ascii_lowercase}') AS device, trim(appkey, ' ') AS app
  FROM seen_identities)
, judged AS (
  SELECT n.phone_udid, n.appkey, n.cpid, n.arrival_ts AS first_ts,
         EXISTS (SELECT 1 FROM registered r WHERE r.device IS NOT DISTINCT FROM n.device AND r.app IS NOT DISTINCT FROM n.app) AS in_history,
         EXISTS (SELECT 1 FROM heard e WHERE e.device IS NOT DISTINCT FROM n.device AND e.app IS NOT DISTINCT FROM n.app
                 AND (e.arrival_ts < n.arrival_ts OR (e.arrival_ts = n.arrival_ts AND e.seq < n.seq))) AS in_log
  FROM heard n WHERE n.seq IN (SELECT seq FROM fresh_known))""") + """
SELECT phone_udid, appkey, cpid, first_ts, CASE WHEN in_history THEN 'history' ELSE 'log' END AS known_from
FROM judged WHERE in_history OR in_log"""


# --- credit for every contact -----------------------------------------------------------

def contact_credit(log: DataFrame, registry: DataFrame) -> DataFrame:
    """New users per app and channel by first, last and any contact, and by equal shares of all contacts.

    ``log`` has one event per message. Contacts are counted per identity and channel before anything is
    compared within an identity, so a device that sends a third of all events is one row per channel by then.
    """
    keys = identity.KEY_COLUMNS
    contact = F.struct("arrival_ts", "seq", "cpid", "phone_softversion")
    channels = identity.with_keys(log).groupBy(*keys, F.col("cpid").alias("channel")).agg(
        F.count(F.lit(1)).alias("contacts"), F.min(contact).alias("first"), F.max(contact).alias("last"))
    user = Window.partitionBy(*keys)
    compared = identity.not_in_registry(channels, registry).select(
        F.when(~F.col("_app_null"), F.col("_app")).alias("appkey"), "channel", "first", "last",
        F.min("first").over(user).alias("user_first"), F.max("last").over(user).alias("user_last"),
        (F.col("contacts") / F.sum("contacts").over(user)).alias("share"))
    users = identity.known_app_events(compared.select("*", "user_first.cpid", "user_first.phone_softversion"))
    return users.groupBy("appkey", F.col("channel").alias("cpid")).agg(
        F.count_if(F.col("first") == F.col("user_first")).alias("first_contact"),
        F.count_if(F.col("last") == F.col("user_last")).alias("last_contact"),
        F.count(F.lit(1)).alias("any_contact"), F.sum("share").alias("shared_credit"))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How an app's new users would be divided among channels if the first, last or every contact earned the credit."""
    return contact_credit(events.parse_events(read_app_log(spark, data_dir)), read_registry(spark, data_dir))


MULTI_TOUCH_ATTRIBUTION_SQL = with_log("""
 contacts AS (
  SELECT e.phone_udid, e.appkey, e.cpid,
         row_number() OVER (PARTITION BY e.phone_udid, e.appkey ORDER BY e.arrival_ts, e.seq) AS nth,
         count(*) OVER (PARTITION BY e.phone_udid, e.appkey) AS contacts
  FROM events e JOIN fresh_known n ON n.phone_udid IS NOT DISTINCT FROM e.phone_udid AND n.appkey IS NOT DISTINCT FROM e.appkey)""") + """
SELECT appkey, cpid, count(*) FILTER (nth = 1) AS first_contact, count(*) FILTER (nth = contacts) AS last_contact,
       count(DISTINCT (phone_udid, 0)) AS any_contact, sum(1 / contacts) AS shared_credit
FROM contacts GROUP BY ALL"""
