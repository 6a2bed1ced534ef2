"""Jobs that maintain the identity registry and the stored new-user outputs."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqflow.functions import render
from acqflow.functions.labels import HOUR_FORMAT, utc_format, validate_period
from acqflow.operators import counts, events, identity
from acqflow.operators.registry import IdentityRegistry, drop_known
from acqflow.plans.log_sql import interval_cte, with_log
from acqflow.session import apply_job_conf, run_dir
from acqflow.sinks.partitioned import replace_partition
from acqflow.sinks.snapshots import SnapshotTable
from acqflow.sinks.upsert import insert_new_keys, read_table
from acqflow.sources.tables import read_app_log, read_registry
from acqflow.streaming.new_users import NewUserJob, read_records


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.parse_events(read_app_log(spark, data_dir), dedupe=False)


def new_users_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval new-user counts of the whole log checked against the registry.

    The batch equivalent of the streaming job's summed output: first event per
    identity, minus registry identities, minus unknown apps.
    """
    firsts = identity.new_first_events(log_events(spark, data_dir), read_registry(spark, data_dir))
    return counts.interval_counts(firsts)


NEW_USERS_WITH_HISTORY_SQL = with_log(interval_cte("interval_counts", "fresh_known")) + """
SELECT * FROM interval_counts"""

STREAM_REGISTRY_LOOKUP_SQL = with_log() + """
SELECT seq, arrival_ts, phone_udid, appkey,
       (SELECT min(batch_id) FROM seen_identities r WHERE r.phone_udid IS NOT DISTINCT FROM e.phone_udid
          AND r.appkey IS NOT DISTINCT FROM e.appkey) AS registered_batch
FROM events e"""

# Registry-checked counts without the unknown-app filter.
NEW_USERS_ALL_APPS_SQL = with_log(interval_cte("interval_counts", "fresh")) + """
SELECT * FROM interval_counts"""

# Hourly sums of the registry-checked counts.
HOURLY_WITH_HISTORY_SQL = with_log(interval_cte("interval_counts", "fresh_known")) + """
SELECT appkey, app_name, cpid, phone_softversion, substr(end_minute, 1, 10) AS period,
       CAST(sum(new_users) AS BIGINT) AS new_users
FROM interval_counts GROUP BY ALL"""


# --- registry maintenance -------------------------------------------------------------

def compact_registry_table(table: SnapshotTable) -> int:
    """Replace the registry table's current snapshot by its compacted form.

    The compacted rows become the next snapshot; readers see the old registry
    until that snapshot commits and the new one after, never a mix.
    """
    return table.write(identity.compact_registry(table.read()))


def registry_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry compacted to one row per identity with its first batch, swapped in atomically."""
    table = SnapshotTable(spark, run_dir(spark, "registry_compaction"))
    table.write(read_registry(spark, data_dir))      # the registry as it stands
    compact_registry_table(table)
    return table.read().select("phone_udid", "appkey", "batch_id")


REGISTRY_COMPACTION_SQL = """
SELECT phone_udid, appkey, min(batch_id) AS batch_id FROM seen_identities GROUP BY ALL"""


def merge_log_identities(registry: IdentityRegistry, log_events_df: DataFrame) -> int:
    """Add the log's identities the registry lacks as one new batch; returns rows added.

    Existing rows are untouched. A rerun finds nothing new and writes nothing.
    """
    batch_id = registry.next_batch_id()
    fresh = drop_known(identity.first_seen_keyed(log_events_df), registry.known_before(batch_id))
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = fresh.count()
        if added:
            registry.write_batch(batch_id, fresh)
        return added
    finally:
        fresh.unpersist()


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry identities plus the log's new ones, each once with its first batch."""
    registry = IdentityRegistry(spark, run_dir(spark, "registry_merge"))
    registry.import_history(read_registry(spark, data_dir))
    merge_log_identities(registry, log_events(spark, data_dir))
    return registry.identities()


ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("phone_udid", T.StringType()), T.StructField("appkey", T.StringType()),
    T.StructField("cpid", T.StringType()), T.StructField("phone_softversion", T.StringType()),
    T.StructField("first_ts", T.TimestampType())])


def new_identity_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly acquired identities with the channel, version and time that brought them."""
    path = run_dir(spark, "new_identity_attribution")
    firsts = identity.new_first_events(log_events(spark, data_dir), read_registry(spark, data_dir))
    rows = firsts.select("phone_udid", "appkey", "cpid", "phone_softversion",
                         F.col("arrival_ts").alias("first_ts"))
    insert_new_keys(spark, path, rows, identity.IDENTITY, ATTRIBUTION_SCHEMA)
    return read_table(spark, path, ATTRIBUTION_SCHEMA)


NEW_IDENTITY_ATTRIBUTION_SQL = with_log() + """
SELECT phone_udid, appkey, cpid, phone_softversion, arrival_ts AS first_ts FROM fresh_known"""


# --- batch job and backfill -------------------------------------------------------------

def run_batch_job(spark: SparkSession, log: DataFrame, history: DataFrame, root: str,
                  batch_id: int) -> NewUserJob:
    """The new-user job over a span of log files as one batch with id ``batch_id``."""
    apply_job_conf(spark)
    job = NewUserJob(spark=spark, registry_root=f"{root}/registry",
                     output_path=f"{root}/intervals", rejects_path=f"{root}/rejects")
    job.registry.import_history(history)
    job.process_batch(log, batch_id)
    return job


def batch_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the new-user job over all of the log, read back from its output."""
    job = run_batch_job(spark, read_app_log(spark, data_dir), read_registry(spark, data_dir),
                        run_dir(spark, "batch_new_users_job"), batch_id=0)
    return job.totals()


BATCH_NEW_USERS_JOB_SQL = NEW_USERS_WITH_HISTORY_SQL

# Day argument of the backfill example, inside the week the sample log covers.
BACKFILL_DAY = "20260304"


def backfill(spark: SparkSession, log_events_df: DataFrame, history: DataFrame, day: str,
             out_path: str) -> None:
    """Recompute one day's interval counts and replace only that day's folder.

    First events are taken over the log up to the day's end, so earlier days
    still use up identities; only first events of the day meet the registry.
    """
    start = dt.datetime.strptime(validate_period(day), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    until = F.timestamp_seconds(F.lit(int(start.timestamp()) + 86_400))
    firsts = identity.first_seen_keyed(log_events_df.filter(F.col("arrival_ts") < until))
    of_day = firsts.filter(F.col("arrival_ts") >= F.timestamp_seconds(F.lit(int(start.timestamp()))))
    day_rows = counts.interval_counts(identity.known_app_events(drop_known(of_day, history)))
    record = render.delimited_record([F.col(c) for c in counts.INTERVAL_COLUMNS])
    replace_partition(day_rows.select(record.alias("value")), out_path, fmt="text", day=day)


def backfill_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's counts recomputed and stored in its own day folder."""
    out = run_dir(spark, "backfill_day")
    backfill(spark, log_events(spark, data_dir), read_registry(spark, data_dir), BACKFILL_DAY, out)
    return read_records(spark, f"{out}/day={BACKFILL_DAY}").select(*counts.INTERVAL_COLUMNS)


BACKFILL_DAY_SQL = NEW_USERS_WITH_HISTORY_SQL + f"""
WHERE starts_with(start_minute, '{BACKFILL_DAY}')"""


def replay_hourly(registry: IdentityRegistry, log_events_df: DataFrame) -> None:
    """Register the log's new identities as one batch per hour, numbered by hours since 1970.

    Taken in time order, an identity is new in exactly one hour: that of its first event. So all
    batches are found in one pass; each is registered apart from the others,
    and a replay of an hour checks only history and earlier hours.
    """
    fresh = drop_known(identity.first_seen_keyed(log_events_df), registry.history())
    registry.write_batches(fresh, hour_number(F.col("arrival_ts")))


def hour_number(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def registry_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per hourly batch, counted from the registry that the batches went through.

    Unknown apps use up their identity but are not counted; hours with messages but no new user report zero.
    """
    registry = IdentityRegistry(spark, run_dir(spark, "registry_replay_batches"))
    registry.import_history(read_registry(spark, data_dir))
    replay_hourly(registry, log_events(spark, data_dir))
    per_hour = (identity.known_app_events(registry.batches()).groupBy("batch_id")
                .agg(F.count(F.lit(1)).cast("long").alias("new_users")))
    hours = read_app_log(spark, data_dir).select(hour_number(F.col("arrival_ts")).alias("batch_id")).distinct()
    start = F.timestamp_seconds(F.col("batch_id") * 3600)
    return (hours.join(per_hour, "batch_id", "left")
            .select(utc_format(start, HOUR_FORMAT).alias("batch_hour"),
                    F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")))


REGISTRY_REPLAY_BATCHES_SQL = with_log() + """
, hours AS (SELECT DISTINCT strftime(make_timestamp(epoch_us(arrival_ts)), '%Y%m%d%H') AS batch_hour FROM app_log)
SELECT h.batch_hour, CAST(count(f.seq) AS BIGINT) AS new_users
FROM hours h LEFT JOIN fresh_known f ON strftime(make_timestamp(epoch_us(f.arrival_ts)), '%Y%m%d%H') = h.batch_hour
GROUP BY h.batch_hour"""
