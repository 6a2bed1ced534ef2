"""Live new-user counts that late events correct, and registry lookups for a stream of events.

Corrected counts, below one root folder:

* ``moved/batch_id=N/`` - identities whose credit batch N moved to an earlier event, with that event;
* ``changes/hour=H/batch_id=N/`` - what batch N added to or took from the counts of hour H;
* ``counts/hour=H/`` - the hour's counts per 10 minutes and for the whole hour, which are
  written together and so always agree.

After a batch only the hours that it changed are summed again, from their own changes. A batch
that runs again after a crash replaces its own changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acqflow.functions.labels import HOUR_LEN
from acqflow.operators import counts, events, identity
from acqflow.operators.registry import IdentityRegistry, parts_of
from acqflow.sinks import fs
from acqflow.sinks.partitioned import materialize, overwrite_partitions, replace_partition
from acqflow.streaming.credit_state import EVENT, credited_events

CHANGES_SCHEMA = ("appkey string, app_name string, cpid string, phone_softversion string, start_minute string, end_minute string, "
                  "new_users long, hour string, batch_id long")
LOOKUP_SCHEMA = "seq long, arrival_ts timestamp, phone_udid string, appkey string, registered_batch long"


def with_withdrawn(credits: DataFrame, batch_id: int, root: str) -> DataFrame:
    """``credits`` of one batch with change +1, and the events that lost the credit to them with change -1.

    The event credited before is the first one, or that of the latest of the batches that moved the credit
    already. Only these moves are read again, and only by a batch that moves credit itself.
    """
    spark, event = credits.sparkSession, [*identity.IDENTITY, *EVENT]
    gained = credits.select(*event, F.lit(1).alias("change"))
    moved = credits.filter("first IS NOT NULL")
    if moved.isEmpty():
        return gained
    replace_partition(moved.select(*event), f"{root}/moved", batch_id=str(batch_id))
    keys = identity.with_keys(moved).select(*identity.KEY_COLUMNS)
    before = identity.with_keys(spark.read.schema(gained.drop("change").schema.add("batch_id", "long")).parquet(f"{root}/moved")
                                .filter(F.col("batch_id") < batch_id).select(*event)).join(keys, list(identity.KEY_COLUMNS), "left_semi")
    once = moved.select(*identity.IDENTITY, "first.*").unionByName(before.select(*event))
    lost = once.groupBy(*identity.IDENTITY).agg(F.min(F.struct(*EVENT)).alias("lost"))
    return gained.unionByName(lost.select(*identity.IDENTITY, "lost.*", F.lit(-1).alias("change")))


def apply_changes(credits: DataFrame, batch_id: int, root: str) -> None:
    """Store what one batch changed, and sum the changed hours again.

    ``credits`` has the credited events with change +1, and -1 for those that lost the credit. The
    unknown-app filter looks at each event, so a correction can take a user out of the counts or bring one in.
    """
    spark = credits.sparkSession
    known = identity.known_app_events(credits.withColumn("app_name", F.col("appkey")))
    changed = counts.interval_counts(known, count=F.sum("change")).filter("new_users <> 0").select(
        "*", F.substring("start_minute", 1, HOUR_LEN).alias("hour"), F.lit(batch_id).cast("long").alias("batch_id"))
    changed = materialize(changed, f"{root}/staging")
    hours = [r.hour for r in changed.select("hour").distinct().collect()]
    if not hours:
        return
    overwrite_partitions(changed, f"{root}/changes", ["hour", "batch_id"])
    changes = spark.read.schema(CHANGES_SCHEMA).option("basePath", f"{root}/changes").parquet(
        *[f"{root}/changes/hour={h}" for h in hours])
    # Groups that lost all their users stay as zeros, so that their hour is replaced too; readers drop them.
    hour, window = [*counts.DIMENSIONS, "hour"], ["start_minute", "end_minute"]
    sums = changes.groupingSets([[F.col(c) for c in hour], [F.col(c) for c in hour + window]], *hour, *window).agg(
        F.sum("new_users").alias("new_users"))
    overwrite_partitions(sums, f"{root}/counts", ["hour"])


def start_corrected_counts(log_stream: DataFrame, history: DataFrame, root: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """New-user counts in which each identity is credited to its earliest event so far, however late it comes."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The stored copy is read several times, so that the stream's state is asked only once.
        credits = materialize(batch, f"{root}/credits")
        apply_changes(with_withdrawn(credits, batch_id, root), batch_id, root)

    credits = credited_events(events.parse_events(log_stream, dedupe=False), history, checkpoint)
    return (credits.writeStream.foreachBatch(per_batch).outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_corrected(spark: SparkSession, root: str, hourly: bool = False) -> DataFrame:
    """The counts per 10 minutes, or per hour, as they stand."""
    schema = CHANGES_SCHEMA.removesuffix(", batch_id long")
    if not fs.exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{root}/counts").filter("new_users > 0")
    return rows.filter("start_minute IS NULL").drop("start_minute", "end_minute") if hourly else rows.filter("start_minute IS NOT NULL")


def start_registry_lookup(log_stream: DataFrame, registry: IdentityRegistry, root: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Mark each event with the batch that first registered its identity, null if none did.

    A batch reads only the registry's parts that can hold its identities. Redelivered copies are written again; readers
    drop them by ``seq``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        found = materialize(identity.with_keys(batch.select("seq", "arrival_ts", *identity.IDENTITY)), f"{root}/staging")
        known = identity.with_keys(registry.history(parts_of(found))).select(
            *identity.KEY_COLUMNS, F.col("batch_id").alias("registered_batch"))
        marked = found.join(known, list(identity.KEY_COLUMNS), "left").drop(*identity.KEY_COLUMNS)
        replace_partition(marked, f"{root}/events", batch_id=str(batch_id))

    return (events.parse_events(log_stream, dedupe=False).writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
