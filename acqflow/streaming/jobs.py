"""Starting the streaming jobs: triggers, checkpoints and stateful operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acqflow.functions.json_events import EVENT_FIELDS
from acqflow.operators.events import parsed_payloads
from acqflow.operators.identity import IDENTITY
from acqflow.streaming.credit_state import new_identities
from acqflow.streaming.new_users import NewUserJob

# The original job's micro-batch length; windows have the same length.
DEFAULT_TRIGGER = {"processingTime": "10 minutes"}

# Tasks over which the events of one busy identity are spread before they meet.
SPREAD = 32


def _once_per_identity(events: DataFrame) -> DataFrame:
    """One event of each identity over the stream's life.

    Events are first reduced to one per identity and share of the log, so a busy
    identity is spread over many tasks; the state holds up to ``SPREAD`` extra keys for it.
    """
    share = F.pmod(F.hash("seq"), F.lit(SPREAD)).alias("_share")
    return (events.select("*", share).dropDuplicates([*IDENTITY, "_share"]).drop("_share")
            .dropDuplicates(list(IDENTITY)))


def start_new_user_stream(job: NewUserJob, log_stream: DataFrame, checkpoint: str,
                          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``job.process_batch`` on every micro-batch of the log stream.

    Offsets are checkpointed before a batch runs and committed after it, so a
    stopped or crashed query resumes with the same batch id and the same input.
    """
    writer = (log_stream.writeStream.foreachBatch(job.process_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _events(log_stream: DataFrame) -> DataFrame:
    parsed = F.col("_p")
    return parsed_payloads(log_stream.select("seq", "arrival_ts", "value")).select(
        "seq", "arrival_ts", F.col("value"),
        parsed.isNotNull().alias("valid"),
        *[parsed[n].alias(n) for n in EVENT_FIELDS])


def start_distinct_identities(log_stream: DataFrame, path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Pass each (device, app) identity once over the stream's lifetime.

    ``dropDuplicates`` without a watermark keeps every identity in the state
    store forever (use the RocksDB provider so state lives off-heap and is
    checkpointed incrementally); no late row is dropped. The file sink is
    exactly-once, and the state survives restarts with the checkpoint.
    """
    first = _once_per_identity(_events(log_stream).filter("valid").select(*IDENTITY, "arrival_ts", "seq"))
    return (first.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start_rejects_stream(log_stream: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append unparsable messages to a rejects table on every batch."""
    bad = _events(log_stream).filter(~F.col("valid")).select("seq", "arrival_ts", "value")
    return (bad.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start_log_copy(log_stream: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Land the raw stream (value, arrival_ts, seq) as Parquet, duplicates included."""
    return (log_stream.select("value", "arrival_ts", "seq").writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start_new_users_state_store(job: NewUserJob, log_stream: DataFrame, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """The new-user count with lifetime de-duplication kept in the state store.

    The state (RocksDB, partitioned by identity) starts from the registry's history,
    which only the first batch of a new checkpoint reads. Each later batch touches
    the state of its own identities alone, writes the new ones to the registry
    folder for reference, and counts them. An identity is credited to the first of its
    events in the batch that brings it. Rejected payloads are not written here; run ``start_rejects_stream``.
    """
    events = _events(log_stream).filter("valid")
    fresh = new_identities(events, job.registry.history(), checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        job.registry.write_batch(batch_id, batch)
        job.count_batch(batch_id)

    return (fresh.writeStream.foreachBatch(per_batch).outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())
