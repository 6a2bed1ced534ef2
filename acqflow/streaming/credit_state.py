"""Which event each identity is credited to, kept as lifetime state of a stream.

The state is a running aggregate per identity, so Spark keeps and updates it without calling
Python. It starts from the registry's history, which is copied into a new checkpoint and read with
the first batch. From then on a batch touches only the state of its own identities, and a
restart goes on from the checkpoint without reading the history.

Batches are told apart by their start time, which the checkpoint keeps for batches that run again.
The clock must not go back from one batch to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.functions.json_events import EVENT_FIELDS
from acqflow.operators.identity import KEY_COLUMNS, with_keys
from acqflow.sinks import fs
from acqflow.sinks.partitioned import materialize

EVENT = ("arrival_ts", "seq", "cpid", "phone_softversion")
_HISTORY = 0  # stands for the batch of identities that the history holds


def _history_stream(history: DataFrame, checkpoint: str) -> DataFrame:
    """The identity keys of ``history`` as it was when ``checkpoint`` was new."""
    path = f"{checkpoint}/history"
    keys = with_keys(history.select("phone_udid", "appkey")).select(*KEY_COLUMNS)
    if not fs.exists(history.sparkSession, f"{path}/_SUCCESS"):
        materialize(keys.distinct(), path)
    return history.sparkSession.readStream.schema(keys.schema).parquet(path)


def _batches_of_identities(events: DataFrame, history: DataFrame, checkpoint: str, **more: Column) -> DataFrame:
    """State of the identities that a batch holds: ``first``, the earliest event of the batch that brought it, and ``latest`` batch.

    ``more`` names further aggregates. Identities of the history are left out.
    """
    batch = F.unix_micros(F.current_timestamp()).alias("batch")
    log = with_keys(events.select(*EVENT_FIELDS, "arrival_ts", "seq")).select(*KEY_COLUMNS, *EVENT, batch)
    seen = _history_stream(history, checkpoint).withColumn("batch", F.lit(_HISTORY).cast("long"))
    return (log.unionByName(seen, allowMissingColumns=True).groupBy(*KEY_COLUMNS)
            .agg(F.min(F.struct("batch", *EVENT)).alias("first"), F.max("batch").alias("latest"),
                 *[c.alias(name) for name, c in more.items()])
            .filter(F.col("first.batch") != _HISTORY)
            .withColumns({"phone_udid": F.when(~F.col("_udid_null"), F.col("_udid")),
                          "appkey": F.when(~F.col("_app_null"), F.col("_app"))}))


def new_identities(events: DataFrame, history: DataFrame, checkpoint: str) -> DataFrame:
    """Stream of the identities not in ``history``, each once, with its earliest event of the batch that brings it.

    ``events`` is a stream with the event fields, arrival_ts and seq; ``history`` a table of identities.
    """
    found = _batches_of_identities(events, history, checkpoint)
    return found.filter(F.col("first.batch") == F.col("latest")).select(
        "phone_udid", "appkey", *[F.col(f"first.{c}") for c in EVENT])


def credited_events(events: DataFrame, history: DataFrame, checkpoint: str) -> DataFrame:
    """Stream of the identities not in ``history`` whose earliest event so far came with this batch, and that event.

    ``first`` is null for an identity that the batch brings. Otherwise an earlier batch brought it,
    and ``first`` is the event that was credited then.
    """
    found = _batches_of_identities(events, history, checkpoint, earliest=F.min(F.struct(*EVENT, "batch")))
    first = F.when(F.col("first.batch") < F.col("latest"), F.struct(*[F.col(f"first.{c}") for c in EVENT]))
    return found.filter(F.col("earliest.batch") == F.col("latest")).select(
        "phone_udid", "appkey", *[F.col(f"earliest.{c}") for c in EVENT], first.alias("first"))
