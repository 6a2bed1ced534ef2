"""The durable registry of identities already credited with a new user.

Identities are laid out by the hash of their key in ``PARTS`` parts, so that a
lookup reads only the parts that can hold the identities at hand.

Layout below one root folder:

* ``history/part=P/`` - identities imported from an earlier system, one row per
  identity with the smallest batch id it was registered under;
* ``batches/batch_id=N/`` - identities first credited by batch N of this
  registry's writer, with the event that brought them (channel, version, time),
  sorted by part, so that a scan skips the row groups of other parts;
* ``compacted/upto=C-<attempt>/part=P/`` - optional snapshots of history plus batches
  up to C in one table, committed when Spark's ``_SUCCESS`` marker is present.

Batch N is checked only against history and batches below N. A replayed batch
therefore never finds its own identities, and rewriting its partition gives the
same registry. Batches are appended as new partitions; committed rows are never
rewritten. A long-running stream compacts now and then: lookups then read the
newest committed snapshot plus only the batch folders after it, named
explicitly, so neither the number of batch folders nor their listing grows
with the stream's age. Compaction only adds folders; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqflow.operators import identity
from acqflow.sinks import fs
from acqflow.sinks.partitioned import overwrite_partitions, replace_partition

# Parts that identities are divided into; fixed for the life of a registry.
PARTS = 64

BATCH_SCHEMA = T.StructType([
    T.StructField("phone_udid", T.StringType()),
    T.StructField("appkey", T.StringType()),
    T.StructField("cpid", T.StringType()),
    T.StructField("phone_softversion", T.StringType()),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("phone_udid", T.StringType()),
    T.StructField("appkey", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
])

COMPACTED_SCHEMA = T.StructType([
    T.StructField("phone_udid", T.StringType()),
    T.StructField("appkey", T.StringType()),
    T.StructField("history_batch_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
])


def part_of_identity() -> Column:
    """The part that an identity belongs to."""
    return F.pmod(F.xxhash64(*identity.identity_keys()), F.lit(PARTS)).cast("int").alias("part")


def parts_of(identities: DataFrame) -> list[int]:
    """The parts that hold ``identities``: ``PARTS`` numbers at most."""
    return sorted(r.part for r in identities.select(part_of_identity()).distinct().collect())


def _write_parts(rows: DataFrame, path: str, mode: str) -> None:
    (rows.withColumn("part", part_of_identity()).hint("rebalance", "part").write.mode(mode)
     .option("partitionOverwriteMode", "static").partitionBy("part").parquet(path))


class IdentityRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = f"{self.root}/history"
        self.batches_path = f"{self.root}/batches"
        self.compacted_path = f"{self.root}/compacted"
        self.history_max_path = f"{self.root}/history_max"

    # -- writing ----------------------------------------------------------------
    def import_history(self, history: DataFrame, replace: bool = False) -> None:
        """Store compacted history once; a finished import is kept unless ``replace``.

        An import that was stopped has no ``_SUCCESS`` marker and is done again.

        The largest batch id of the raw import is kept too (one row), so ids
        given to new identities exceed every imported id, including ids that
        compaction dropped in favour of an identity's smaller one.
        """
        if replace or not fs.exists(self.spark, f"{self.history_path}/_SUCCESS"):
            history.agg(F.max("batch_id").alias("max_batch_id")).coalesce(1) \
                .write.mode("overwrite").parquet(self.history_max_path)
            _write_parts(identity.compact_registry(history), self.history_path, "overwrite")

    def write_batch(self, batch_id: int, first_events: DataFrame) -> None:
        """Replace batch ``batch_id``'s partition with these new first events."""
        rows = first_events.select(
            "phone_udid", "appkey", "cpid", "phone_softversion",
            F.col("arrival_ts").alias("first_ts"), "seq", part_of_identity())
        replace_partition(rows.sortWithinPartitions("part"), self.batches_path, batch_id=str(batch_id))

    def write_batches(self, first_events: DataFrame, batch_id: Column) -> None:
        """Register new first events as many batches in one write, each under its own ``batch_id``."""
        rows = first_events.select(
            "phone_udid", "appkey", "cpid", "phone_softversion",
            F.col("arrival_ts").alias("first_ts"), "seq", part_of_identity(), batch_id.alias("batch_id"))
        overwrite_partitions(rows, self.batches_path, ["batch_id"])

    def compact(self, upto: int) -> str:
        """Write history plus batches up to ``upto`` as one snapshot; returns its folder.

        Only committed batches may be compacted (``upto`` below any batch that
        can still be replayed). Each attempt writes its own folder, so a failed
        attempt leaves an uncommitted folder that readers ignore.
        """
        rows = self._known_upto(upto, with_ids=True)
        compacted = rows.groupBy(*identity.IDENTITY).agg(
            F.min("history_batch_id").alias("history_batch_id"), F.min("batch_id").alias("batch_id"))
        target = f"{self.compacted_path}/upto={upto}-{uuid.uuid4().hex[:12]}"
        _write_parts(compacted, target, "errorifexists")
        return target

    # -- reading ----------------------------------------------------------------
    def history(self, parts: list[int] | None = None) -> DataFrame:
        """Imported identities, of all or some parts."""
        if not fs.exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        rows = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        return rows if parts is None else rows.filter(F.col("part").isin(parts))

    def _batch_ids(self) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(self.spark, self.batches_path)
                      if d.startswith("batch_id="))

    def _read_batches(self, ids: list[int]) -> DataFrame:
        """Only the named batch folders are listed and read."""
        if not ids:
            return self.spark.createDataFrame([], BATCH_SCHEMA)
        paths = [f"{self.batches_path}/batch_id={i}" for i in ids]
        return (self.spark.read.schema(BATCH_SCHEMA).option("basePath", self.batches_path)
                .parquet(*paths))

    def batches(self) -> DataFrame:
        return self._read_batches(self._batch_ids())

    def batch(self, batch_id: int) -> DataFrame:
        return self._read_batches([batch_id])

    def latest_compaction(self) -> tuple[int, str] | None:
        """(upto, folder) of the newest committed snapshot, if any."""
        best = None
        for name in fs.list_dirs(self.spark, self.compacted_path):
            if not name.startswith("upto="):
                continue
            folder = f"{self.compacted_path}/{name}"
            upto = int(name[len("upto="):].split("-", 1)[0])
            if fs.exists(self.spark, f"{folder}/_SUCCESS") and (best is None or upto > best[0]):
                best = (upto, folder)
        return best

    def _known_upto(self, last: int, with_ids: bool = False, parts: list[int] | None = None) -> DataFrame:
        """Identities of history and of batches up to ``last`` (inclusive), of all or some parts."""
        snap = self.latest_compaction()
        if snap is not None and snap[0] <= last:
            base = self.spark.read.schema(COMPACTED_SCHEMA).parquet(snap[1])
            later = [i for i in self._batch_ids() if snap[0] < i <= last]
        else:
            base = self.history().select(
                *identity.IDENTITY, F.col("batch_id").alias("history_batch_id"),
                F.lit(None).cast("long").alias("batch_id"), "part")
            later = [i for i in self._batch_ids() if i <= last]
        added = self._read_batches(later).select(
            *identity.IDENTITY, F.lit(None).cast("long").alias("history_batch_id"), "batch_id", "part")
        rows = base.unionByName(added)
        if parts is not None:
            rows = rows.filter(F.col("part").isin(parts))
        return rows if with_ids else rows.select(*identity.IDENTITY)

    def known_before(self, batch_id: int, parts: list[int] | None = None) -> DataFrame:
        """Identities registered by history or by batches below ``batch_id``; with ``parts``, only these are read."""
        return self._known_upto(batch_id - 1, parts=parts)

    def next_batch_id(self) -> int:
        ids = self._batch_ids()
        return ids[-1] + 1 if ids else 0

    def identities(self) -> DataFrame:
        """Every identity once: history keeps its batch id, batches come after it.

        A batch's reported id is the largest history id plus one plus its
        number, so ids never decrease with the time identities were added.
        """
        if fs.exists(self.spark, self.history_max_path):
            base = self.spark.read.parquet(self.history_max_path).first()[0]
        else:
            base = self.history().agg(F.max("batch_id")).first()[0]
        base = -1 if base is None else int(base)
        ids = self._batch_ids()
        rows = self._known_upto(ids[-1] if ids else -1, with_ids=True)
        return rows.select(
            *identity.IDENTITY,
            F.coalesce("history_batch_id", F.lit(base + 1) + F.col("batch_id")).alias("batch_id"),
            F.when(F.col("history_batch_id").isNotNull(), F.lit("history"))
            .otherwise(F.lit("log")).alias("source"))


def drop_known(first_events: DataFrame, known: DataFrame) -> DataFrame:
    """First events whose identity is not in ``known``; Spark picks the join by measured bytes."""
    return identity.not_in_registry(first_events, known).drop(*identity.KEY_COLUMNS)
