"""Sink variants of the new-user job, for consumers of the older output layouts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.functions import render
from acqflow.operators import counts
from acqflow.operators.interval_lines import RECORD_FIELDS
from acqflow.streaming.new_users import NewUserJob


@dataclass
class PerBatchDirectoryJob(NewUserJob):
    """Each micro-batch's counts go to their own folder ``<prefix>-<batch time>-<batch id>``.

    The batch time is the end label of the newest window in the batch, which
    is the trigger time of an on-time batch. Both parts are the same when the
    batch is replayed, so a replay rewrites its own folder and no other.
    """

    prefix: str = "counts"

    def write_counts(self, interval: DataFrame, batch_id: int) -> None:
        interval = interval.persist(StorageLevel.MEMORY_AND_DISK)   # named, then written
        try:
            newest = interval.agg(F.max("end_minute")).first()[0]
            if newest is None:
                return
            target = f"{self.output_path}/{self.prefix}-{newest}-{batch_id}"
            interval.select(render.delimited_record([F.col(c) for c in RECORD_FIELDS], self.sep)
                            .alias("value")).write.mode("overwrite").text(target)
        finally:
            interval.unpersist()


@dataclass
class LatestBatchJob(NewUserJob):
    """Only the latest micro-batch's counts are kept, at one fixed path."""

    def write_counts(self, interval: DataFrame, batch_id: int) -> None:
        (interval.select(render.delimited_record([F.col(c) for c in RECORD_FIELDS], self.sep)
                         .alias("value")).write.mode("overwrite").text(self.output_path))


@dataclass
class ProcessingTimeJob(NewUserJob):
    """Counts labelled by the micro-batch's processing time instead of arrival time.

    All new users of a batch fall in one interval: start = processing minute
    minus the interval, end = processing minute minus one minute.
    """

    def process_batch(self, log: DataFrame, batch_id: int) -> None:
        self._now = dt.datetime.now(dt.timezone.utc).replace(second=0, microsecond=0)
        super().process_batch(log, batch_id)

    def write_counts(self, interval: DataFrame, batch_id: int) -> None:
        now = self._now
        start = (now - dt.timedelta(minutes=self.minutes)).strftime("%Y%m%d%H%M")
        end = (now - dt.timedelta(minutes=1)).strftime("%Y%m%d%H%M")
        per_batch = (interval.groupBy(*counts.DIMENSIONS)
                     .agg(F.sum("new_users").cast("long").alias("new_users"))
                     .select(*counts.DIMENSIONS, F.lit(start).alias("start_minute"),
                             F.lit(end).alias("end_minute"), "new_users"))
        super().write_counts(per_batch, batch_id)
