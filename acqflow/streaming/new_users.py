"""The new-user job: one function per micro-batch, shared by batch and streaming runs.

For batch N of the log:

1. parse payloads once; quarantine the unparsable ones to ``rejects/batch_id=N``;
2. take the first event of every identity in the batch;
3. drop identities the registry held before batch N (history + batches < N),
   reading only the registry's parts that can hold them;
4. write the survivors to the registry as batch N;
5. count the registry's batch N (read back, so the counts never recompute the
   batch) per app, channel, version and window, optionally without unknown
   apps, and write them as text records under ``day=D/batch_id=N``.

Every write replaces only batch N's own partitions, so a batch replayed after a
crash (between 4 and 5, say) produces exactly the same files. Counts are
additive: a window that spans two batches has a row from each, and readers sum.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqflow.functions import render
from acqflow.functions.json_events import EVENT_FIELDS
from acqflow.functions.labels import DAY_LEN, HOUR_LEN
from acqflow.operators import counts, identity
from acqflow.operators.events import parsed_payloads
from acqflow.operators.interval_lines import RECORD_FIELDS
from acqflow.operators.registry import IdentityRegistry, drop_known, parts_of
from acqflow.sinks import fs
from acqflow.sinks.partitioned import materialize, overwrite_partitions, replace_partition

RECORD_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])


@dataclass
class NewUserJob:
    """Paths and options of one new-user pipeline.

    ``sep`` is the record delimiter (tab; comma for the all-apps variant, which
    is then written as quoted CSV so delimiters inside values survive).
    ``on_registry_written`` is called after step 4, before step 5; monitoring
    hooks use it, and it lets tests stop a run at that point. With
    ``compact_every`` = k, every k-th batch folds the committed batches before
    it into a registry snapshot (a day of 10-minute batches is k = 144).
    """

    spark: SparkSession
    registry_root: str
    output_path: str
    rejects_path: str
    drop_unknown: bool = True
    sep: str = "\t"
    minutes: int = 10
    on_registry_written: Callable[[int], None] | None = None
    compact_every: int | None = None
    registry: IdentityRegistry = field(init=False)

    def __post_init__(self) -> None:
        self.registry = IdentityRegistry(self.spark, self.registry_root)

    # -- one batch ----------------------------------------------------------------
    def process_batch(self, log: DataFrame, batch_id: int) -> None:
        # Both steps are read twice. They are stored, not cached, so that a lost executor costs no second parse;
        # the next batch replaces them.
        staging = f"{self.registry.root}/staging"
        parsed_col = F.col("_p")
        parsed = materialize(parsed_payloads(log.select("seq", "arrival_ts", "value")).select(
            "seq", "arrival_ts",
            parsed_col.isNotNull().alias("valid"),
            *[parsed_col[n].alias(n) for n in EVENT_FIELDS],
            F.when(parsed_col.isNull(),
                   F.col("value")).alias("value"),
        ), f"{staging}/messages")
        rejects = (parsed.filter(~F.col("valid")).select("seq", "arrival_ts", "value")
                   .dropDuplicates(["seq"]))
        replace_partition(rejects, self.rejects_path, batch_id=str(batch_id))

        events = parsed.filter("valid").drop("value", "valid")
        firsts = materialize(identity.first_seen(events), f"{staging}/first-events")
        fresh = drop_known(firsts, self.registry.known_before(batch_id, parts_of(firsts)))
        self.registry.write_batch(batch_id, fresh)

        if self.on_registry_written is not None:
            self.on_registry_written(batch_id)

        self.count_batch(batch_id)
        # Batches before this one are committed, so they can be folded into a snapshot.
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.registry.compact(batch_id - 1)

    def count_batch(self, batch_id: int) -> None:
        """Count the identities that the registry has for a batch, and write the counts."""
        credited = self.registry.batch(batch_id).select(
            "phone_udid", "appkey", F.col("appkey").alias("app_name"), "cpid",
            "phone_softversion", F.col("first_ts").alias("arrival_ts"))
        if self.drop_unknown:
            credited = identity.known_app_events(credited)
        self.write_counts(counts.interval_counts(credited, self.minutes), batch_id)

    def write_counts(self, interval: DataFrame, batch_id: int) -> None:
        """Replace everything that batch ``batch_id`` wrote before, on whatever days.

        Counts lie below their day, so that reading a day lists that day's folder only. Which hours a
        batch wrote is recorded first; rollups read it to redo just these.
        """
        day = F.substring("start_minute", 1, DAY_LEN).alias("day")
        if self.sep == "\t":
            record = render.delimited_record([F.col(c) for c in RECORD_FIELDS], self.sep)
            out, fmt, options = interval.select(record.alias("value"), day), "text", {}
        else:
            text = [render.escaped(F.col(c)).alias(c) for c in counts.DIMENSIONS]
            out = interval.select(*text, *RECORD_FIELDS[4:], day)
            fmt, options = "csv", csv_options(self.sep, write=True)
        found = {(r.day, r.hour) for r in interval.select(day, F.substring("end_minute", 1, HOUR_LEN).alias("hour")).distinct().collect()}
        before = {(r.day, r.hour) for r in read_written_hours(self.spark, self.output_path, [batch_id]).collect()}
        replace_partition(self.spark.createDataFrame(sorted(found | before), WRITTEN_SCHEMA).coalesce(1),
                          f"{self.output_path}/{WRITTEN}", batch_id=str(batch_id))
        out = out.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(out, self.output_path, ["day", "batch_id"], fmt, options)
        for gone in {d for d, _ in before} - {d for d, _ in found}:
            replace_partition(out.drop("day", "batch_id").limit(0), self.output_path, fmt, day=gone, batch_id=str(batch_id))

    # -- reading the results back -----------------------------------------------------
    def output_rows(self, days: list[str] | None = None) -> DataFrame:
        """Every written interval row, with its ``day`` and ``batch_id``."""
        return read_interval_output(self.spark, self.output_path, self.sep, days)

    def totals(self) -> DataFrame:
        """One row per group and window, summed over the batches that wrote it."""
        return sum_batches(self.output_rows())


# Read-side null marker. The CSV parser already turns an unquoted empty field
# into null; this marker only stops a quoted empty field ("") from being read
# as null too, and a control-character string never occurs as a field.
_NO_NULL_TEXT = "\u0000\u0000"


def csv_options(sep: str, write: bool = True) -> dict[str, str]:
    """CSV settings that round-trip any text.

    Padding is kept, values holding the delimiter or quotes are quoted, null is
    written as an empty field and "" as a quoted empty field.
    """
    return {"sep": sep, "quote": '"', "escape": '"',
            "nullValue": "" if write else _NO_NULL_TEXT,
            "emptyValue": '""' if write else "", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


CSV_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RECORD_FIELDS[:-1]]
    + [T.StructField("new_users", T.LongType()), T.StructField("day", T.StringType()),
       T.StructField("batch_id", T.StringType())])


def parse_records(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Interval columns of delimited records in ``value``; other columns are kept."""
    f = render.split_record(F.col("value"), sep)
    keep = [c for c in lines.columns if c != "value"]
    return lines.select(
        *[render.unescaped(render.null_from_text(F.get(f, i))).alias(n) for i, n in enumerate(RECORD_FIELDS[:4])],
        F.get(f, 4).alias("start_minute"), F.get(f, 5).alias("end_minute"),
        F.get(f, 6).cast("long").alias("new_users"), *keep)


def read_records(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Interval rows from a folder of unpartitioned text records."""
    return parse_records(spark.read.schema("value string").text(path), sep)


# Record of the hours that each batch wrote, in a folder that readers of the counts pass over.
WRITTEN, WRITTEN_SCHEMA = "_written", "day string, hour string"


def read_written_hours(spark: SparkSession, path: str, batches: list[int]) -> DataFrame:
    """Days and hours that these batches of ``NewUserJob`` wrote counts for."""
    folders = [f"{path}/{WRITTEN}/batch_id={b}" for b in batches]
    folders = [f for f in folders if fs.exists(spark, f)]
    return spark.read.schema(WRITTEN_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], WRITTEN_SCHEMA)


def read_interval_output(spark: SparkSession, path: str, sep: str = "\t",
                         days: list[str] | None = None) -> DataFrame:
    """Interval rows written by ``NewUserJob``; with ``days``, no other day's folder is listed."""
    if days is None:
        folders = [path] if any(d.startswith("day=") for d in fs.list_dirs(spark, path)) else []
    else:
        folders = [f for f in (f"{path}/day={d}" for d in days) if fs.exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], CSV_RECORD_SCHEMA)
    reader = spark.read.option("basePath", path)
    if sep == "\t":
        rows = parse_records(reader.schema(RECORD_SCHEMA).format("text").load(folders), sep)
    else:
        rows = reader.schema(CSV_RECORD_SCHEMA).options(**csv_options(sep, write=False)).csv(folders)
        rows = rows.withColumns({c: render.unescaped(F.col(c)) for c in counts.DIMENSIONS})
    return rows if days is None else rows.filter(F.col("day").isin(days))


def sum_batches(rows: DataFrame) -> DataFrame:
    """Sum additive per-batch rows into one row per group and window."""
    return (rows.groupBy(*counts.DIMENSIONS, "start_minute", "end_minute")
            .agg(F.sum("new_users").cast("long").alias("new_users"))
            .select(*counts.INTERVAL_COLUMNS))
