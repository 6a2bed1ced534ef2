"""Streaming jobs run over the log files until the available input is consumed.

Each function streams ``app_log`` from ``data_dir`` with an ``availableNow``
trigger (the production trigger is every 10 minutes), writes below a fresh
folder in the shared checkpoint folder, and returns what the job wrote, read
back with Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqflow.functions.labels import HOUR_LEN, validate_period
from acqflow.operators import counts
from acqflow.operators.registry import IdentityRegistry
from acqflow.session import apply_job_conf, run_dir
from acqflow.sinks.partitioned import materialize, overwrite_partitions, replace_partition
from acqflow.sinks.fs import list_dirs
from acqflow.sources.log_stream import read_log_files
from acqflow.sources.tables import read_registry, table_path
from acqflow.streaming import jobs
from acqflow.streaming.corrections import LOOKUP_SCHEMA, read_corrected, start_corrected_counts, start_registry_lookup
from acqflow.streaming.new_users import NewUserJob, parse_records, read_interval_output, read_records, read_written_hours
from acqflow.streaming.variants import LatestBatchJob, PerBatchDirectoryJob, ProcessingTimeJob

DRAIN = {"availableNow": True}


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_files(spark, table_path(data_dir, "app_log"))


def run_job(spark: SparkSession, data_dir: str, job: NewUserJob, root: str) -> NewUserJob:
    """Import the registry history, then drain the log stream through ``job``."""
    apply_job_conf(spark)
    job.registry.import_history(read_registry(spark, data_dir))
    query = jobs.start_new_user_stream(job, _log_stream(spark, data_dir),
                                       f"{root}/checkpoint", DRAIN)
    query.awaitTermination()
    return job


def _new_user_job(spark: SparkSession, name: str, cls=NewUserJob, **options) -> tuple[NewUserJob, str]:
    root = run_dir(spark, name)
    job = cls(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/intervals",
              rejects_path=f"{root}/rejects", **options)
    return job, root


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main streaming job: new users per app, channel, version and 10 minutes."""
    job, root = _new_user_job(spark, "stream_new_users")
    return run_job(spark, data_dir, job, root).totals()


def stream_new_users_all_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-user counts without the unknown-app filter, as comma-separated records."""
    job, root = _new_user_job(spark, "stream_new_users_all_apps", drop_unknown=False, sep=",")
    return run_job(spark, data_dir, job, root).totals()


def stream_processing_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users labelled by each micro-batch's processing time."""
    job, root = _new_user_job(spark, "stream_processing_time_counts", cls=ProcessingTimeJob)
    run_job(spark, data_dir, job, root)
    return job.output_rows().select(*counts.INTERVAL_COLUMNS, "batch_id")


def sink_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's counts in its own folder named by batch time."""
    job, root = _new_user_job(spark, "sink_per_batch", cls=PerBatchDirectoryJob)
    run_job(spark, data_dir, job, root)
    if not any(d.startswith(f"{job.prefix}-") for d in list_dirs(spark, job.output_path)):
        return spark.createDataFrame([], RECORD_COLUMNS + ", batch_dir string")
    lines = spark.read.schema("value string").text(f"{job.output_path}/{job.prefix}-*")
    folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
    return parse_records(lines.select("value", folder.alias("batch_dir"))).select(*counts.INTERVAL_COLUMNS, "batch_dir")


def sink_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the latest micro-batch's counts, kept at one fixed path."""
    job, root = _new_user_job(spark, "sink_latest_batch", cls=LatestBatchJob)
    run_job(spark, data_dir, job, root)
    return read_records(spark, job.output_path).select(*counts.INTERVAL_COLUMNS)


def stream_output_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of the interval output the streaming job wrote, read from its folders."""
    job, root = _new_user_job(spark, "stream_output_hourly_rollup")
    run_job(spark, data_dir, job, root)
    out = f"{root}/hourly"
    rollup_stream_output(spark, job.output_path, out)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(out).select(*counts.PERIOD_COLUMNS)


RECORD_COLUMNS = ("appkey string, app_name string, cpid string, phone_softversion string, start_minute string, "
                  "end_minute string, new_users bigint")
ROLLUP_SCHEMA = ("appkey string, app_name string, cpid string, phone_softversion string, "
                 "new_users bigint, day string, period string")


def changed_hours(spark: SparkSession, output_path: str, batches: list[int]) -> list[str]:
    """Hours (yyyyMMddHH) that these batches of the stream wrote counts for."""
    return sorted(r.hour for r in read_written_hours(spark, output_path, batches).select("hour").distinct().collect())


def rollup_stream_output(spark: SparkSession, output_path: str, out_path: str,
                         hours: list[str] | None = None) -> None:
    """Sum the stream's interval rows per hour and store them under ``day=/period=``.

    Without ``hours`` (yyyyMMddHH), every hour present is replaced. With them, only those
    are, also where no row is left for one; ``changed_hours`` names those that new batches wrote.
    A window belongs to the hour of its end and is stored under the day of its start, so the
    days before are read too, and no others. Rows of all batches that wrote a window count.
    """
    days = None
    if hours is not None:
        ends = [dt.datetime.strptime(validate_period(hour)[:8], "%Y%m%d") for hour in hours]
        days = sorted({f"{d:%Y%m%d}" for end in ends for d in (end - dt.timedelta(days=1), end)})
    hourly = counts.rollup(read_interval_output(spark, output_path, days=days), HOUR_LEN)
    if hours is not None:
        hourly = hourly.filter(F.col("period").isin(hours))
        left = {r.period for r in hourly.select("period").distinct().collect()}
        for hour in set(hours) - left:
            replace_partition(hourly.drop("period").limit(0), out_path, day=hour[:8], period=hour)
    overwrite_partitions(hourly.withColumn("day", F.substring("period", 1, 8)), out_path, ["day", "period"])


def stream_distinct_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (device, app) identity once, from lifetime streaming state."""
    apply_job_conf(spark)
    root = run_dir(spark, "stream_distinct_identities")
    q = jobs.start_distinct_identities(_log_stream(spark, data_dir), f"{root}/identities",
                                       f"{root}/checkpoint", DRAIN)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/identities").select("phone_udid", "appkey")


def stream_new_users_state_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """New identities of the stream whose lifetime state replaces the registry lookup of each batch."""
    apply_job_conf(spark)
    job, root = _new_user_job(spark, "stream_new_users_state_store")
    job.registry.import_history(read_registry(spark, data_dir))
    log = _log_stream(spark, data_dir)
    running = [jobs.start_rejects_stream(log, job.rejects_path, f"{root}/checkpoint-rejects", DRAIN),
               jobs.start_new_users_state_store(job, log, f"{root}/checkpoint", DRAIN)]
    for query in running:
        query.awaitTermination()
    return job.registry.batches().select("phone_udid", "appkey")


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-user counts of the stream in which late events take over the credit that is theirs."""
    apply_job_conf(spark)
    root = run_dir(spark, "stream_late_corrections")
    history = materialize(read_registry(spark, data_dir), f"{root}/history")
    start_corrected_counts(_log_stream(spark, data_dir), history, root, f"{root}/checkpoint", DRAIN).awaitTermination()
    return read_corrected(spark, root).select(*counts.INTERVAL_COLUMNS)


def stream_registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the stream with the batch that first registered its identity."""
    apply_job_conf(spark)
    root = run_dir(spark, "stream_registry_lookup")
    registry = IdentityRegistry(spark, f"{root}/registry")
    registry.import_history(read_registry(spark, data_dir))
    start_registry_lookup(_log_stream(spark, data_dir), registry, root, f"{root}/checkpoint", DRAIN).awaitTermination()
    return spark.read.schema(LOOKUP_SCHEMA).parquet(f"{root}/events").drop("batch_id").dropDuplicates(["seq"])


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages appended by the stream, redelivered copies removed."""
    apply_job_conf(spark)
    root = run_dir(spark, "stream_rejects")
    q = jobs.start_rejects_stream(_log_stream(spark, data_dir), f"{root}/rejects",
                                  f"{root}/checkpoint", DRAIN)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/rejects").dropDuplicates(["seq"])


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log read as a stream with a fixed schema, landed as Parquet."""
    apply_job_conf(spark)
    root = run_dir(spark, "read_log_stream")
    q = jobs.start_log_copy(_log_stream(spark, data_dir), f"{root}/log", f"{root}/checkpoint", DRAIN)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/log").select("value", "arrival_ts", "seq")
