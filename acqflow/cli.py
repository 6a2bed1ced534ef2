"""Command-line entry for ``spark-submit``: run one acqflow job with explicit paths.

Examples::

    spark-submit --py-files acqflow.zip acqflow/cli.py stream --kafka broker:9092 --topic mobile_info \\
        --history /data/seen_identities --root /data/acqflow
    spark-submit --py-files acqflow.zip acqflow/cli.py rollup --lines /data/acqflow/intervals/day=20260304 \\
        --period 2026030412 --out /data/acqflow/hourly --rejects /data/acqflow/hourly_rejects
"""

from __future__ import annotations

import argparse

from acqflow.functions.labels import validate_period
from acqflow.plans.registry_jobs import backfill, run_batch_job
from acqflow.plans.rollups import run_period_rollup
from acqflow.plans.streams import changed_hours, rollup_stream_output
from acqflow.operators import events
from acqflow.session import apply_job_conf, build_session
from acqflow.sources.log_stream import read_kafka_log, read_log_files
from acqflow.sources.tables import APP_LOG_SCHEMA, REGISTRY_SCHEMA
from acqflow.streaming.jobs import (
    start_new_user_stream, start_new_users_state_store, start_rejects_stream,
)
from acqflow.streaming.new_users import NewUserJob


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="acqflow")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("stream", help="new-user counts from the log stream, every 10 minutes")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--landing", help="folder of Parquet log files")
    s.add_argument("--topic", help="required with --kafka")
    s.add_argument("--history", required=True, help="Parquet registry history to import once")
    s.add_argument("--root", required=True, help="folder for registry, output, rejects, checkpoint")
    s.add_argument("--all-apps", action="store_true", help="keep unknown apps; comma records")
    s.add_argument("--trigger", default="10 minutes")
    s.add_argument("--available-now", action="store_true",
                   help="process what is available, then stop (catch-up runs)")
    s.add_argument("--state-store", action="store_true",
                   help="keep lifetime identities in the state store instead of reading the registry")

    b = sub.add_parser("batch", help="new-user counts over a span of log files as one batch")
    b.add_argument("--log", required=True)
    b.add_argument("--history", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--batch-id", type=int, required=True,
                   help="number of this span of the log; a rerun with the same number replaces it")

    r = sub.add_parser("rollup", help="sum one day or hour of interval records")
    r.add_argument("--lines", required=True, help="text interval records to read")
    r.add_argument("--period", required=True, help="yyyyMMdd or yyyyMMddHH")
    r.add_argument("--out", required=True)
    r.add_argument("--rejects", required=True)

    h = sub.add_parser("stream-rollup", help="hourly sums of the streaming job's interval output")
    h.add_argument("--root", required=True, help="the streaming job's root folder")
    some = h.add_mutually_exclusive_group()
    some.add_argument("--hours", nargs="*", help="yyyyMMddHH hours to roll up (default: all)")
    some.add_argument("--batches", nargs="*", type=int, help="redo only the hours that these batches wrote")
    h.add_argument("--out", required=True)

    f = sub.add_parser("backfill", help="recompute one day's interval counts")
    f.add_argument("--log", required=True)
    f.add_argument("--history", required=True)
    f.add_argument("--day", required=True)
    f.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "stream" and args.kafka and not args.topic:
        parser.error("--kafka needs --topic")
    spark = build_session(app_name=f"acqflow-{args.job}")
    apply_job_conf(spark)
    if args.job == "stream":
        job = NewUserJob(spark=spark, registry_root=f"{args.root}/registry",
                         output_path=f"{args.root}/intervals", rejects_path=f"{args.root}/rejects",
                         drop_unknown=not args.all_apps, sep="," if args.all_apps else "\t")
        job.registry.import_history(spark.read.schema(REGISTRY_SCHEMA).parquet(args.history))
        source = (read_kafka_log(spark, args.kafka, args.topic) if args.kafka
                  else read_log_files(spark, args.landing))
        trigger = {"availableNow": True} if args.available_now else {"processingTime": args.trigger}
        if args.state_store:
            rejects = start_rejects_stream(source, job.rejects_path,
                                           f"{args.root}/checkpoint-rejects", trigger)
            start_new_users_state_store(job, source, f"{args.root}/checkpoint", trigger).awaitTermination()
            rejects.awaitTermination()
        else:
            start_new_user_stream(job, source, f"{args.root}/checkpoint", trigger).awaitTermination()
    elif args.job == "batch":
        run_batch_job(spark, spark.read.schema(APP_LOG_SCHEMA).parquet(args.log),
                      spark.read.schema(REGISTRY_SCHEMA).parquet(args.history), args.root,
                      args.batch_id)
    elif args.job == "rollup":
        validate_period(args.period)
        lines = spark.read.text(args.lines).selectExpr(
            "input_file_name() AS path", "CAST(NULL AS INT) AS line_no", "value AS line")
        run_period_rollup(lines, args.period, args.out, args.rejects)
    elif args.job == "stream-rollup":
        hours = changed_hours(spark, f"{args.root}/intervals", args.batches) if args.batches else args.hours or None
        rollup_stream_output(spark, f"{args.root}/intervals", args.out, hours)
    elif args.job == "backfill":
        log = spark.read.schema(APP_LOG_SCHEMA).parquet(args.log)
        backfill(spark, events.parse_events(log, dedupe=False),
                 spark.read.schema(REGISTRY_SCHEMA).parquet(args.history), args.day, args.out)


if __name__ == "__main__":
    main()
