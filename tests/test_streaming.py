"""Streaming jobs on made-up messages delivered in several files, with stops and restarts."""

import datetime as dt
import glob
import os

import pytest

from acqflow.operators import counts, identity
from acqflow.operators.registry import IdentityRegistry
from acqflow.plans import acquisition, registry_jobs
from acqflow.sources.log_stream import kafka_columns, read_log_files
from acqflow.sources.tables import APP_LOG_SCHEMA, read_registry
from acqflow.streaming import corrections, jobs
from acqflow.streaming.new_users import NewUserJob
from acqflow.streaming.variants import ProcessingTimeJob
from tests.oracle import spark_rows
from tests.tables import hand_log, write_tables

DRAIN = {"availableNow": True}


def _chunks():
    rows = sorted(hand_log(), key=lambda r: (r[1], r[0]))
    return [rows[:6], rows[6:13], rows[13:]]


def _stage(spark, landing, rows):
    # One file per delivery, written one after another so they are taken in order.
    spark.createDataFrame(rows, APP_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), app_log=hand_log(),
                        seen=[("u8", "1002", -1), ("u8", "1002", 3)])


@pytest.mark.parametrize("compact_every", [None, 1])
def test_restart_with_crash_equals_batch(spark, hand_dir, tmp_path, compact_every):
    root = str(tmp_path)
    landing = f"{root}/landing"
    attempts = []

    def stop_batch_one(batch_id):
        attempts.append(batch_id)
        if batch_id == 1 and attempts.count(1) == 1:
            raise Stop("after registry write")

    job = NewUserJob(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/out",
                     rejects_path=f"{root}/rejects", on_registry_written=stop_batch_one,
                     compact_every=compact_every)
    job.registry.import_history(read_registry(spark, hand_dir))

    def run():
        q = jobs.start_new_user_stream(job, read_log_files(spark, landing, 1), f"{root}/ckpt", DRAIN)
        try:
            q.awaitTermination()
            return True
        except Exception:
            return False

    first, second, third = _chunks()
    _stage(spark, landing, first)
    assert run()
    _stage(spark, landing, second)
    assert not run()            # stopped between the registry write and the count write
    assert run()                # batch 1 replayed from the checkpoint
    _stage(spark, landing, third)
    assert run()
    assert attempts == [0, 1, 1, 2]
    want = spark_rows(registry_jobs.new_users_with_history(spark, hand_dir))
    assert spark_rows(job.totals()) == want
    reg = job.registry.identities()
    assert reg.count() == reg.select(*identity.IDENTITY).distinct().count()
    assert reg.filter("phone_udid = 'u8'").count() == 1
    rejects = spark.read.parquet(f"{root}/rejects").select("seq").distinct()
    assert {r.seq for r in rejects.collect()} == {9, 17, 18, 19}


def test_distinct_identities_state_survives_restart(spark, hand_dir, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing"
    first, second, third = _chunks()
    _stage(spark, landing, first + second)
    jobs.start_distinct_identities(read_log_files(spark, landing), f"{root}/ids", f"{root}/ckpt",
                                   DRAIN).awaitTermination()
    _stage(spark, landing, third + first)   # first delivery repeated after the restart
    jobs.start_distinct_identities(read_log_files(spark, landing), f"{root}/ids", f"{root}/ckpt",
                                   DRAIN).awaitTermination()
    got = spark.read.parquet(f"{root}/ids").select(*identity.IDENTITY)
    assert got.count() == got.distinct().count()
    want = spark_rows(registry_jobs.log_events(spark, hand_dir).select(*identity.IDENTITY).distinct())
    assert spark_rows(got) == want


def test_processing_time_labels(spark, hand_dir, tmp_path):
    root = str(tmp_path)
    job = ProcessingTimeJob(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/out",
                            rejects_path=f"{root}/rejects")
    _stage(spark, f"{root}/landing", hand_log())
    jobs.start_new_user_stream(job, read_log_files(spark, f"{root}/landing"), f"{root}/ckpt",
                               DRAIN).awaitTermination()
    out = job.output_rows().collect()
    assert len({(r.start_minute, r.end_minute) for r in out}) == 1
    r = out[0]
    start = dt.datetime.strptime(r.start_minute, "%Y%m%d%H%M")
    end = dt.datetime.strptime(r.end_minute, "%Y%m%d%H%M")
    assert end - start == dt.timedelta(minutes=9)
    assert sum(x.new_users for x in out) == 9


def test_kafka_projection(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"k", b'{"appkey":"1"}', "mobile_info", 3, 17, ts, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    row = kafka_columns(records).first()
    assert row.value == '{"appkey":"1"}' and row.seq == (3 << 40) + 17
    assert row.arrival_ts == ts.replace(tzinfo=None)


def test_state_starts_from_the_history_and_reads_it_once(spark, hand_dir, tmp_path):
    root = str(tmp_path)
    landing = f"{root}/landing"
    job = NewUserJob(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/out",
                     rejects_path=f"{root}/rejects")
    job.registry.import_history(read_registry(spark, hand_dir))
    for turn, rows in enumerate(_chunks()):
        _stage(spark, landing, rows)
        jobs.start_new_users_state_store(job, read_log_files(spark, landing, 1), f"{root}/ckpt",
                                         DRAIN).awaitTermination()
        if turn == 0:  # were the history read again, these identities would be missing at the end
            everyone = registry_jobs.log_events(spark, hand_dir).selectExpr("phone_udid", "appkey", "-1L AS batch_id")
            job.registry.import_history(everyone, replace=True)
    # The chunks come in order, so each identity is credited to the same event as in a batch run.
    assert spark_rows(job.totals()) == spark_rows(registry_jobs.new_users_with_history(spark, hand_dir))
    exact = acquisition.new_users_vs_history(spark, hand_dir).select(*identity.IDENTITY)
    assert spark_rows(job.registry.batches().select(*identity.IDENTITY)) == spark_rows(exact)


def test_late_events_take_over_the_credit(spark, hand_dir, tmp_path):
    root = str(tmp_path)
    rows = sorted(hand_log(), key=lambda r: (r[1], r[0]))
    history = read_registry(spark, hand_dir)
    hours_written = []
    for chunk in (rows[13:], rows[:6] + rows[15:], rows[4:14]):  # the latest first, copies again, the middle last
        _stage(spark, f"{root}/landing", chunk)
        corrections.start_corrected_counts(read_log_files(spark, f"{root}/landing", 1), history, root, f"{root}/ckpt",
                                           DRAIN).awaitTermination()
        hours_written.append({f: os.path.getmtime(f) for f in glob.glob(f"{root}/counts/hour=*/*.parquet")})
    intervals = registry_jobs.new_users_with_history(spark, hand_dir)
    got = corrections.read_corrected(spark, root)
    assert spark_rows(got.select(*counts.INTERVAL_COLUMNS)) == spark_rows(intervals)
    hourly = corrections.read_corrected(spark, root, hourly=True).withColumnRenamed("hour", "period").select(*counts.PERIOD_COLUMNS)
    assert spark_rows(hourly) == spark_rows(counts.hourly(intervals).select(*counts.PERIOD_COLUMNS))
    # The last batch held nothing of 13 o'clock, so that hour's files are still those of the batch before.
    kept = [f for f in hours_written[2] if f in hours_written[1]]
    assert kept and all("hour=2018112213" in f for f in kept)


def test_credit_moves_back_batch_by_batch(spark, tmp_path):
    root, history = str(tmp_path), spark.createDataFrame([], "phone_udid string, appkey string, batch_id long")
    steps = []
    for seq, hour in ((1, 9), (2, 7), (4, 6), (2, 7), (5, 5)):  # made up: one user, mostly ever earlier events
        message = f'{{"phone_udid": "u1", "appkey": "1", "cpid": "c{hour}", "phone_softversion": "1"}}'
        _stage(spark, f"{root}/landing", [(seq, dt.datetime(2026, 3, 2, hour), None, message)])
        query = corrections.start_corrected_counts(read_log_files(spark, f"{root}/landing"), history, root, f"{root}/ckpt", DRAIN)
        query.awaitTermination()
        steps.append([(r.cpid, r.new_users) for r in corrections.read_corrected(spark, root).collect()])
        # Spark itself keeps the state; no Python call per user.
        assert [o.operatorName for o in query.lastProgress.stateOperators] == ["stateStoreSave"]
    assert steps == [[(f"c{hour}", 1)] for hour in (9, 7, 6, 6, 5)]


def test_registry_lookup_over_several_batches(spark, hand_dir, tmp_path):
    root = str(tmp_path)
    registry = IdentityRegistry(spark, f"{root}/registry")
    registry.import_history(read_registry(spark, hand_dir))
    for rows in (*_chunks(), _chunks()[0]):
        _stage(spark, f"{root}/landing", rows)
    corrections.start_registry_lookup(read_log_files(spark, f"{root}/landing", 1), registry, root, f"{root}/ckpt", DRAIN).awaitTermination()
    got = spark.read.schema(corrections.LOOKUP_SCHEMA).parquet(f"{root}/events").drop("batch_id").dropDuplicates(["seq"]).collect()
    assert len(got) == 15 and {r.seq: r.registered_batch for r in got if r.registered_batch is not None} == {16: -1}


def test_empty_log_gives_empty_counts(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "empty"), app_log=[], seen=[])
    root = str(tmp_path / "root")
    job = NewUserJob(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/out",
                     rejects_path=f"{root}/rejects")
    assert job.totals().count() == 0
    from acqflow.plans import registry_jobs as rj
    from acqflow.sources.tables import read_app_log
    job = rj.run_batch_job(spark, read_app_log(spark, folder), read_registry(spark, folder), root, batch_id=0)
    assert job.totals().count() == 0


def test_new_users_from_state_need_no_python_call_per_user(spark, hand_dir, tmp_path):
    root = str(tmp_path)
    job = NewUserJob(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/out", rejects_path=f"{root}/rejects")
    _stage(spark, f"{root}/landing", hand_log())
    query = jobs.start_new_users_state_store(job, read_log_files(spark, f"{root}/landing"), f"{root}/ckpt", DRAIN)
    query.awaitTermination()
    assert [o.operatorName for o in query.lastProgress.stateOperators] == ["stateStoreSave"]
    assert job.registry.batches().count() == len(registry_jobs.log_events(spark, hand_dir).select(*identity.IDENTITY).distinct().collect())
