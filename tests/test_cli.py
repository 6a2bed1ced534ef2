"""The command-line jobs on made-up data."""

import pytest

from acqflow import cli
from acqflow.plans import registry_jobs, rollups
from tests.oracle import spark_rows
from tests.tables import hand_log, write_tables


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("cli")), app_log=hand_log(),
                        seen=[("u8", "1002", -1)])


def test_batch_then_rollup(spark, hand_dir, tmp_path):
    root = str(tmp_path / "root")
    cli.main(["batch", "--log", f"{hand_dir}/app_log.parquet",
              "--history", f"{hand_dir}/seen_identities.parquet", "--root", root, "--batch-id", "7"])
    cli.main(["rollup", "--lines", f"{root}/intervals/day=20181122", "--period", "2018112212",
              "--out", str(tmp_path / "hourly"), "--rejects", str(tmp_path / "rej")])
    got = spark_rows(rollups.read_period_rollup(spark, str(tmp_path / "hourly"), "2018112212")
                     .select("appkey", "cpid", "new_users"))
    want = sorted([("1002", "c1", 3), ("1003", "c1", 1), ("1002", None, 1),
                   ("1002", "auto_update", 1), ("1002", "app store", 1)], key=repr)
    assert got == want


def test_rollup_refuses_bad_period(spark, tmp_path):
    with pytest.raises(ValueError):
        cli.main(["rollup", "--lines", str(tmp_path), "--period", "2018-11-22",
                  "--out", str(tmp_path / "o"), "--rejects", str(tmp_path / "r")])


def test_backfill(spark, hand_dir, tmp_path):
    cli.main(["backfill", "--log", f"{hand_dir}/app_log.parquet",
              "--history", f"{hand_dir}/seen_identities.parquet", "--day", "20181122",
              "--out", str(tmp_path / "bf")])
    from acqflow.streaming.new_users import read_records
    got = spark_rows(read_records(spark, str(tmp_path / "bf" / "day=20181122")))
    want = spark_rows(registry_jobs.new_users_with_history(spark, hand_dir))
    assert got == want


@pytest.mark.parametrize("mode", [[], ["--state-store"]])
def test_stream_catch_up(spark, hand_dir, tmp_path, mode):
    from acqflow.streaming.new_users import NewUserJob
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{hand_dir}/app_log.parquet").coalesce(1).write.parquet(landing)
    root = str(tmp_path / "root")
    cli.main(["stream", "--landing", landing, "--history", f"{hand_dir}/seen_identities.parquet",
              "--root", root, "--available-now", *mode])
    job = NewUserJob(spark=spark, registry_root=f"{root}/registry", output_path=f"{root}/intervals",
                     rejects_path=f"{root}/rejects")
    if mode:
        # State-store mode fixes the new identities, not which event is credited.
        from acqflow.operators import identity
        from acqflow.plans import acquisition
        want = acquisition.new_users_vs_history(spark, hand_dir).select(*identity.IDENTITY)
        assert spark_rows(job.registry.batches().select(*identity.IDENTITY)) == spark_rows(want)
    else:
        assert spark_rows(job.totals()) == spark_rows(registry_jobs.new_users_with_history(spark, hand_dir))
    assert spark.read.parquet(job.rejects_path).select("seq").distinct().count() == 4


def test_stream_rollup_of_chosen_hours(spark, hand_dir, tmp_path):
    from acqflow.plans.streams import ROLLUP_SCHEMA
    root = str(tmp_path / "root")
    cli.main(["batch", "--log", f"{hand_dir}/app_log.parquet",
              "--history", f"{hand_dir}/seen_identities.parquet", "--root", root, "--batch-id", "0"])
    out = str(tmp_path / "hourly")
    cli.main(["stream-rollup", "--root", root, "--hours", "2018112213", "--out", out])
    got = {(r.appkey, r.cpid, r.period, r.new_users)
           for r in spark.read.schema(ROLLUP_SCHEMA).parquet(out).collect()}
    # 13:00 brings u7 on c1; u8 (13:06) is in the registry history.
    assert got == {("1002", "c1", "2018112213", 1)}
