"""Session settings and the shared folder that jobs write scratch data to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every acqflow job expects. Labels are rendered in UTC, AQE re-plans
# joins and shuffle sizes at run time, and dynamic partition overwrite lets a
# rerun replace only the partitions it writes. Rows go to Python in batches
# limited by bytes, so that long texts don't fill a worker's memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "acqflow",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with acqflow's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the recommended settings to an existing session.

    All of them are runtime SQL settings. The state store provider only affects
    streaming queries started from a new checkpoint: a checkpoint records the
    provider it was started with and keeps using it.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or demonstration output put it below this
    folder, which every executor can reach. It is never chosen by acqflow: a
    session without the setting is an error rather than a silent local path.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            conf_dir = jdir.get()
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return conf_dir.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/acqflow/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/acqflow/rdd-checkpoints")
    return jsc.getCheckpointDir().get()
