"""Steps that several corpus operators need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqflow.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read from there.

    Cuts the lineage: later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """64-bit key of a row's own values, the same in every run; equal rows share it."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name).isNull(), F.col(name))])
