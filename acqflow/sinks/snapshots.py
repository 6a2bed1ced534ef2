"""Tables replaced atomically by writing numbered snapshots.

A write goes to a new folder ``v=<n>``; Spark's commit protocol adds
``_SUCCESS`` only when every task has committed. Readers take the highest
snapshot with that marker, so they see the old table or the new one, never a
half-written one, and the previous snapshot stays readable until it is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acqflow.sinks import fs


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            if name.startswith("v=") and name[2:].isdigit() \
                    and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def write(self, df: DataFrame) -> int:
        current = max([int(n[2:]) for n in fs.list_dirs(self.spark, self.root)
                       if n.startswith("v=") and n[2:].isdigit()] or [-1])
        version = current + 1
        df.write.mode("errorifexists").parquet(f"{self.root}/v={version}")
        return version

    def read(self) -> DataFrame:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={version}")
