"""Where a load writes its tables.

Every table of a run is written once to its own folder below the run's root,
then read back: later steps scan compact Parquet instead of re-running the
lineage that built it, and a lost executor recomputes from that file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketledger.session import new_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on the cluster file system (empty if absent)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "warehouse"):
        self.spark = spark
        self.root = root or new_work_dir(spark, label)
        self._versions: dict[str, int] = {}
        self._written: dict[int, tuple[str, DataFrame]] = {}
        for name in list_dirs(spark, self.root):
            done = [int(v[1:]) for v in list_dirs(spark, self.path(name)) if v.startswith("v")]
            if done:
                self._versions[name] = max(done)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             sort_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return the written table."""
        path = self.new_version(name)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.parquet(path)
        self._written[id(written)] = (f"{name}/v{self._versions[name]:04d}", written)
        return written

    def new_version(self, name: str) -> str:
        """The folder of the next version of table ``name``, not yet made."""
        self._versions[name] = self._versions.get(name, 0) + 1
        return os.path.join(self.root, name, f"v{self._versions[name]:04d}")

    def latest(self, name: str) -> DataFrame | None:
        v = self._versions.get(name)
        if not v:
            return None
        return self.spark.read.parquet(os.path.join(self.root, name, f"v{v:04d}"))

    def version_of(self, df: DataFrame) -> str | None:
        """``name/vNNNN`` of a table returned by ``save`` (or ``read_version``) of this store."""
        hit = self._written.get(id(df))
        return hit[0] if hit is not None and hit[1] is df else None

    def read_version(self, ref: str) -> DataFrame:
        df = self.spark.read.parquet(os.path.join(self.root, ref))
        self._written[id(df)] = (ref, df)
        return df
