"""Stage tables: Parquet folders under one shared workspace.

Jobs hand data between stages through written tables, which also cuts long
lineages so a lost executor only recomputes from the last written stage. The
workspace lives under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage on a cluster.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


@dataclass(frozen=True)
class Store:
    """A folder of named Parquet tables."""

    spark: SparkSession
    root: str
    written: set[str] = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Store:
        """A new, empty workspace for one run of a job."""
        return cls(spark, f"{checkpoint_root(spark)}/doorgap-{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back."""
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        self.written.add(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def release(self, *names: str) -> None:
        """Free the disk of finished steps: tables that this run wrote and doesn't need again, and shuffle files.

        Spark deletes the shuffle files of a step once the garbage collector of its driver finds the
        step unreachable. A quiet driver may not collect for half an hour, so it is asked to.
        """
        for name in self.written.intersection(names):
            files, place = self._on_disk(name)
            files.delete(place, True)
            self.written.discard(name)
        self.spark.sparkContext._jvm.System.gc()

    def _on_disk(self, name: str) -> tuple:
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def exists(self, name: str) -> bool:
        files, place = self._on_disk(name)
        return bool(files.exists(place))

    def names(self, name: str) -> list[str]:
        """Names of what lies in folder ``name``, in order; none if there is no such folder."""
        files, place = self._on_disk(name)
        return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []
