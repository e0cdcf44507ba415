"""The table store: where jobs keep the tables they publish.

Tables are Parquet folders under one root. The root is, in order, the
``spark.replenish.warehouse`` setting or ``<spark.sql.warehouse.dir>/replenish``;
on a cluster both point at shared storage. Tables built from one source
folder live in their own namespace below the root so that runs over
different sources never replace each other's tables.

Every write goes to a new version folder below the table's name, and readers
take the newest complete version. So a table is replaced whole, a reader that
began before a write keeps its files, a failed write changes nothing, and of two
writers at once the one that started last wins. No version is ever deleted here:
remove old ones by a rule of the storage once no reader can need them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "spark.replenish.warehouse"


def _default_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/replenish"


def run_copy(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder of this run, in the cluster's shared checkpoint folder.

    Later steps start from that copy and read only the columns they need.
    """
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = f"{folder}/copy-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named Parquet tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "TableStore":
        """The store namespace of the tables built from ``source_dir``."""
        base = (root or _default_root(spark)).rstrip("/")
        tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{base}/{tag}")

    def child(self, name: str) -> "TableStore":
        """A sub-namespace, e.g. for the versions of a stateful job."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _new_version(self, name: str) -> str:
        return f"{self.path(name)}/version-{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def _fs_path(self, path: str):
        context = self.spark.sparkContext
        hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path

    def names(self, folder: str) -> list[str]:
        """Names of the folders directly below ``folder``, sorted; none if it doesn't exist."""
        fs, path = self._fs_path(self.path(folder))
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())

    def newest(self, name: str) -> str | None:
        """Path of the newest complete version of table ``name``, None before the first."""
        for version in reversed(self.names(name)):
            fs, marker = self._fs_path(f"{self.path(name)}/{version}/_SUCCESS")
            if version.startswith("version-") and fs.exists(marker):
                return f"{self.path(name)}/{version}"
        return None

    def exists(self, name: str) -> bool:
        """True when table ``name`` was written completely."""
        return self.newest(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.newest(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {self.path(name)}")
        return self.spark.read.parquet(path)

    def read_all(self, folder: str) -> DataFrame | None:
        """The rows of all tables directly below ``folder``, which share one schema; None without any."""
        paths = [p for n in self.names(folder) if (p := self.newest(f"{folder}/{n}"))]
        # Each path is the root of its own table, so folder names give no columns.
        return self.spark.read.option("recursiveFileLookup", True).parquet(*paths) if paths else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              read_back: bool = True) -> DataFrame | None:
        """Replace table ``name`` with ``df`` and return the stored version.

        Reading the stored version cuts the lineage, so later jobs start from
        the files instead of recomputing the whole chain. Without ``read_back``
        the files of the new version aren't listed and nothing is returned.
        """
        path = self._new_version(name)
        df.write.partitionBy(*partition_by or []).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path) if read_back else None

    def write_csv(self, df: DataFrame, name: str) -> str:
        """Write a new version of a delimited text table with a header; returns its folder.

        Part files are numbered in partition order, so a sorted ``df`` stays
        sorted when its parts are read in name order.
        """
        path = self._new_version(name)
        (df.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
        return path
