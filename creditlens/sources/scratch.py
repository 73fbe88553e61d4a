"""Intermediate tables of one run, kept in the folder that all executors share.

A job that reads the same expensive intermediate more than once, or that has to
cut a long lineage, writes it as Parquet and reads it back. The files survive a
lost executor. They go under ``spark.checkpoint.dir`` or the context's
checkpoint folder, and the run that wrote them removes them when it no longer
needs them. Only a local session may do without such a folder; it uses its
warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder for files that the driver and all executors read and write."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = spark.conf.get("spark.sql.warehouse.dir")
    # a plain path means whatever file system Spark uses by default
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return f"{path.toString().rstrip('/')}/creditlens"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of this run, in whichever file system Spark keeps it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class Scratch:
    """Named intermediate tables below one new folder.

    ``keep`` writes a table and reads it back, ``drop`` removes tables that are
    no longer read. Used as a context manager, it removes all that is left at
    the end; what ``result`` wrote stays, because the caller reads it later.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/scratch/{label}-{uuid.uuid4().hex}"
        self._paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A new folder for files that a job writes by itself; removed like a table."""
        if name in self._paths:
            raise ValueError(f"{name!r} is in use")
        self._paths[name] = f"{self.root}/work/{name}-{uuid.uuid4().hex[:8]}"
        return self._paths[name]

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            remove_folder(self.spark, self._paths.pop(name))

    def result(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/result-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.drop(*list(self._paths))
