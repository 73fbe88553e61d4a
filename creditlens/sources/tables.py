"""Reading source tables and publishing result tables.

Source tables are Parquet datasets named ``<tables_dir>/<name>.parquet``.

Result tables go to a :class:`TableStore`: each write lands in a fresh version
folder and becomes visible only when a row naming it is appended to the store's
manifest, after the data write has committed. A reader therefore sees either
the previous complete version or the new complete version, never a half-written
table, and an interrupted job can simply be started again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.scratch import shared_root

SOURCE_TABLES = [
    "loan_applications",
    "credit_decisions",
    "status_updates",
    "landing_lines",
    "regional_indicators",
]


def source_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(source_path(tables_dir, name))


def table_row_counts(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """One row per table with its row count, repeated rows included.

    Each count is a metadata-friendly ``count(*)`` over its own scan; the
    per-table results are unioned into one small DataFrame.
    """
    names = list(names or SOURCE_TABLES)
    parts = [
        read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), F.col("n_rows").cast("bigint")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def work_root(spark: SparkSession, job: str) -> str:
    """A folder for a job's published tables under the cluster's shared folder."""
    return f"{shared_root(spark)}/{job}"


def input_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job that continues where its last call on the same input folder stopped."""
    return f"{work_root(spark, job)}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once and read it back, cutting its lineage.

    Used when a job consumes the same expensive intermediate (such as the
    current applications) in several branches: each branch then scans the
    written Parquet files instead of recomputing the shuffle that produced it.
    The files go to a fresh folder under the shared checkpoint folder and are
    removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{work_root(spark, 'stage')}/{label}-{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("written_at", T.TimestampNTZType(), False),
    ]
)


class PendingTable:
    """A table version that has been written but is not yet named in the manifest."""

    def __init__(self, name: str, version: str, path: str, table: DataFrame):
        self.name, self.version, self.path, self.table = name, version, path, table


class TableStore:
    """Versioned Parquet tables under one root folder, published through a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(MANIFEST_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(self.manifest_path)
            )
        except Exception as exc:  # the manifest does not exist before the first write
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def write(
        self,
        df: DataFrame,
        name: str,
        run_id: str | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and publish it; returns the written table.

        A failed write raises and publishes nothing.
        """
        pending = self.write_pending(df, name, partition_by)
        self.publish([pending], run_id)
        return pending.table

    def write_pending(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> "PendingTable":
        """Write a new version of ``name`` without publishing it yet (see :meth:`publish`)."""
        version = new_run_id()
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return PendingTable(name, version, path, self.spark.read.parquet(path))

    def publish(self, pending: list["PendingTable"], run_id: str | None = None) -> None:
        """Make written versions visible together: one manifest entry names them all.

        Each entry is its own folder, so concurrent jobs publishing into the
        same store never share a write path.
        """
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entries = self.spark.createDataFrame(
            [(p.name, p.version, p.path, run_id, None, now) for p in pending], MANIFEST_SCHEMA
        )
        entries.coalesce(1).write.mode("errorifexists").parquet(f"{self.manifest_path}/entry={new_run_id()}")

    def latest(self, run_id: str | None = None) -> DataFrame | None:
        """Manifest rows of the newest version of every table (of one run, if given)."""
        m = self._manifest()
        if m is None:
            return None
        if run_id is not None:
            m = m.filter(F.col("run_id") == run_id)
        w = Window.partitionBy("table_name").orderBy(F.col("version").desc())
        return m.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

    def open_run(self, last_table: str) -> str | None:
        """The newest run that has published something, but not yet ``last_table``."""
        m = self._manifest()
        if m is None:
            return None
        runs = m.where("run_id is not null").groupBy("run_id").agg(F.max(F.col("table_name") == last_table).alias("ended"))
        newest = runs.orderBy(F.col("run_id").desc()).first()
        return None if newest is None or newest.ended else newest.run_id

    def path_of(self, name: str, run_id: str | None = None) -> str | None:
        latest = self.latest(run_id)
        if latest is None:
            return None
        rows = latest.filter(F.col("table_name") == name).select("path").collect()
        return rows[0]["path"] if rows else None

    def find(self, name: str) -> DataFrame | None:
        """The newest version of a table, or None before it is first published."""
        path = self.path_of(name)
        return None if path is None else self.spark.read.parquet(path)

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        path = self.path_of(name, run_id)
        if path is None:
            raise KeyError(f"table {name!r} has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def inventory(self, run_id: str | None = None, names=None) -> DataFrame:
        """table_name and n_rows of the newest version of each published table (or of ``names``).

        Row counts are taken from the written files when asked for, one
        ``count(*)`` per table, which Parquet answers from its metadata.
        """
        latest = self.latest(run_id)
        rows = [] if latest is None else latest.select("table_name", "path").collect()
        parts = [
            self.spark.read.parquet(r.path).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
                F.lit(r.table_name).alias("table_name"), "n_rows"
            )
            for r in rows
            if names is None or r.table_name in names
        ]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, n_rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_log(self, df: DataFrame, name: str) -> None:
        """Add the rows of one stream micro-batch to the log ``name``.

        A batch that is replayed after a restart is in the log twice, so readers
        of a log must count a key once.
        """
        df.write.mode("append").parquet(f"{self.root}/{name}")

    def read_log(self, name: str, schema: T.StructType | str) -> DataFrame:
        """All rows of the log ``name``; none before the first micro-batch."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
