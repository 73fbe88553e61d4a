"""What a continued job has already seen of its input tables.

A job that keeps its own tables up to date should read only new files. It also
has to notice when an earlier file was replaced or removed, because what it kept
then describes data that no longer exist. Files are told apart by path, size and
time of change. The job's tables live in a store of their own for as long as all
files seen before are still there; otherwise the job starts anew in a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources.tables import TableStore, input_root, new_run_id, read_table

FILES = "table_name string, file string, stamp string"


class Inputs:
    """The files of some input tables, and the store of the job that works them in."""

    def __init__(self, spark: SparkSession, job: str, tables_dir: str, names: list[str]):
        self.spark = spark
        self.tables = {name: read_table(spark, tables_dir, name) for name in names}
        self.files = {}
        for name, table in self.tables.items():
            found = table.selectExpr("_metadata.file_path AS file", "concat_ws(' ', _metadata.file_size, unix_micros(_metadata.file_modification_time)) AS stamp")
            self.files |= {(name, r.file): r.stamp for r in found.distinct().collect()}
        self.top = TableStore(spark, input_root(spark, job, tables_dir))
        last = self.top.find("inputs")
        seen = last.collect() if last is not None else []
        kept = bool(seen) and all(self.files.get((r.table_name, r.file)) == r.stamp for r in seen)
        self.generation = seen[0].generation if kept else new_run_id()
        if not kept or len(seen) < len(self.files):
            rows = [(self.generation, *key, stamp) for key, stamp in self.files.items()]
            self.top.write(spark.createDataFrame(rows, f"generation string, {FILES}"), "inputs")
        self.store = TableStore(spark, f"{self.top.root}/{self.generation}")

    def unseen(self, name: str) -> DataFrame:
        """The rows of the table's files that no finished run has worked in; the whole table at first."""
        done = self.store.find("files_worked_in")
        if done is None:
            return self.tables[name]
        old = {r.file for r in done.where(done.table_name == name).collect()}
        new = [file for table, file in self.files if table == name and file not in old]
        table = self.tables[name]
        return self.spark.read.schema(table.schema).parquet(*new) if new else table.limit(0)

    def any_unseen(self) -> bool:
        done = self.store.find("files_worked_in")
        return done is None or done.count() < len(self.files)

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Publishes new versions of the job's tables together with the note that all present files are worked in.

        The store above all generations names them too, so that readers find the newest tables there.
        """
        files = self.spark.createDataFrame([(*key, stamp) for key, stamp in self.files.items()], FILES)
        written = [self.store.write_pending(table, name) for name, table in tables.items()]
        if written:
            self.top.publish(written)
        self.store.publish([*written, self.store.write_pending(files, "files_worked_in")])
