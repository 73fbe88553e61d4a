"""Batch ingest of the landing CSV exports into the raw application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources import landing
from creditlens.sources.tables import TableStore, new_run_id, read_table, stage, work_root


def ingest(lines: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Parse the lines, write the quarantine of rejected lines, replace the raw table; return it as written.

    The parse is written once; the quarantine and the raw table are both
    selected from that written copy, so the lines are parsed a single time.
    """
    parsed = stage(landing.parse_landing(lines), "landing_parsed")
    quarantine = store.write_pending(landing.rejected_rows(parsed), "landing_quarantine")
    raw = store.write_pending(landing.accepted_rows(parsed), "raw_export")
    store.publish([quarantine, raw], run_id)
    return raw.table


def ingest_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landing exports under the fixed schema, quarantine bad lines, publish the raw table."""
    store = TableStore(spark, work_root(spark, "landing"))
    return ingest(read_table(spark, tables_dir, "landing_lines"), store, new_run_id())


def landing_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: data lines read, accepted, rejected and empty lines skipped."""
    return landing.rejects_by_file(read_table(spark, tables_dir, "landing_lines"))
