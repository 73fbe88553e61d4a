"""Continuous ingest of landing CSV files with the batch parser and quarantine.

Files arrive whole, so each micro-batch holds complete files and is parsed
exactly as the batch ingest parses them. A line is identified by its file
name and line number, so a file delivered again, or a micro-batch replayed after
a restart, counts once. Accepted rows and rejected lines are added to two logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditlens import schema as S
from creditlens.sources import landing
from creditlens.sources.tables import TableStore
from creditlens.streaming.common import run_until_caught_up

ACCEPTED = "stream_raw_export"
REJECTED = "stream_landing_quarantine"
ACCEPTED_SCHEMA = "file_name string, line_no int, " + ", ".join(
    f"{c} {S.RAW_TYPES[c].simpleString()}" for c in S.RAW_COLUMNS
)
REJECTED_SCHEMA = "file_name string, line_no int, line string, reject_reason string"


def run(lines: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = landing.parse_landing(batch).cache()
        try:
            store.append_log(landing.rejected_rows(parsed), REJECTED)
            store.append_log(landing.accepted_rows(parsed), ACCEPTED)
        finally:
            parsed.unpersist()

    run_until_caught_up(lines, checkpoint, "append", handle, "landing_ingest")
    return accepted_lines(store)


def accepted_lines(store: TableStore) -> DataFrame:
    """Accepted rows of every processed micro-batch; a line delivered again in another file copy counts once."""
    return store.read_log(ACCEPTED, ACCEPTED_SCHEMA).dropDuplicates(["file_name", "line_no"])


def rejected_lines(store: TableStore) -> DataFrame:
    """The quarantine: rejected lines of every processed micro-batch, each once."""
    return store.read_log(REJECTED, REJECTED_SCHEMA).dropDuplicates(["file_name", "line_no"])
