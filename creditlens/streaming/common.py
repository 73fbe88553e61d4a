"""Stream sources and the run helper shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over everything named ``<name>.parquet`` or ``<name>*.parquet`` in ``folder``.

    Each may be one Parquet file or a folder of part files. The schema is taken
    from the files present now and fixed for the stream; files and part files
    added later are picked up by the next trigger.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(
    df: DataFrame, checkpoint: str, mode: str, handler: Callable[[DataFrame, int], None], name: str
) -> None:
    """Process everything available now, in micro-batches, then stop; failures raise."""
    query = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
