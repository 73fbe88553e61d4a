"""A SparkSession configured for the library's jobs on a cluster.

Adaptive execution re-plans joins and partition counts from measured sizes:
it broadcasts a side only when its measured size is under the threshold,
splits skewed partitions of a hot join key, and coalesces small shuffle
partitions. The shuffle partition count is an upper bound that adaptive
execution shrinks, so it is sized for the largest shuffle (about 128 MB per
partition of shuffled data).

Streaming state (de-duplicated ids, deciding reports) must keep every key,
because late rows still count, so it is kept in the RocksDB state store,
off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_session(
    app_name: str = "creditlens",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int = 4000,
    max_partition_bytes: str = "256m",
) -> SparkSession:
    """Build or reuse a session; ``checkpoint_dir`` must be a folder every executor can reach."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
