"""SparkSession factories with settings tuned for these jobs.

The library gives the same results in any session and never modifies the caller's session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default, INT96, lacks the statistics needed for Parquet row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every batch plans several queries. Capturing the Python call site of each expression and
    # formatting every plan update would add significant overhead to small batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Batches rerun the same queries, so cache the generated code and share it between the
    # sessions that Spark clones for streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Keep per-ID and per-user streaming state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m "
        "-XX:ReservedCodeCacheSize=512m"
    ),
    # Without its native library, Hadoop forks a process for each local file that it creates or
    # renames. These settings disable checksum files and avoid the slower rename implementation.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Local tasks are cheap to launch, so even small stages are worth parallelizing across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "192k",
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def create_cluster_session(app_name: str = "tillwatch") -> SparkSession:
    """Create a session whose master, resources and shared directory come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | CLUSTER_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Create a local-mode session for tests and experiments."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(partitions),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillwatch")
    return builder.config(
        map=SETTINGS | LOCAL_SETTINGS | resource_settings
    ).getOrCreate()
