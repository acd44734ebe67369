"""Session-level settings the jobs rely on: where durable scratch data goes.

Jobs that cut lineage, keep streaming checkpoints or land intermediate tables
write under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster). Only when it is unset and Spark runs in local mode
does the library create a private folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    In local mode with neither set, a new private folder is created and
    registered; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) reachable from every executor"
        )
    root = tempfile.mkdtemp(prefix="clicklens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured number of shuffle partitions (AQE may coalesce them)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``tasks`` partitions (default: the
    cluster's cores) when the scan yields fewer, as a small file with a
    single row group does, so CPU-heavy per-row work (regular expressions,
    JSON, Python batches) runs on every core. Large inputs already have many
    splits and pass through unchanged, with no shuffle added."""
    n = tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of input on ``cores``
    executor cores.

    Shuffle partitions are sized so that a partition of the input volume
    is about ``partition_bytes`` (at least two waves of tasks); adaptive
    execution then merges small partitions and splits skewed join partitions
    at run time. Streaming state lives in RocksDB, so large per-key state
    spills to local disk instead of the JVM heap.
    """
    parts = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
