"""Scoped Spark configs that tune individual steps at scale. None of them affects results.

Each applies only within its ``with`` block and never overrides a value already set on the session.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_MIN_LISTING_TASKS = 8
_MAX_CONCURRENT_WRITERS = 8
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Number of active contexts using each (session, config key) pair.
_ref_counts: Counter[tuple[str, str]] = Counter()
_ref_counts_lock = threading.Lock()


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Run partition discovery with one task per core instead of one per directory."""
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return preferring(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def small_write_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE partition coalescing so many small files are written in parallel rather than by a single task."""
    return preferring(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    )


def concurrent_file_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep one file writer open per partition to avoid a sort in tasks that write to only a few partitions."""
    return preferring(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_CONCURRENT_WRITERS)},
    )


def separate_union_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Run each union input in its own tasks instead of collapsing single-partition inputs into one task."""
    return preferring(spark, {"spark.sql.unionOutputPartitioning": "false"})


def max_split_size(spark: SparkSession, max_bytes: int) -> AbstractContextManager[None]:
    """Limit input file splits to ``max_bytes``."""
    return preferring(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})


def rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in the block, so their state can exceed executor memory."""
    return preferring(
        spark,
        {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        },
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as an action finishes instead of waiting for garbage collection."""
    return preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted, so contexts may overlap across threads: a key is unset when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[session_id, key] -= 1
                if not _ref_counts[session_id, key]:
                    del _ref_counts[session_id, key]
                    spark.conf.unset(key)
