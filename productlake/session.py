"""Spark session configuration and helpers for running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.productlake.taskRows"
DEFAULT_TASK_ROWS = 100_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load uses a few hundred generated classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``small_batches`` contexts per session.
_active_block_counts: Counter[SparkSession] = Counter()
_active_block_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("productlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that may be processed by a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising. They inherit the caller's job group, so
    cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``SMALL_BATCH_BYTES``, unless the session already configures a limit.

    Spark's default lets every worker hold 10,000 pages at once. The setting is session-wide, so it is
    reference-counted and only unset when the last active context exits.
    """
    with _active_block_counts_lock:
        if (
            owns_setting := spark in _active_block_counts
            or spark.conf.get(BATCH_BYTES_SETTING, None) is None
        ):
            spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            _active_block_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_block_counts_lock:
                _active_block_counts[spark] -= 1
                if not _active_block_counts[spark]:
                    del _active_block_counts[spark]
                    spark.conf.unset(BATCH_BYTES_SETTING)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
