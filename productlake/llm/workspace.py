"""Helpers to materialize intermediate tables in shared storage and repartition small inputs."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from productlake.sources import files

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SMALL_TABLE_BYTES_PER_CORE = 32 * 2**20

_cleanup_lock = Lock()
_steps_running = Counter()
_own_settings = {}


class Workspace(files.Scratch):
    """A scratch directory for multi-step jobs that deletes each step's shuffle files once its output is written.

    Later steps and retries read that output, so the job only needs disk space for its largest step, not all steps.
    """

    def hold(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            return super().hold(df, partition_by)

    def hold_in_turns(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Materialize the DataFrames sequentially and return their union. ``dfs`` must not be empty."""
        output_dir = self.new_path()
        for index, df in enumerate(dfs):
            with _enable_shuffle_cleanup(df.sparkSession):
                df.write.parquet(f"{output_dir}/{index}")
        return (
            df.sparkSession.read.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(output_dir)
        )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so the last concurrent step to exit restores it."""
    with _cleanup_lock:
        if not _steps_running[spark]:
            _own_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _steps_running[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _steps_running[spark] -= 1
            if not _steps_running[spark]:
                del _steps_running[spark]
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, _own_settings.pop(spark))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is only a few small files; otherwise return it without a shuffle."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    has_few_files = 0 < 2 * len(paths) <= cores
    is_small = (
        has_few_files
        and sum(files.size_of(spark, unquote(path)) for path in paths)
        < cores * SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df
