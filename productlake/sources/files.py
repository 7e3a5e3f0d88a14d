"""File system helpers, the shared working directory, and intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="productlake-"))
    return sc.getCheckpointDir()


def make_unique_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Return a unique path under ``within``, which defaults to the shared directory."""
    return f"{within or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so the catalog and file readers resolve it the same way."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    """Return the number of files under the path, or 0 if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getFileCount()
        if fs.exists(hadoop_path)
        else 0
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def move_content(spark: SparkSession, source: str, target: str) -> None:
    """Move newly written files and partitions from ``source`` to ``target``, merging into existing partitions."""
    for name in list_folder(spark, source):
        move_fn = move_content if exists(spark, f"{target}/{name}") else move
        move_fn(spark, f"{source}/{name}", f"{target}/{name}")


class Scratch:
    """A temporary directory for intermediate tables, deleted when its context exits or the application ends."""

    def __init__(self, spark: SparkSession, within: str | None = None):
        self._folder = make_unique_path(spark, "scratch", within)
        self._file_system, self._location = _get_filesystem_and_path(
            spark, self._folder
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def hold(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        Unlike caching, this truncates the lineage. Unlike checkpointing, it lets downstream steps prune
        columns and plan joins using the table's actual size.
        """
        path = self.new_path()
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is kept until the application ends."""
    return Scratch(df.sparkSession).hold(df)
