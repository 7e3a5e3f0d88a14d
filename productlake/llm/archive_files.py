"""List archive files with Spark and stream them inside tasks, so that no file has to fit in memory."""

import gzip
import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import dirname
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from productlake.sources.files import qualify_path

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BUFFER_BYTES = 2**20


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list matching files, with the full path as ``file`` and the folder-relative path as ``name``."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "path AS file",
        f"substring(path, {len(qualify_path(spark, folder).rstrip('/')) + 2}) AS name",
    )


@contextmanager
def reading(file: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    file_system, path = _resolve_filesystem(file)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek().startswith(GZIP_MAGIC)
            else stream
        )


@contextmanager
def writing(file: str, level: int) -> Iterator[Callable[[bytes], object]]:
    """Yield a function that writes each record as a separate gzip member, so readers can seek to any record.

    Output goes to a temporary file that is renamed on success, so a failed or retried task never leaves a partial
    file at the target path.
    """
    file_system, path = _resolve_filesystem(file)
    file_system.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield lambda record: stream.write(zlib.compress(record, level, GZIP_WBITS))
    file_system.move(temp_path, path)


def _resolve_filesystem(file: str) -> tuple[FileSystem, str]:
    scheme, _, location = file.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
