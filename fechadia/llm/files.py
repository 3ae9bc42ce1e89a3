"""Direct binary file I/O from Spark tasks, on any filesystem that Arrow supports."""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from fechadia.storage.filesystem import Location


def require_new_directory(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``. Raise if it already exists, to prevent overwrites."""
    directory = Location(spark, path)
    if directory.exists():
        raise FileExistsError(path)
    return directory.absolute()


def task_attempt_filename(extension: str) -> str:
    """Generate a filename unique to this task attempt.

    Readers use an index committed by Spark, so files from failed or duplicate attempts are ignored.
    """
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.{extension}"


def create_file(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped."""
    filesystem, path = _resolve_filesystem(f"{directory}/{name}")
    return (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
