"""Task-side file I/O for formats that Spark does not support natively.

Each task attempt writes to a unique file name and records it in a manifest table that Spark
commits. Readers only open files in the manifest, so orphaned files from a lost executor are
never read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, using Spark's Hadoop configuration."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def generate_file_name(file_index: int, extension: str) -> str:
    """Return a unique file name for this task. Names sort by partition id, then ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:04d}-{uuid.uuid4().hex}.{extension}"


def create_file(uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    return fs.open_output_stream(f"{folder}/{name}", compression=None)


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, folder = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{folder}/{name}")
