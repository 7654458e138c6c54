"""Read and write tables and files on shared storage, where they survive executor loss."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from garoa.session import new_checkpoint_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, by default a checkpoint path, and read it back.

    This truncates the lineage, so Spark is told to clean up upstream shuffle files immediately. A
    multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    spark = df.sparkSession
    path = path or new_checkpoint_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Texts and hashes have high cardinality, so dictionary encoding only adds overhead.
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for atomic writing, so failed or repeated tasks never expose partial output."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=1 << 20)


def memory_map(uri: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped on a local filesystem and downloaded otherwise."""
    fs, path = _resolve_filesystem(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return file.read_buffer()
