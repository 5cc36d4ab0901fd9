"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_parquet_column_names(spark: SparkSession, uri: str) -> list[str] | None:
    """Return a Parquet footer's column names, or None for a zero-byte file, which Spark skips."""
    fs, path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    status = fs.getFileStatus(path)
    if not status.getLen():
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(fs.getConf(), status).getFileMetaData().getSchema()
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def rename_file_extensions(
    spark: SparkSession, folder: str, old: str, new: str
) -> None:
    """Change file extensions from ``old`` to ``new`` in a newly written output directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(old):
            target = spark._jvm.org.apache.hadoop.fs.Path(
                path, name.removesuffix(old) + new
            )
            if not fs.rename(status.getPath(), target):
                raise OSError(f"Could not rename {name} in {folder}")


def create_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location
