"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(root: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with its scheme, matching the file paths Spark reports."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or folder."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total file size in bytes for URIs as returned by ``DataFrame.inputFiles``."""
    files = (_resolve(spark, unquote(uri)) for uri in uris)
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in files)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise if the path already exists."""
    fs, hadoop_path = _create_new(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder that is deleted on context exit. Raise if the path already exists."""
    fs, hadoop_path = _create_new(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _create_new(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path
