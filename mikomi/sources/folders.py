"""Helpers built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# File and directory names that Spark's file sources ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Convert ``path`` to an OS path, or return None if it is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def count_input_files(df: DataFrame) -> int:
    """Count the input files Spark has listed for ``df``, including empty files."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, keeping Spark's file listing in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def find_hidden_paths(spark: SparkSession, path: str, n_listed: int) -> Iterator[str]:
    """Yield the hidden paths Spark ignores under ``path``, where it listed ``n_listed`` files.

    The search is breadth-first and stops once all files are accounted for.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def glob_status(pattern: str):
        return fs.globStatus(_get_fs_and_path(spark, pattern)[1]) or []

    n_remaining = fs.getContentSummary(hadoop_path).getFileCount() - n_listed
    level_glob = escape_glob(path)
    if n_remaining > 0 and is_file(spark, path):
        yield fs.makeQualified(hadoop_path).toString()
    while n_remaining > 0 and glob_status(level_glob):
        for status in glob_status(f"{level_glob}/{{[._]*,[!._]*._COPYING_}}"):
            if _HIDDEN_NAME_PATTERN.fullmatch(status.getPath().getName()):
                n_remaining -= fs.getContentSummary(status.getPath()).getFileCount()
                yield status.getPath().toString()
        level_glob += "/{[!._]*,_*=*}"


def supports_unicode_paths(spark: SparkSession) -> bool:
    """Return whether the JVM supports non-ASCII file names; it does not in the plain C locale."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
