"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can write to."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def prefer_local(path: str) -> str:
    """Return a ``file://`` URI if ``path`` exists locally, otherwise return it unchanged.

    Without a scheme, a cluster would resolve the path against its default file system.
    """
    return f"file://{os.path.abspath(path)}" if os.path.exists(path) else path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as a percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing. ``what`` describes it in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The {what} does not exist: {path}")


def require_not_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. ``what`` describes it in the message."""
    if exists(spark, path):
        raise FileExistsError(f"The {what} exists already: {path}")


def is_smaller_than(spark: SparkSession, path: str, n_bytes: int) -> bool:
    """Return whether the total size of a file or directory is less than ``n_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() < n_bytes


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def own_folder(
    spark: SparkSession, parent: str, prefix: str, *, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a unique temporary directory in ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    except BaseException:
        if not keep_on_error:
            fs.delete(hadoop_path, True)
        raise
    fs.delete(hadoop_path, True)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in ``path``, or an empty list if it is not a directory.

    Names are fetched in bulk to avoid a Py4J round trip per entry.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    paths = file_util.stat2Paths(fs.listStatus(hadoop_path))
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
    )


def list_folder(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Return the sorted file names and sorted subdirectory names directly under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    files, subdirs = [], []
    for status in fs.listStatus(hadoop_path):
        (subdirs if status.isDirectory() else files).append(status.getPath().getName())
    return sorted(files), sorted(subdirs)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, destination)[1]):
        raise OSError(f"Cannot move {source} to {destination}")


def _temp_sibling_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, rename it to ``path``, which must not exist."""
    staging_path = _temp_sibling_path(path)
    yield staging_path
    require_not_exists(spark, path, "output")
    move(spark, staging_path, path)


def copy(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically copy a small file or directory to ``destination``, which must not exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    with drafting(spark, destination) as staging_path:
        copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
            spark, staging_path
        )
        file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file.

    Raises:
        FileExistsError: If another writer created the file first. This check is race-free on HDFS
            and on local file systems with hard links, but may not be on object stores.
    """
    staging_path = _temp_sibling_path(path)
    write_text(spark, staging_path, text)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    # A local rename would overwrite a concurrently created file, whereas a hard link fails.
    if fs.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(
                *(
                    qualify_path(spark, p).removeprefix("file:")
                    for p in (staging_path, path)
                )
            )
            fs.delete(hadoop_path, False)
            return
    require_not_exists(spark, path, "file of another run")
    move(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def require_writable(spark: SparkSession, folder: str) -> None:
    """Verify that ``folder`` is writable by creating and deleting a probe file."""
    probe_path = f"{folder}/_trial-{uuid.uuid4().hex}"
    try:
        write_text(spark, probe_path, "")
        fs, hadoop_path = _get_filesystem_and_path(spark, probe_path)
        fs.delete(hadoop_path, False)
    except Py4JJavaError as error:
        raise OSError(
            f"Cannot write to {folder}: {error.java_exception.getMessage()}"
        ) from error
