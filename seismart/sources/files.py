"""File utilities for any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first_path, second_path = (
        fs.makeQualified(path)
        for fs, path in (
            _get_fs_and_path(spark, first),
            _get_fs_and_path(spark, second),
        )
    )
    return first_path.equals(second_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted absolute paths of the entries in ``directory`` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, join(escape_glob(directory), pattern))
    return sorted(
        status.getPath().toUri().getPath() for status in fs.globStatus(glob_path) or ()
    )


def list_hidden_entries(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the absolute paths of files and directories that Spark's readers ignore.

    ``_SUCCESS`` markers and ``.crc`` checksum files are excluded.
    """
    fs, _ = _get_fs_and_path(spark, directory)
    hidden_paths, glob_prefix = [], ""
    while len(
        fs.globStatus(
            _get_fs_and_path(spark, join(escape_glob(directory), glob_prefix + "*"))[1]
        )
        or ()
    ):
        hidden_paths += matching(spark, directory, glob_prefix + "{[._]*,*._COPYING_}")
        glob_prefix += "*/"
    return [
        path for path in hidden_paths if not re.search(r"/(_SUCCESS|\..*\.crc)\Z", path)
    ]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under ``path`` and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def has_entries(spark: SparkSession, path: str, prefix: str) -> bool:
    """Return whether ``path`` contains an entry whose name starts with ``prefix``."""
    fs, glob_path = _get_fs_and_path(spark, escape_glob(join(path, prefix)) + "*")
    return len(fs.globStatus(glob_path) or ()) > 0


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than complete or partial Spark job output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or exists(spark, join(path, "_SUCCESS")):
        return
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    if not all(re.match(r"part-\d|_temporary$|\w+=", name) for name in names):
        raise FileExistsError(f"{path} exists and is not an earlier output")


def create_temp_dir(spark: SparkSession, parent: str) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits.

    Returns its path and a cleanup function to delete it earlier.
    """
    path = join(parent, f"seismart-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return path, cleanup


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config or marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the file's first line ending (CRLF, CR or LF), defaulting to LF if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        while chunk := bytes(stream.readNBytes(1 << 14)):
            if re.search(rb"[\r\n]", chunk):
                return re.search(rb"\r\n?|\n", chunk + bytes(stream.readNBytes(1)))[
                    0
                ].decode()
        return "\n"
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
