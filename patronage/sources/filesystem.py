"""Directory listing and small text file I/O on any file system that Spark can access."""

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of ``path``, which may be a file, folder or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return sum(
        fs.getContentSummary(entry.getPath()).getLength()
        for entry in fs.globStatus(hadoop_path) or ()
    )


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth from the root of the base folder of ``path``, which may be a file, folder or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, re.sub(r"[^/]*[*?\[{].*", "", path) or ".")
    return fs.makeQualified(hadoop_path).depth() - fs.isFile(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename ``path`` to ``new_path``. Fails without overwriting if ``new_path`` already exists."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def move(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename in one call, with no existence check. If ``new_path`` is a folder, ``path`` may be moved into it."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    return fs.rename(source, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()
