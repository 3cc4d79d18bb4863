"""Folders that hold one subfolder per written result, of which readers take the newest.

A new result never replaces files of an earlier one, so nothing is deleted, and readers
see either the old result or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names of all that lies in the folder ``path``, last first; none if it doesn't exist."""
    root, fs = filesystem(spark, path)
    listed = fs.listStatus(root) if fs.exists(root) else []
    return sorted((status.getPath().getName() for status in listed), reverse=True)


def complete_versions(spark: SparkSession, path: str, prefix: str) -> Iterator[str]:
    """The subfolders of ``path`` that start with ``prefix`` and were written whole, newest first."""
    for name in entries(spark, path):
        if name.startswith(prefix):
            marker, fs = filesystem(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")
            if fs.exists(marker):
                yield f"{path.rstrip('/')}/{name}"


def newest_complete(spark: SparkSession, path: str, prefix: str) -> str:
    """The first of :func:`complete_versions`."""
    for version in complete_versions(spark, path, prefix):
        return version
    raise FileNotFoundError(f"no complete result in {path} yet")


def next_version(spark: SparkSession, path: str, prefix: str) -> str:
    """A new subfolder of ``path``, last by name; a folder that holds anything else is refused."""
    found = entries(spark, path)
    if any(not name.startswith(prefix) for name in found):
        raise ValueError(f"{path} holds files that are no reports or tables of this job; choose another folder")
    number = int(found[0].removeprefix(prefix).split("-")[0]) + 1 if found else 1
    return f"{path.rstrip('/')}/{prefix}{number:010d}-{uuid.uuid4().hex}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Let readers see a subfolder that was written in several steps."""
    marker, fs = filesystem(spark, f"{version}/_SUCCESS")
    fs.create(marker).close()
