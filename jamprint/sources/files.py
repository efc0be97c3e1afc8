"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from jamprint.errors import StorageError


@contextmanager
def storage_errors(action: str) -> Iterator[None]:
    """Wrap Spark and JVM exceptions in a :class:`StorageError` that names the failed ``action``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        first_line = cause.strip().partition("\n")[0]
        raise StorageError(f"cannot {action}: {first_line}") from error


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Sorted names of what matches a glob ``pattern`` in ``folder``; none if it does not exist."""
    escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    filesystem, hadoop_path = _resolve(spark, f"{escaped}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    filesystem, hadoop_path = _resolve(spark, target)
    with storage_errors(f"write {target}"):
        filesystem.mkdirs(hadoop_path.getParent())
        if filesystem.exists(hadoop_path) or not filesystem.rename(
            _resolve(spark, source)[1], hadoop_path
        ):
            raise StorageError(f"cannot write {target}: it exists already")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with storage_errors(f"read {path}"):
        stream = filesystem.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file to ``path``, which must not already exist."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, temp_path)
    with storage_errors(f"write {path}"):
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
    move(spark, temp_path, path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
