"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted entry names, skipping those hidden from Spark. Empty if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, destination = _resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, such as a stage completion marker."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


class ManagedFolder:
    """A new directory under ``parent``. The library never deletes anything outside of these."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{generate_unique_name()}"
        make_folder(spark, self._path)

    @property
    def path(self) -> str:
        """The current path of the directory."""
        return self._path

    def move_to(self, target: str) -> None:
        """Rename the directory to ``target``, which must not exist yet."""
        move(self._spark, self._path, target)
        self._path = target

    def remove(self, entry: str = "") -> None:
        """Recursively delete the directory, or only ``entry`` within it if given."""
        file_system, hadoop_path = _resolve_path(self._spark, f"{self._path}/{entry}")
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
