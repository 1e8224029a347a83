"""Small metadata files (versions, baselines, run records) on any Spark-supported file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

_CHECKSUM_FILE_SYSTEM_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(jvm_path).toString().rstrip("/")
        if is_instance_of(
            spark.sparkContext._gateway, self._system, _CHECKSUM_FILE_SYSTEM_CLASS
        ):
            # Bypass checksums, which would make a manually edited file unreadable.
            self._system = self._system.getRawFileSystem()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._resolve(name))

    def names(self, subdir: str = "") -> list[str]:
        """List sorted, non-hidden names in this directory or ``subdir``; empty if it is missing."""
        statuses = (
            self._system.listStatus(self._resolve(subdir)) if self.has(subdir) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        with closing(self._system.open(self._resolve(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON file, overwriting any existing file."""
        with closing(self._system.create(self._resolve(name), True)) as stream:
            stream.write(json.dumps(document, indent=2, sort_keys=True).encode())

    def create_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically; raises ``FileExistsError`` if it already exists."""
        if self.has(name):
            raise FileExistsError(self.path_of(name))
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/_{uuid.uuid4().hex}"
        self.write_json(temp_name, document)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a fully written file or directory to publish it to readers."""
        if not self._system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {self.path_of(name)} to {new_name}")

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))


class ManagedFolder(Folder):
    """A subdirectory with a unique random name. The library deletes no other directories."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.path_of(self.name))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._system.mkdirs(self._resolve(""))
        self._system.deleteOnExit(self._resolve(""))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return Folder(spark, path).has("")
