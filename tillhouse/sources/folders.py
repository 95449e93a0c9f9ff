"""Directory and JSON metadata file helpers for any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path, including the file system scheme."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def notes(self) -> list[str]:
        """Return the sorted names of the JSON metadata files, without their extension."""
        return [
            name.removesuffix(".json")
            for name in self.names()
            if name.endswith(".json")
        ]

    def read_note(self, name: str) -> dict | None:
        """Read the metadata file `<name>.json`, or return None if it doesn't exist."""
        path = self._as_path(self._location, f"{name}.json")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Atomically write the metadata file `<name>.json`, unless it already exists."""
        path = self._as_path(self._location, f"{name}.json")
        if self._files.exists(path):
            return
        temp_path = self._as_path(self._location, f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, path):
            raise OSError(f"could not write {self.path}/{name}.json")


class TemporaryFolder(Folder):
    """A uniquely named folder, created on construction. Only this folder type supports deletion."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")
        self.create()

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._files.delete(self._location, True)

    def discard_at_exit(self) -> "TemporaryFolder":
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
        return self
