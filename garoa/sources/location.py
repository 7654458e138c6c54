"""Path operations for any file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed with the session's Hadoop configuration. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def require(self, description: str) -> str:
        """Return the path, or raise ``FileNotFoundError`` with ``description`` if it is missing."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return self.path

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"Another writer has published {target.path}")
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def publish(self, write: Callable[[Location], None]) -> None:
        """Publish atomically: call ``write`` on a hidden sibling path, then rename it into place."""
        temp_location = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        write(temp_location)
        temp_location.move_to(self)

    def publish_json(self, value: Any) -> None:
        """Atomically write a small JSON document to this path."""

        def write(temp_location: Location) -> None:
            stream = self._files.create(temp_location._hadoop_path, False)
            try:
                stream.write(json.dumps(value, indent=1).encode())
            finally:
                stream.close()

        self.publish(write)

    def read_json(self) -> Any:
        stream = self._files.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
