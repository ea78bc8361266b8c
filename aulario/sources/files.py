"""Small-file I/O on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path such as ``/data/x``, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        file_system, path = self._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory, keyed by file name."""
        file_system, path = self._resolve()
        return {
            status.getPath().getName(): status.getLen()
            for status in file_system.listStatus(path)
        }

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` instead of overwriting it."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.uri)
