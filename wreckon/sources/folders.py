"""Small-file I/O on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self._files.exists(self._at(subfolder)):
            return []
        entries = self._files.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, name: str, text: str = "") -> None:
        """Write a new file. Fails without overwriting if the file already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/wreckon-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def close(self) -> None:
        """Recursively delete the folder created by this instance."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
