"""Folder operations on Spark's configured Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        """The ``location`` as a percent-encoded URI."""
        return self._fs.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._location)

    def has_data(self) -> bool:
        """Return whether the folder has any entries besides the hidden ones that Spark skips."""
        if not self.exists():
            return False
        entries = self._fs.listStatusIterator(self._location)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def names(self) -> list[str]:
        """Return the sorted entry names. Intended for metadata folders, not data folders."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._new_path(self._location, name))

    def write_note(self, name: str, text: str = "") -> None:
        """Atomically create a small text file."""
        temp_path = self._new_path(self._location, f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._new_path(self._location, name)):
            raise OSError(f"could not write {self.path}/{name}")

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A new, uniquely named folder. Only owned folders can be deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._fs.deleteOnExit(self._location)
