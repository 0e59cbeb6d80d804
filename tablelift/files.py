"""Directory listing and small-file I/O on any file system supported by Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tablelift.errors import CommitError


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._java_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = (
            self._file_system.makeQualified(hadoop_path).toString().rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return f"{self.uri}/{name}"

    def overlaps(self, uri: str) -> bool:
        """Return whether a fully qualified URI is this directory, a descendant or an ancestor."""
        self_prefix = f"{self.uri}/"
        other_prefix = f"{uri}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def exists(self, name: str = "") -> bool:
        """Return whether an entry, or the directory itself, exists."""
        return self._file_system.exists(self._locate(name))

    def entries(self, name: str = "") -> list[str]:
        """List the sorted entry names in a subdirectory, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._locate(name))
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(
            entry for entry in entry_names if not entry.startswith((".", "_"))
        )

    def size(self, name: str = "") -> int:
        """Return the total size of an entry in bytes."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_file(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_file(name).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file with `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise `CommitError` if it already exists."""
        target_path = self._locate(name)
        temp_path = self._java_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise CommitError(f"{self.path(name)} exists already")

    def _locate(self, name: str):
        return self._java_path(self.path(name))


class TempFolder(Folder):
    """A randomly named temporary directory, the only kind of directory the library ever deletes.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._location = self._locate("")
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
