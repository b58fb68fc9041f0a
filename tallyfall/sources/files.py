"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyfall.errors import ConflictError


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to the directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._file_system.makeQualified(self._path(name)).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself by default."""
        return self._file_system.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the directory or a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._file_system.getContentSummary(self._path(name)).getLength()

    def stamp(self, name: str) -> str:
        """Hash the path, size and modification time of every file under an entry, to detect rewrites."""
        files = self._file_system.listFiles(self._path(name), True)
        file_metadata = []
        while files.hasNext():
            status = files.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_bytes``."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``ConflictError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise ConflictError(f"{self.locate(name)} was written by someone else")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._path(name))
        self._file_system.deleteOnExit(self._path(name))
        return self.locate(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        location = self.create_temporary(prefix)
        try:
            yield location
        finally:
            temp_path = self._path_class(location)
            self._file_system.delete(temp_path, True)
            self._file_system.cancelDeleteOnExit(temp_path)

    def _path(self, name: str = ""):
        return self._path_class(self.locate(name))
