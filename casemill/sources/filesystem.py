"""File operations on any Hadoop-compatible file system that Spark can resolve."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path as a literal."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


class Folder:
    """A directory on HDFS, an object store or a local disk. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of ``name``, for code that does not know Spark's default file system."""
        return self._files.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def summary(self) -> str:
        """Return a hash of every file's relative path, size and modification time, for change detection."""
        root = self.uri("")
        files = self._files.listFiles(self._hadoop_path(self.path), True)
        entries = []
        while files.hasNext():
            file = files.next()
            entries.append(
                (
                    file.getPath().toString().removeprefix(root),
                    file.getLen(),
                    file.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"{name}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Like :meth:`make_temporary`, but delete the subdirectory when the context exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._locate(name), True)
            self._files.cancelDeleteOnExit(self._locate(name))
