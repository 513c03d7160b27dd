"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper around a location's Hadoop file system, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def size_up_to(self, files: Iterable[str], max_bytes: int) -> int:
        """Return the total file size in bytes, stopping early and capping at `max_bytes`."""
        total_bytes = 0
        for file in files:
            total_bytes += self._fs.getFileStatus(self._path(file)).getLen()
            if total_bytes >= max_bytes:
                return max_bytes
        return total_bytes

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file; raise FileExistsError if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, path: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        destination = self._path(target)
        if not self._fs.exists(destination.getParent()):
            self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(path), destination
        ):
            error_type = FileExistsError if self._fs.exists(destination) else OSError
            raise error_type(f"cannot move {path} to {target}")

    def make_temporary_folder(
        self, parent: str, *, until_exit: bool = True
    ) -> TemporaryFolder:
        """Return a temporary directory, deleted on exit if `until_exit`, else with its parent."""
        path = self._path(f"{parent}/scratch-{uuid4().hex}")
        if until_exit:
            self._fs.mkdirs(path)
            self._fs.deleteOnExit(path)
        return TemporaryFolder(self._fs, path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on release or when Spark exits."""

    def __init__(self, hadoop_fs, hadoop_path) -> None:
        self._fs = hadoop_fs
        self._folder = hadoop_path
        self.path: str = hadoop_path.toString()

    def release(self) -> None:
        self._fs.cancelDeleteOnExit(self._folder)
        self._fs.delete(self._folder, True)


def get_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files as URL-decoded paths that Spark's readers accept."""
    return sorted(unquote(uri) for uri in df.inputFiles())
