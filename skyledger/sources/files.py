"""Helpers for folders and small text files on any file system that Spark supports."""

import uuid
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Name arguments are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_class(self / name)

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, in the format that Spark reports paths."""
        return self._files.makeQualified(self._locate(name)).toString()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._locate(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        names = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising FileExistsError if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot rename {self / name} to {new_name}")


class TemporaryFolder(Folder):
    """A hidden temporary folder in ``parent``, deleted on context exit or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"_tmp-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()
        self._files.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        self._files.delete(self._locate(""), True)
        self._files.cancelDeleteOnExit(self._locate(""))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
