"""Lightweight metadata operations using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")


class ManagedFolder(SharedPath):
    """A uniquely named folder created by this process under `parent`.

    This is the only path type that the library can delete.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)
        if self.exists() or not self._system.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
