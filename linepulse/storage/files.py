"""Small-file I/O on the file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of the folder or file at this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, excluding hidden ones."""
        if not self._fs.exists(self._path):
            return []
        entries = self._fs.listStatus(self._path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def is_empty(self) -> bool:
        return (
            not self._fs.exists(self._path) or len(self._fs.listStatus(self._path)) == 0
        )

    def stamp(self) -> list[int]:
        """Return the size and modification time of the file at this path."""
        status = self._fs.getFileStatus(self._path)
        return [status.getLen(), status.getModificationTime()]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode("utf-8"))

    def add_bytes(self, name: str, content: bytes) -> None:
        def write_content(path: str) -> None:
            stream = self._fs.create(self._new_path(path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

        self.add(name, write_content)

    def add(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create `name` atomically by calling `write_fn` on a temporary path and renaming it. Never overwrites."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = f".{name}.{uuid4().hex}"
        write_fn(f"{self.path}/{temp_name}")
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, possibly into a subfolder. The target must not already exist."""
        target = self._new_path(self._path, new_name)
        self._fs.mkdirs(target.getParent())
        if self.has(new_name) or not self._fs.rename(
            self._new_path(self._path, name), target
        ):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")


class OwnedFolder(Folder):
    """A uniquely named folder created by this run, and therefore the only kind that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex[:16]}")
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
