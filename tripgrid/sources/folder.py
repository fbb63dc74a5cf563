"""Directory utilities built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        names = (entry.getPath().getName() for entry in self._files.listStatus(root))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory here. Raises ``FileExistsError`` if the target exists."""
        target = self._hadoop_path(self.path, name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._files.rename(self._hadoop_path(source), target):
            raise OSError(f"Could not move {source} to {self.path}/{name}")
