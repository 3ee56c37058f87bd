"""Small marker files beside a table, on any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """The file system of ``path`` as the session sees it."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.files = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self.jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self.files.exists(self._path(path))

    def write_marker(self, path: str, text: str = "") -> None:
        """Create a file in one step; it must not exist yet."""
        out = self.files.create(self._path(path), False)
        out.write(bytearray(text.encode()))
        out.close()

    def publish_marker(self, draft: str, path: str, text: str) -> None:
        """Write ``draft`` and give it the name ``path`` once it is whole."""
        self.write_marker(draft, text)
        self.files.mkdirs(self._path(path).getParent())
        if not self.files.rename(self._path(draft), self._path(path)):
            raise FileExistsError(path)

    def read_marker(self, path: str) -> str:
        found = self.files.open(self._path(path))
        try:
            return bytes(found.readAllBytes()).decode()
        finally:
            found.close()

    def modified(self, path: str) -> float:
        """Time of the last change in seconds, by the file system's clock."""
        return self.files.getFileStatus(self._path(path)).getModificationTime() / 1000

    def names(self, folder: str) -> list[str]:
        """Names in a folder in order; none if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in self.files.listStatus(self._path(folder)))

    def delete_own(self, path: str) -> None:
        """Delete a file that this run made."""
        self.files.delete(self._path(path), False)
