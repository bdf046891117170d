"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 32


class Folder:
    """A folder on any Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        statuses = self._fs.listStatus(self._resolve(subfolder))
        # Fetch the paths as one string: iterating a Java array takes several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def names_in_all(self, subfolders: Sequence[str]) -> dict[str, list[str]]:
        """List subfolders concurrently and return the entry names for each."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            return dict(zip(subfolders, pool.map(self.names, subfolders)))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        self.write_bytes(name, content.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def rename_all(self, new_names: Mapping[str, str]) -> None:
        """Rename entries concurrently, since each requires a file system round trip."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            list(pool.map(self.rename, new_names, new_names.values()))
