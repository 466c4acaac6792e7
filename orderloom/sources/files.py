"""File utilities for whichever Hadoop file system Spark resolves for a path."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._resolve("").getFileSystem(hadoop_conf)

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subdir: str) -> list[str]:
        """List the entries in a subdirectory, or return an empty list if it does not exist."""
        dir_path = self._resolve(subdir)
        if not self._system.exists(dir_path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(dir_path)
        ]

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file."""
        stream = self._system.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str, draft: str) -> None:
        """Create ``name`` atomically by writing the temporary file ``draft`` and renaming it."""
        self.write_bytes(draft, text.encode())
        target = self._resolve(name)
        if self._system.exists(target) or not self._system.rename(
            self._resolve(draft), target
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories from the same run."""
        self._system.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._resolve(""))
