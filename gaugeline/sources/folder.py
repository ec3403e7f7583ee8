"""Folders and small metadata files on shared storage."""

from __future__ import annotations

import uuid

from py4j.java_collections import JavaArray
from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for outputs that are not polled for completion.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def paths_from_jvm(jvm: JVMView, paths: JavaArray) -> list[str]:
    """Convert a Java array of paths to strings in bulk, avoiding Py4J round trips per element."""
    joined = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


class Folder:
    """A folder on any filesystem accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._configuration = spark._jsc.hadoopConfiguration()
        self._fs = path.getFileSystem(self._configuration)
        self._path = self._fs.makeQualified(path)
        self.location = self._path.toString()

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the Hadoop settings whose names start with ``prefix``."""
        properties = self._configuration.getPropsWithPrefix(prefix)
        return {prefix + name: value for name, value in properties.items()}

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        return sorted(
            path.rpartition("/")[2] for path in paths_from_jvm(self._jvm, paths)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file. Fails if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new text file. Fails if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        if self.contains(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.location}/{name}")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A new folder under ``root``, deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        super().__init__(
            spark, f"{root.rstrip('/')}/gaugeline-{label}-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
