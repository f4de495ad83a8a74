"""Path operations on the session's configured Hadoop file system (HDFS, object store or local disk)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with the file system operations needed to publish outputs."""

    def __init__(
        self, spark: SparkSession, path: str, filesystem: JavaObject | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = filesystem or self._handle.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self._system)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def children(self) -> list["Location"]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._handle) if self.exists() else []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def find(self, pattern: str) -> list[str]:
        """Glob ``pattern`` under this directory and return qualified paths, including hidden ones. Opens no files."""
        jvm = self.spark._jvm
        hadoop_fs = jvm.org.apache.hadoop.fs
        statuses = self._system.globStatus(hadoop_fs.Path(f"{self.pattern}/{pattern}"))
        if not statuses:
            return []
        # Join the paths in the JVM to avoid one Py4J round trip per path.
        return (
            jvm.scala.Predef.genericWrapArray(hadoop_fs.FileUtil.stat2Paths(statuses))
            .mkString("\0")
            .split("\0")
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def scratch(self) -> Iterator["Location"]:
        """Yield a unique temporary path under this directory and delete it recursively on exit."""
        temp_location = self / uuid.uuid4().hex
        try:
            yield temp_location
        finally:
            self._system.delete(temp_location._handle, True)

    def signature(self) -> str:
        """Return a fingerprint that changes when files under this path are added, removed or replaced."""
        if not self.exists():
            return "absent"
        summary = self._system.getContentSummary(self._handle)
        modified_time = self._system.getFileStatus(self._handle).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_time}"

    def read_text(self) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._handle, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
