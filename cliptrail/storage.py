"""Path and folder utilities for any file system Spark supports. Does not read or write rows."""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def get_task_file_system(
    uri: str, memory_map: bool = False
) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a file system and path for Python tasks, via Arrow, not Hadoop."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=memory_map), re.sub("^file:/*", "/", uri)
    scheme, _, path = re.sub("^s3a:", "s3:", uri).partition(":")
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed with the session's Hadoop connectors and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's file scans report it."""
        hadoop_fs, path = self._resolve()
        return hadoop_fs.makeQualified(path).toString()

    def exists(self) -> bool:
        hadoop_fs, path = self._resolve()
        return hadoop_fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file or folder tree, or 0 if it does not exist."""
        hadoop_fs, path = self._resolve()
        return (
            hadoop_fs.getContentSummary(path).getLength()
            if hadoop_fs.exists(path)
            else 0
        )

    def children(self, prefix: str = "") -> list["Location"]:
        """List the entries in this folder whose names start with `prefix`, sorted by name."""
        hadoop_fs, path = self._resolve()
        if not hadoop_fs.exists(path):
            return []
        names = sorted(
            status.getPath().getName() for status in hadoop_fs.listStatus(path)
        )
        return [self / name for name in names if name.startswith(prefix)]

    def make_folder(self) -> None:
        hadoop_fs, path = self._resolve()
        hadoop_fs.mkdirs(path)

    def rename(self, target: "Location") -> None:
        hadoop_fs, path = self._resolve()
        if not hadoop_fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_note(self) -> str:
        hadoop_fs, path = self._resolve()
        stream = hadoop_fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        hadoop_fs, path = temp_file._resolve()
        stream = hadoop_fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        if self.path.startswith(("/", "file:")):
            return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
        # Credentials for a remote store may be set only in the session configuration.
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


class StagingFolder(Location):
    """A uniquely named folder created by this run. The library never deletes anything else."""

    @classmethod
    def inside(cls, parent: Location) -> "StagingFolder":
        return cls(parent.spark, (parent / uuid.uuid4().hex).path)

    def discard(self) -> None:
        hadoop_fs, path = self._resolve()
        hadoop_fs.delete(path, True)
