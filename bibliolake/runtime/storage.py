"""Directory listings and small marker files on any Hadoop file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder. ``uri`` is spelt as in Spark's ``_metadata.file_path``."""

    uri: str
    size: int
    is_folder: bool = False

    @property
    def path(self) -> str:
        return unquote(self.uri)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def short_uri(uri: str) -> str:
    """Normalize ``uri`` to the `FileEntry` format, dropping the slashes of an empty authority."""
    return uri.replace(":///", ":/", 1)


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Wrapper for the file system of ``location``: HDFS, an object store or a mounted directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._jvm = spark._jvm

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List the direct children of ``directory``, sorted by name; empty if it does not exist."""
        if not self._system.isDirectory(self._path(directory)):
            return []
        children = [
            FileEntry(
                uri=short_uri(status.getPath().toUri().toString()),
                size=status.getLen(),
                is_folder=status.isDirectory(),
            )
            for status in self._system.listStatus(self._path(directory))
        ]
        return sorted(children, key=lambda entry: entry.name)

    def make_folder(self, directory: str) -> None:
        if not self.exists(directory):
            self._system.mkdirs(self._path(directory))

    def publish(self, source: str, target: str) -> None:
        """Rename a staged file or directory to ``target``, which must not already exist."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not publish {source} as {target}")

    def copy_in(self, source: str, target: str) -> None:
        """Copy a file from any file system to ``target`` on this one."""
        hadoop_conf = self._system.getConf()
        source_path = self._path(source)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source_path.getFileSystem(hadoop_conf),
            source_path,
            self._system,
            self._path(target),
            False,
            hadoop_conf,
        )

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, parent: str, label: str) -> ManagedDirectory:
        """Create a uniquely named directory under ``parent``."""
        path = f"{parent}/{label}-{uuid.uuid4().hex}"
        return ManagedDirectory(path, self._system, self._path(path))


class ManagedDirectory:
    """A directory created by this run. The library never deletes any other kind of path."""

    def __init__(self, path: str, filesystem, hadoop_path):
        self.path = path
        self._system = filesystem
        self._handle = hadoop_path
        filesystem.mkdirs(hadoop_path)

    def remove_at_exit(self) -> str:
        """Mark the directory for deletion when the application exits, and return its path."""
        self._system.deleteOnExit(self._handle)
        return self.path

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self.remove()
