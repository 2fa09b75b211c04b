"""File utilities for any Hadoop-compatible file system that Spark can read from."""

import re
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``[``, ``{`` and ``*`` so Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the non-hidden folders in ``path``."""
        return self._visible(path, folders=True)

    def files(self, path: str) -> list[str]:
        """Return the sorted names of the non-hidden files in ``path``."""
        return self._visible(path, folders=False)

    def _visible(self, path: str, folders: bool) -> list[str]:
        entries = self._fs.listStatus(self._path(path))
        names = (
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self.make_folder(dirname(destination))
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"Could not move {source} to {destination}")

    def work_folder(self, parent: str, prefix: str) -> "WorkFolder":
        """Create a uniquely named working folder under ``parent``."""
        path = self._fs.makeQualified(self._path(parent, f"{prefix}-{uuid4().hex}"))
        self._fs.mkdirs(path)
        return WorkFolder(self._fs, path)


class WorkFolder:
    """A working folder created by this run. The library never deletes any other path."""

    def __init__(self, hadoop_fs, hadoop_path):
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path
        self.path: str = hadoop_path.toString()
        self.name: str = hadoop_path.getName()

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()
