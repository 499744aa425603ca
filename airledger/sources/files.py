"""File operations through the Hadoop FileSystem API: local, HDFS or object storage."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """File system helper for listings, renames and small-file I/O. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_session_folder(self, parent: str) -> str:
        """Create a folder under ``parent`` that is deleted when the application exits."""
        folder = f"{parent}/scratch-{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary folder under ``parent`` and delete it when the block exits."""
        folder = f"{parent}/_draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder within one file system. Never overwrites an existing target."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self.exists(source):
            raise FileNotFoundError(f"{source} does not exist")
        self.make_folder(posixpath.dirname(target))
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
