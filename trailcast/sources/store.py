"""Small files and folder listings in whatever store a path is in, through Hadoop's file systems."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder in any store that Spark can write to; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._at = self._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._at, name)

    def names(self) -> list[str]:
        """Names in the folder, without hidden ones (of a leading dot or underscore)."""
        if not self._store.exists(self._at):
            return []
        found = [s.getPath().getName() for s in self._store.listStatus(self._at)]
        return [n for n in found if not n.startswith((".", "_"))]

    def holds(self, name: str) -> bool:
        return self._store.exists(self._file(name))

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._file(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_start(self, name: str, size: int) -> bytes:
        """The first bytes of a file."""
        stream = self._store.open(self._file(name))
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Add a file in one step; False if there is one of that name already."""
        draft = self._file(f".{name}-{uuid.uuid4().hex}")
        stream = self._store.create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        done = not self.holds(name) and self._store.rename(draft, self._file(name))
        if not done:
            self._store.delete(draft, False)  # the draft of this call
        return done

    def make(self) -> None:
        """Make the folder unless it is there."""
        self._store.mkdirs(self._at)

    def move_in(self, draft: str, name: str) -> bool:
        """Put a finished folder of the same store here in one step; False if there is one of that name already."""
        return not self.holds(name) and self._store.rename(self._jvm.org.apache.hadoop.fs.Path(draft), self._file(name))

    def identity(self) -> str:
        """Size, number of files and time of change of what is here, in a few calls however many files there are."""
        if not self._store.exists(self._at):
            return "absent"
        total = self._store.getContentSummary(self._at)
        return f"{total.getLength()}:{total.getFileCount()}:{self._store.getFileStatus(self._at).getModificationTime()}"


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Files at ``paths``, which can be files, folders or patterns; a path without any is an error."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for path in [paths] if isinstance(paths, str) else paths:
        at = jvm.org.apache.hadoop.fs.Path(path)
        store = at.getFileSystem(conf)
        here = list(store.globStatus(at) or [])
        if not here:
            raise FileNotFoundError(path)
        for status in here:
            inside = store.listStatus(status.getPath()) if status.isDirectory() else [status]
            found += [s.getPath().toString() for s in inside if not s.getPath().getName().startswith((".", "_"))]
    return found
