"""Folder operations on any file system that Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Intended only for metadata and small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified_path(self) -> str:
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._to_path(self.path)).depth()

    def create(self) -> None:
        self._fs.mkdirs(self._to_path(self.path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._to_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self.child(name)))

    def names(self, pattern: str) -> list[str]:
        """List the child names matching a glob, sorted by length and then name to keep numeric suffixes in order."""
        statuses = self._fs.globStatus(self._to_path(self.child(pattern))) or []
        return sorted(
            (status.getPath().getName() for status in statuses),
            key=lambda name: (len(name), name),
        )

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._to_path(self.path)).getLength()

    def set_modified(self, name: str, epoch_ms: int) -> None:
        self._fs.setTimes(self._to_path(self.child(name)), epoch_ms, -1)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        def write_text(path: str) -> None:
            stream = self._fs.create(self._to_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_text)

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` on a hidden staging path, then rename it to `name` so that readers never see partial output."""
        with StagingPath(self, "_draft") as staging:
            write(staging.path)
            target = self._to_path(self.child(name))
            if self.has(name) or not self._fs.rename(
                self._to_path(staging.path), target
            ):
                raise FileExistsError(
                    f"another writer has already published {self.child(name)}"
                )

    def publish_next(self, label: str, write: Callable[[str], None]) -> str:
        """Publish the next version (`<label>-000001`, `<label>-000002`, ...) and return its path."""
        latest_path = self.newest(label)
        name = f"{label}-{int(latest_path.rpartition('-')[2]) + 1 if latest_path else 1:06d}"
        self.publish(name, write)
        return self.child(name)

    def publish_instead(self, label: str, write: Callable[[str], None]) -> str:
        """Publish the next version and retire older ones, which are kept under a `_` prefix that readers skip."""
        path = self.publish_next(label, write)
        for name in self.names(f"{label}-{'[0-9]' * 6}")[:-1]:
            if not self._fs.rename(
                self._to_path(self.child(name)),
                self._to_path(self.child(f"_retired-{name}")),
            ):
                raise OSError(f"could not retire {self.child(name)}")
        return path

    def newest(self, label: str) -> str | None:
        """Return the path of the latest version that `publish_next` created with this label, if any."""
        versions = [
            name
            for name in self.names(f"{label}-*")
            if name.removeprefix(f"{label}-").isdigit()
        ]
        return self.child(versions[-1]) if versions else None


class StagingPath:
    """A uniquely named temporary path inside a folder. This library never deletes any other kind of path."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = parent.child(self.name)
        self._fs = parent._fs
        self._hadoop_path = parent._to_path(self.path)

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> StagingPath:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
