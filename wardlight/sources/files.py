"""Paths and atomic writes on any Hadoop-compatible file system."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# The files and directories created by this run. No other paths are ever deleted.
_made_in_this_run: set[str] = set()


class Location:
    """A file or directory, accessed through Hadoop to support local, HDFS and bucket paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is the same for equivalent forms of the path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's entries."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(self.path)
        self._files.deleteOnExit(self._path)

    def new_folder(self, prefix: str) -> "Location":
        """Return a unique subdirectory path and record it as owned by this run."""
        subdir = self / f"{prefix}{uuid4().hex}"
        _made_in_this_run.add(subdir.path)
        return subdir

    @property
    def is_own(self) -> bool:
        """Whether this run created this path or its parent directory."""
        return not _made_in_this_run.isdisjoint(
            [self.path, self.path.rpartition("/")[0]]
        )

    def remove_own(self) -> None:
        """Delete a path owned by this run, then its parent if that is also owned and now empty."""
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run.")
        self._files.delete(self._path, True)
        _made_in_this_run.discard(self.path)
        if (parent_path := self.path.rpartition("/")[0]) in _made_in_this_run:
            parent_dir = Location(self.spark, parent_path)
            if not {*parent_dir.names()} - {"_SUCCESS"}:
                parent_dir.remove_own()

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_temporary_folder()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
            self._files.cancelDeleteOnExit(temp_dir._path)

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden sibling staging path, then rename that into place.

        Never overwrites an existing path. Publishing a file is atomic. Publishing a directory is
        atomic only if the file system renames directories atomically, which object stores do not.
        """
        staging = Location(self.spark, self._path.getParent().toString() or ".")
        staging /= f"_draft-{uuid4().hex}"
        write_fn(staging.path)
        staging.rename(self)

    def rename(self, target: "Location") -> None:
        """Move this path to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Another run has written {target.path}.")

    def publish_bytes(self, content: bytes) -> None:
        """Atomically write a small file."""

        def write_content(path: str) -> None:
            stream = self._files.create(Location(self.spark, path)._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

        self.publish(write_content)
        _made_in_this_run.add(self.path)

    def publish_json(self, document: Any) -> None:
        """Atomically write a small JSON document as a single file."""
        self.publish_bytes(json.dumps(document, indent=2, default=str).encode())

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def compute_once(self, compute_fn: Callable[[], Any]) -> Any:
        """Return the JSON document at this path, computing and writing it first if missing."""
        if not self.exists():
            self.publish_json(compute_fn())
        return self.read_json()
