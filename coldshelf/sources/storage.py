"""Small-file access on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import quote, unquote, urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

from coldshelf.errors import OptionError
from coldshelf.functions.values import BUCKET_NAME_PATTERN

BUCKET_SCHEMES = ("s3", "s3a", "s3n")


def validate_destination(uri: str) -> None:
    """Raise `OptionError` if an S3 URI has an invalid bucket name."""
    parts = urlsplit(uri)
    if parts.scheme in BUCKET_SCHEMES and not re.fullmatch(
        BUCKET_NAME_PATTERN, parts.netloc
    ):
        raise OptionError(f"{parts.netloc!r} is not a valid bucket name")


def get_executor_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from `Location.qualified`.

    Intended for Python tasks on executors, which cannot use the Hadoop FileSystem API.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path
    scheme = "s3" if scheme in BUCKET_SCHEMES else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


@dataclass(frozen=True)
class Location:
    """A file or folder, addressed by a Hadoop URI."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{relative_path}")

    def named(self, *names: str) -> Location:
        """Return a child location with one path component per user-supplied name.

        Names are percent-encoded to prevent path traversal and glob expansion, and so that Spark
        does not treat those starting with ``.`` or ``_`` as hidden.
        """
        if not all(names):
            raise OptionError("a name must not be empty")
        escaped = (quote(name, safe="") for name in names)
        return self / "/".join(
            f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name
            for name in escaped
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI in the format used by Spark's file listings."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return non-hidden entry names, decoded and sorted, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(unquote(name) for name in entry_names if name[0] not in "._")

    def folders(self) -> list[Location]:
        """Return the immediate subfolders sorted by name, or ``[]`` if the folder is missing."""
        entries = self._file_system.listStatus(self._path) if self.exists() else ()
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names]

    def walk(self) -> Iterator[str]:
        """Recursively yield the relative path of each file. Intended for small folders."""
        root = self.qualified().rstrip("/") + "/"
        entries = self._file_system.listFiles(self._path, True)
        while entries.hasNext():
            yield entries.next().getPath().toString().removeprefix(root)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. The target must not exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_path = self._java_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by this application."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)

    @cached_property
    def _java_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _path(self):
        return self._java_path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
