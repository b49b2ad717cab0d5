"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they support any path that Spark can write to.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(
        self, spark: SparkSession, path: str, beside: SharedPath | None = None
    ):
        self._spark = spark
        self._text = path
        # Reuse the Path class and file system of ``beside`` to avoid extra JVM calls.
        self._path_class = (
            beside._path_class if beside else self._java("org.apache.hadoop.fs.Path")
        )
        self._path = self._path_class(path)
        self._files = (
            beside._files
            if beside
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}", beside=self)

    def qualified(self) -> str:
        """Return the fully qualified path, which readers and the catalog resolve identically."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this directory."""
        matches = self._matches(pattern)
        if not matches:
            return []
        # Fetch the paths as one string. Fetching them individually takes several JVM calls each.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined.split("\n")]

    def last(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last match, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def draft(self) -> SharedPath:
        """Return a unique temporary sibling path to write to and then rename to this path."""
        return SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. See ``create``."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self.draft()
        with closing(self._files.create(temp_path._path, False)) as output_stream:
            output_stream.write(bytearray(content))
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory. Raises ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory. It is the only kind of path that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
