"""File and directory operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.uri, name))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return True for a single file, and False for a directory, glob pattern or missing path."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._path))

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Atomically create this file with the given text. Never overwrites an existing file."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(f"another writer has created {target.uri}")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")


class ManagedFolder(Location):
    """A newly created, uniquely named directory. This library never deletes any other kind of location."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, posixpath.join(parent.uri, unique_name(label)))
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)


def replace_output(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging path, move the result to ``name`` under ``output_dir`` and return the final path.

    Existing output stays in place until the write completes, and is then archived under :data:`REPLACED_FOLDER`.
    Spark's overwrite mode would delete it first, losing data if the job failed or the path was mistyped.
    """
    parent = Location(spark, output_dir)
    output = parent / name
    staging_dir = ManagedFolder(parent, "_draft")
    try:
        write((staging_dir / name).uri)
        if output.exists():
            timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
            output.move_to(ManagedFolder(parent / REPLACED_FOLDER, timestamp) / name)
        (staging_dir / name).move_to(output)
    finally:
        staging_dir.remove()
    return output.uri


def unique_name(label: str) -> str:
    """Generate a directory name that is unique across runs and attempts."""
    return f"{label}-{uuid.uuid4().hex}"
