"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64


def join_path(folder: str, *names: str) -> str:
    """Append path segments to the ``folder`` path or URL."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


class FileState(NamedTuple):
    """A digest of file paths, sizes and modification times, plus the latest modification time in milliseconds."""

    digest: int
    newest: int


def get_file_state(
    spark: SparkSession, uris: Sequence[str], until: int | None = None
) -> FileState:
    """Compute a ``FileState`` from file metadata only, ignoring files modified after ``until`` if it is given."""
    if not uris:
        return FileState(0, 0)
    files_df = spark.read.format("binaryFile").load(list(map(literal_path, uris)))
    modified_at = unix_millis("modificationTime")
    filtered_df = files_df if until is None else files_df.filter(modified_at <= until)
    digest, max_modified_at = filtered_df.agg(
        bit_xor(xxhash64("path", "length", modified_at)), F.max(modified_at)
    ).first()
    return FileState(digest or 0, max_modified_at or 0)


class Folder:
    """A Hadoop FileSystem wrapper for a directory and the small text files in it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for non-Spark readers."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this location exists and is a directory."""
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def length(self) -> int:
        """Return the size in bytes of the file at this location."""
        return self._system.getFileStatus(self._path).getLen()

    def read(self, name: str) -> str:
        """Read a text file from this directory."""
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        with closing(
            self._system.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def publish(self, location: str) -> "Folder":
        """Atomically publish a fully written directory by renaming it to its final location."""
        target_path = self._new_path(location)
        if self._system.exists(target_path) or not self._system.rename(
            self._path, target_path
        ):
            raise FileExistsError(f"another writer has published {location}")
        return Folder(self._spark, location)
