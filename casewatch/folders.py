"""File listing and small control file I/O on the session's configured file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add

FILE_SCHEMA = "name string, path string, size_bytes bigint, modified_ms bigint"

# Hadoop's local file system looks for a sidecar checksum file and cannot build its path if the
# file name contains a colon. These options disable checksums for the local file system only.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True, order=True)
class FileInfo:
    """Metadata for a listed file. ``modified_ms`` is in milliseconds since the Unix epoch."""

    name: str
    path: str
    size_bytes: int
    modified_ms: int


def create_files_df(spark: SparkSession, files: Iterable[FileInfo]) -> DataFrame:
    """Convert a file listing to a DataFrame with ``FILE_SCHEMA``."""
    str_type, int_type = pa.string(), pa.int64()
    schema = pa.schema(
        {
            "name": str_type,
            "path": str_type,
            "size_bytes": int_type,
            "modified_ms": int_type,
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([*map(asdict, files)], schema), FILE_SCHEMA
    )


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a download folder using the ``local_files`` schema; empty if the folder is missing."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("millisecond", "modified_ms", epoch).alias(
        "modified_at"
    )
    files_df = create_files_df(spark, Folder(spark, folder).files())
    return files_df.select(col("name").alias("file_name"), "size_bytes", modified_at)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._new_path(self.path))

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def files(self, pattern: str = "*") -> list[FileInfo]:
        """List files matching a glob pattern, non-recursively and sorted by name."""
        if not self.has():
            return []
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return self._files_among(
            self._fs.listStatus(self._new_path(self.path), glob_filter)
        )

    def find(self, pattern: str) -> list[FileInfo]:
        """Like ``files``, but the pattern may include subfolders. Names must not contain colons."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        return self._files_among(matches or [])

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> str:
        """Atomically write a small UTF-8 file, failing if it already exists."""
        return self.write_bytes(name, text.encode("utf-8"))

    def write_bytes(self, name: str, content: bytes) -> str:
        """Atomically write a small file, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs_without_checksums.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move_in(self.child(temp_name), name)
        except OSError:
            self._fs.delete(self._entry(temp_name), False)
            raise
        return self.child(name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file on the same file system into this folder, failing if the target exists."""
        target = self._entry(name)
        if self._fs.exists(target):
            raise FileExistsError(self.child(name))
        self._fs.mkdirs(target.getParent())
        if not self._fs_without_checksums.rename(self._new_path(source), target):
            raise OSError(f"could not move {source} to {self.child(name)}")

    @cached_property
    def _fs_without_checksums(self):
        hadoop_conf = self._jvm.org.apache.hadoop.conf.Configuration(self._fs.getConf())
        for name, value in NO_CHECKSUM_OPTIONS.items():
            hadoop_conf.set(name, value)
        return self._new_path(self.path).getFileSystem(hadoop_conf)

    def _entry(self, name: str):
        return self._new_path(self.child(name))

    @staticmethod
    def _files_among(statuses) -> list[FileInfo]:
        file_entries = (
            (status.getPath().toString(), status)
            for status in statuses
            if status.isFile()
        )
        return sorted(
            FileInfo(
                path.rsplit("/", 1)[1],
                path,
                status.getLen(),
                status.getModificationTime(),
            )
            for path, status in file_entries
        )


class ManagedFolder(Folder):
    """A new folder owned by the current run. The library only ever deletes folders of this type.

    If ``unique`` is true, a random suffix is appended to the name. When used as a context manager,
    the folder is deleted on exit.
    """

    def __init__(
        self, spark: SparkSession, parent: str, name: str, unique: bool = True
    ):
        self.name = f"{name}{uuid.uuid4().hex}" if unique else name
        super().__init__(spark, f"{parent}/{self.name}")
        if self.has():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._new_path(self.path), True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
