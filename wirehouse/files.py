"""File utilities for any Hadoop-compatible file system that Spark can access."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """File count and total size in bytes of a file or directory."""

    files: int
    size: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def get_modification_times(spark: SparkSession, path: str) -> dict[str, float]:
    """Map each entry name in the directory `path` to its modification time in epoch seconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in entries
    }


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the file count and total bytes at or under `path`, or zeros if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return DiskUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def sizes(spark: SparkSession, path: str, limit: int) -> list[int]:
    """Return the sizes in bytes of up to `limit` files at or under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listFiles(hadoop_path, True)
    file_sizes = []
    while len(file_sizes) < limit and entries.hasNext():
        file_sizes.append(entries.next().getLen())
    return file_sizes


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read text written by `write_text`, or return None if the file is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def write_text(spark: SparkSession, path: str, line: str) -> None:
    """Write one newline-terminated line to `path`, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(f"{line}\n".encode()))
    finally:
        stream.close()


class ManagedFile:
    """A new, empty file with a unique name. The library deletes no other kind of file."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(
            spark, f"{parent}/{self.name}"
        )
        self.touch()

    def touch(self) -> None:
        """Update the modification time by overwriting the file, which works on any file system."""
        self._file_system.create(self._location, True).close()

    def remove(self) -> None:
        """Delete the file."""
        self._file_system.delete(self._location, False)


class ManagedDirectory:
    """A new directory with a unique name. The library moves or deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self._path)
        self._file_system.mkdirs(self._location)

    @property
    def path(self) -> str:
        return self._path

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, both relative to this directory."""
        fs, source_path = _get_fs_and_path(self._spark, f"{self._path}/{source}")
        _, target_path = _get_fs_and_path(self._spark, f"{self._path}/{target}")
        if not fs.rename(source_path, target_path):
            raise OSError(f"Cannot move {source} to {target} in {self._path}")

    def remove(self) -> None:
        """Delete the directory recursively. This works even after Spark has stopped."""
        self._file_system.delete(self._location, True)
