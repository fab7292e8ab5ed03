"""Directory listing and marker file utilities for any file system that Spark supports."""

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# On local file systems, Hadoop writes a checksum file for every data file by default, doubling the
# file count. Parquet pages have their own checksums. Other file systems are not affected.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

PARALLEL_MOVES = 16


def is_hidden(name: str) -> bool:
    """Check whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


class FileSystem:
    """Wrapper around a path's Hadoop file system. It only manages paths; Spark handles data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified, percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(directory)]

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the relative paths under a directory that match a glob, including hidden ones."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        entries = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def data_files(self, directory: str) -> Iterator[str]:
        """Recursively yield relative paths of non-hidden files, listing directories lazily."""
        for entry in self._entries(directory):
            name = entry.getPath().getName()
            if is_hidden(name):
                continue
            if entry.isDirectory():
                yield from (
                    f"{name}/{subpath}"
                    for subpath in self.data_files(f"{directory}/{name}")
                )
            else:
                yield name

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._make_new_folder(path)
        self._system.deleteOnExit(self._path(path))

    @contextmanager
    def working_folder(self, path: str, keep_on_failure: bool = False) -> Iterator[str]:
        """Create a new directory and delete it when the context exits."""
        self._make_new_folder(path)
        skip_cleanup = keep_on_failure
        try:
            yield path
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._system.delete(self._path(path), True)

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path)).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def move_into(self, source: str, target: str) -> None:
        """Move non-hidden entries from `source` into `target`, renaming new subdirectories whole.

        Object stores implement renames as copies, so moves run in parallel. An earlier attempt may
        have stopped right after a copy, so files that already exist in the target are skipped.
        """
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            for future in [
                pool.submit(self.move, *pair) for pair in self._moves(source, target)
            ]:
                future.result()

    def _moves(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        for entry in self._entries(source):
            name = entry.getPath().getName()
            if is_hidden(name):
                continue
            if not self.exists(f"{target}/{name}"):
                yield f"{source}/{name}", f"{target}/{name}"
            elif entry.isDirectory():
                yield from self._moves(f"{source}/{name}", f"{target}/{name}")

    def _make_new_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))

    def _entries(self, directory: str) -> Iterable:
        hadoop_path = self._path(directory)
        return (
            self._system.listStatus(hadoop_path)
            if self._system.exists(hadoop_path)
            else ()
        )
