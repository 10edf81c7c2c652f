"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder whose file system is resolved from its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._system.exists(self._entry(name))

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._system.makeQualified(self._entry(name)).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        entries = self._system.globStatus(self._entry(pattern))
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries or []
        ]

    def move_files(self, subfolder: str, target: Folder) -> None:
        """Move a subfolder's Parquet files to the same subfolder of `target`, never overwriting."""
        dest_dir = target._entry(subfolder)
        self._system.mkdirs(dest_dir)
        for entry in self._system.globStatus(self._entry(f"{subfolder}/*.parquet")):
            src_path = entry.getPath()
            dest_path = self._new_path(dest_dir, src_path.getName())
            if not self._system.exists(dest_path) and not self._system.rename(
                src_path, dest_path
            ):
                raise OSError(
                    f"could not move {src_path.toString()} to {dest_path.toString()}"
                )

    def read_json(self, name: str) -> dict | None:
        """Return the value last written by `write_json` under this name, or None."""
        for replica in filter(self.exists, _replica_file_names(name)):
            stream = self._system.open(self._entry(replica))
            try:
                return json.loads(bytes(stream.readAllBytes()))
            except json.JSONDecodeError:
                continue
            finally:
                stream.close()
        return None

    def write_json(self, name: str, value: dict) -> None:
        """Write a small value to two replica files in sequence, so a crash leaves one intact."""
        for replica in _replica_file_names(name):
            stream = self._system.create(self._entry(replica), True)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A folder created by this instance, and therefore the only kind that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._entry(""))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._entry(""), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._entry(""))


def _replica_file_names(name: str) -> tuple[str, str]:
    return f"{name}.json", f"{name}.copy.json"
