"""File listing, renames and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class File(NamedTuple):
    name: str
    n_bytes: int


class Folder:
    """File system operations relative to a base directory. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filesystem = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, rel_path: str = "") -> bool:
        return self._filesystem.exists(self._at(rel_path))

    def make(self, rel_path: str = "") -> None:
        """Create a directory if the path does not exist."""
        if not self.exists(rel_path):
            self._filesystem.mkdirs(self._at(rel_path))

    def names(self, subdir: str = "") -> list[str]:
        """List direct children, skipping '_' and '.' prefixes as Spark does. Return [] if `subdir` is missing."""
        return sorted(self._entries(subdir))

    def files(self, subdir: str = "") -> list[File]:
        """Recursively list the files visible to Spark, with paths relative to `subdir`."""
        files = []
        for name, status in self._entries(subdir).items():
            if status.isDirectory():
                files += [
                    File(f"{name}/{file.name}", file.n_bytes)
                    for file in self.files(f"{subdir}/{name}")
                ]
            else:
                files.append(File(name, status.getLen()))
        return sorted(files)

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory. Return False if the target exists or another job has moved the source."""
        if self.exists(target):
            return False
        self.make(target.rpartition("/")[0])
        if self._unless_gone(
            source, lambda path: self._filesystem.rename(path, self._at(target))
        ):
            return True
        if self.exists(source) and not self.exists(target):
            raise OSError(f"could not move {source} to {target} in {self.path}")
        return False

    def read_json(self, rel_path: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        if (stream := self._unless_gone(rel_path, self._filesystem.open)) is None:
            return None
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_json(self, rel_path: str, document: Any, indent: int | None = None) -> bool:
        """Write JSON atomically via a temp file and rename. Return False if the target already exists."""
        temp_path = f"{rel_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._filesystem.create(self._at(temp_path), False)
        try:
            stream.write(f"{json.dumps(document, indent=indent)}\n".encode())
        finally:
            stream.close()
        return self.move(temp_path, rel_path)

    def _entries(self, subdir: str) -> dict[str, Any]:
        statuses = (
            self._unless_gone(subdir, self._filesystem.listStatus)
            if self.exists(subdir)
            else None
        )
        entries = ((status.getPath().getName(), status) for status in statuses or ())
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def _unless_gone(self, rel_path: str, operation: Any) -> Any:
        try:
            return operation(self._at(rel_path))
        except Py4JJavaError:
            if self.exists(rel_path):
                raise
            return None

    def _at(self, rel_path: str) -> Any:
        return self._hadoop_path(f"{self.path}/{rel_path.lstrip('/')}")
