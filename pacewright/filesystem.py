"""Directory listing and small metadata file I/O on the file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Name arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it for files."""
        return self._files.makeQualified(self._resolve("")).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        target = self._resolve(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def children(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        directory = self._resolve(name)
        if not self._files.exists(directory):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(directory)
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a hidden, uniquely named temporary subdirectory and delete it on exit if it still exists."""
        name = f"_drafts/{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._files.delete(self._resolve(name), True)

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a staging directory from `scratch` and rename it to `name` if the block succeeds."""
        with self.scratch() as staging_dir:
            yield staging_dir
            self.move(staging_dir, name)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
