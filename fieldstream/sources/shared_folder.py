"""Lightweight metadata operations on a folder, using Spark's Hadoop file system and credentials."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class SharedFolder:
    """A folder on any file system accessible to Spark. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString()

    @classmethod
    def of_file(cls, spark: SparkSession, path: str) -> tuple["SharedFolder", str]:
        """Return a file's parent folder and base name."""
        folder, name = posixpath.split(str(path))
        return cls(spark, folder or "."), name

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def create(self) -> None:
        self._fs.mkdirs(self._at("."))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths that the caller created."""
        self._fs.delete(self._at(name), True)

    def data_names(self) -> list[str]:
        """List file and folder names, excluding the hidden ones that Spark's readers skip."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._at("[^_.]*"))
        ]

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary file or folder name. The leading underscore hides it from Spark's readers."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a temporary file or folder. Raises `FileExistsError` if the target exists."""
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            error_type = FileExistsError if self.exists(name) else OSError
            raise error_type(f"cannot publish {self.path(name)}")

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises `FileExistsError` if it already exists."""
        temp_name = self.draft_name()
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)


def create_export_folder(spark: SparkSession, path: str) -> str:
    """Create an export folder and return its fully qualified URI. Like Spark's writers, fail if it already exists."""
    folder = SharedFolder(spark, path)
    if folder.exists("."):
        raise FileExistsError(f"{folder.uri} already exists")
    folder.create()
    return folder.uri
