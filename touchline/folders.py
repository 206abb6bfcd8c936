"""Folder operations on any Hadoop-compatible file system available to Spark."""

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        folder = copy.copy(self)
        folder.path = self / name
        return folder

    def is_local(self) -> bool:
        """Return whether the folder is on a locally mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._to_path(self / name))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        path = self._to_path(self.path)
        if not self._files.exists(path):
            return []
        return [entry.getPath().getName() for entry in self._files.listStatus(path)]

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def publish(self, staged_path: str, name: str) -> None:
        """Atomically publish a fully written file or folder by renaming it to its final path."""
        self.create()
        if self.has(name) or not self._files.rename(
            self._to_path(staged_path), self._to_path(self / name)
        ):
            raise OSError(f"could not publish {staged_path} as {self / name}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file. The write is not atomic, so the folder must not have readers yet."""
        stream = self._files.create(self._to_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        staged_path = self.staging_path()
        self.create_text(staged_path.removeprefix(self / ""), text)
        self.publish(staged_path, name)

    def staging_path(self) -> str:
        """Return a unique staging path inside the folder, hidden from Spark readers."""
        return self / f"_staging/{uuid.uuid4().hex}"
