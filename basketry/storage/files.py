"""Folder and small-file operations that Spark's readers and writers do not provide.

These use the session's Hadoop file systems, so they work on any path that Spark can read.
"""

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._path_class(self / name)

    def arrow_uri(self) -> str:
        """Return the folder's URI for `pyarrow.fs`, which Python tasks use to access files."""
        scheme, _, path = self.path.partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"

    def create(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if name[0] not in "._")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder, raising `FileExistsError` if the target exists."""
        target = self._at(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._at(""), True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._at(""))
