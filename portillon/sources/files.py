"""File system helpers for directories and small files."""

from typing import Self

from pyspark.sql import SparkSession


class Location:
    """A path bound to the Hadoop file system that Spark resolves for it."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, with the scheme and authority that Spark would use."""
        return self._system.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def version(self) -> str:
        """Return a fingerprint that changes when this file or a directory entry is added, replaced or removed."""
        statuses = self._system.listStatus(self._path)
        return str(
            sorted(
                (s.getPath().getName(), s.getLen(), s.getModificationTime())
                for s in statuses
            )
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new small file."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename_to(self, target: Self) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
