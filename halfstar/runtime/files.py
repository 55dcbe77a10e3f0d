"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._path_class(self._location, name)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._system.makeQualified(self._entry(name)).toUri().toString()

    def qualified(self) -> str:
        """Return the folder's fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._system.exists(self._location):
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._system.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._entry(name))

    def make_temporary(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"halfstar-{uuid4().hex}"
        self.make(name)
        self._system.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete an entry of a folder created by `make_temporary`."""
        self._system.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""

        def write_content(path: str) -> None:
            stream = self._system.create(self._path_class(path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

        self.create(name, write_content)

    def create(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a hidden staging path, then rename it to `name` once complete."""
        staging_name = f"_draft-{uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        if self.has(name) or not self._system.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
