"""Basic file operations using Spark's Hadoop file systems and credentials."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CorruptFileError(OSError):
    """Raised when a file fails checksum verification, e.g. after an interrupted write."""


class SharedPath:
    """A file or folder on any file system accessible to the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, as reported by Spark's file sources."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def size_bytes(self) -> int:
        return self._store.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid a JVM round trip per entry.
        statuses = self._store.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._store.rename(self._path, target._path):
            raise OSError(f"can't move {self.uri()} to {target.uri()}")

    def discard(self) -> None:
        """Delete this path recursively. Use only on scratch folders created by the current run."""
        self._store.delete(self._path, True)

    def read_bytes(self) -> bytes:
        """Return the file's content. Raises ``CorruptFileError`` on a checksum mismatch."""
        stream = self._store.open(self._path)
        try:
            return bytes(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            )
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise CorruptFileError(self.uri()) from error
            raise
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._store.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
