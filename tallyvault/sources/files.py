"""File and folder operations on any file system Spark supports (local, HDFS, object stores)."""

from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CHECKSUM_FILE_SYSTEM = "org.apache.hadoop.fs.ChecksumFileSystem"


def get_java_class(spark: SparkSession, name: str):
    """Look up a Java class by its fully qualified name, which takes one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


class Location:
    """A path on a Hadoop file system. `str()` returns the form that Spark's readers and writers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
        self._text = self._path.toString()
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def resolve(self, path: str) -> "Location":
        """Resolve `path` relative to this folder, unless it is already absolute."""
        return Location(
            self.spark,
            get_java_class(self.spark, "org.apache.hadoop.fs.Path")(
                self._path, path
            ).toString(),
        )

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString() or ".")

    @property
    def qualified(self) -> str:
        """The absolute path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this folder that match `pattern`."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().getName() for match in matches)

    def count(self, pattern: str) -> int:
        """Count the entries that match `pattern` without fetching their names."""
        return len(self._fs.globStatus((self / pattern)._path) or [])

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Move to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def rename_over(self, target: "Location") -> bool:
        """Atomically move this file to `target`. Return False if the file system refuses to overwrite a file there."""
        # Bypass the local file system's checksums to avoid leaving a hidden checksum file next to the target.
        is_checksum_fs = is_instance_of(
            self.spark.sparkContext._gateway, self._fs, _CHECKSUM_FILE_SYSTEM
        )
        if is_checksum_fs and not self._fs.exists(
            self._fs.getChecksumFile(target._path)
        ):
            return self._fs.getRawFileSystem().rename(self._path, target._path)
        try:
            return self._fs.rename(self._path, target._path)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileAlreadyExistsException"
            ):
                raise
            return False

    def copy(self, target: "Location") -> None:
        file_util = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            False,
            self._fs.getConf(),
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_tail(self, num_bytes: int) -> bytes:
        """Read the last `num_bytes` bytes of this file, or the whole file if it is shorter."""
        stream = self._fs.open(self._path)
        try:
            stream.seek(max(self._fs.getFileStatus(self._path).getLen() - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.parent / f"draft-{uuid4().hex}"
        temp_file.create_bytes(text.encode())
        temp_file.rename(self)


class ManagedFolder(Location):
    """A new, uniquely named folder under `parent`. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """A folder that is deleted when its `with` block exits or, if used without one, when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
