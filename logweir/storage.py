"""File system operations on any URI accessible through the cluster's Hadoop configuration."""

from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join(
        [base_path.removesuffix("/"), *(segment.strip("/") for segment in segments)]
    )


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._spark = spark
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("Path")(uri)
        self._file_system = self._path.getFileSystem(self._configuration)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, join(self.uri, name))

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return other._qualified_folder().startswith(self._qualified_folder())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` as UTF-8 to this file, which must not already exist."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        self._hadoop_class("FileUtil").copy(
            self._file_system,
            self._path,
            target._file_system,
            target._path,
            False,
            self._configuration,
        )

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller has just created."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)

    def _qualified_folder(self) -> str:
        return (
            self._file_system.makeQualified(self._path).toString().removesuffix("/")
            + "/"
        )

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
