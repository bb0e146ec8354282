"""File utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, in the format ``DataFrame.inputFiles`` uses."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path, as tasks can't use Hadoop's."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def list_subfolders_containing(
    spark: SparkSession, path: str, file_name: str
) -> set[str]:
    """Return the names of the immediate subfolders of ``path`` that contain ``file_name``."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*/{file_name}")
    matches = file_system.globStatus(pattern) or []
    return {match.getPath().getParent().getName() for match in matches}


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A folder created and owned by this run. Only managed folders can be removed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Remove the folder and its contents when the application exits."""
        self._file_system.deleteOnExit(self._location)
