"""Directory helpers built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto ``base_path``."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class Location:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return True if the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._files.listStatus(self._path))
        # Fetch the Java array as a single string to avoid several Py4J calls per element.
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(uri.rpartition("/")[2] for uri in joined_paths.split("\0") if uri)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._path).toString()

    def write(self, content: bytes = b"") -> None:
        """Write a small file, by default an empty marker file."""
        stream = self._files.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A directory created on construction and deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory now."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return True if the directory has a ``_SUCCESS`` marker, meaning its write completed."""
    return Location(spark, join_path(directory, SUCCESS_MARKER)).exists()


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write a ``_SUCCESS`` marker to record that the directory is fully written."""
    Location(spark, join_path(directory, SUCCESS_MARKER)).write()
