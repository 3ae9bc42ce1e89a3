"""File operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, for comparing locations."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty marker file."""
        self.write_text("")


class ScratchDirectory(Location):
    """A directory created by the current run, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
