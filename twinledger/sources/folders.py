"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including its scheme, so every node resolves it the same way."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def first_data_file(self) -> str | None:
        """Return the name of the first non-hidden file found at or below the path, if any."""
        for match in self._files.globStatus(self._path) or []:
            files = self._files.listFiles(match.getPath(), True)
            while files.hasNext():
                name = files.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return None

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.create(self._path.suffix(f"/{name}")).close()
