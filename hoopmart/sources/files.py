"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def discard(self, directory: str) -> None:
        """Recursively delete a directory. Use only on uniquely named working directories the calling job created."""
        self._system.delete(self._path(directory), True)
