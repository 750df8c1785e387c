"""Directory listing and small text file I/O on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(location)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def depth(self) -> int:
        """Return the number of components in this directory's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists in this directory."""
        return self._files.exists(self._path(self._root, name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._files.listStatus(self._path(self._root, subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path(self._root, name))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or directory to ``name``, failing if the target exists."""
        target = self._path(self._root, name)
        if self.exists(name) or not self._files.rename(
            self._path(self._root, temp_name), target
        ):
            raise FileExistsError(target.toString())

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        self._files.delete(self._path(self._root, name), True)
