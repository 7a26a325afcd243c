"""Hadoop FileSystem helpers that work with any location Spark can write to."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A folder on any Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._fs, self._root = hadoop_path(spark, location)

    def has(self, name: str) -> bool:
        """Return whether the file or folder `name` exists."""
        return self._fs.exists(self._path(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in the folder `name`, or an empty list if it is missing."""
        if not self.has(name):
            return []
        entries = self._fs.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        source = self._path(name)
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(
                f"Cannot rename {source.toString()} to {target.toString()}"
            )

    def _path(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
