"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession | SparkContext, location: str):
        self._jvm = spark._jvm
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def absolute(self) -> str:
        """Return the absolute path without the URI scheme or host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file via a rename, so readers never see a partial write."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = SparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._draft(text), self._path, options)

    def publish_text(self, text: str) -> None:
        """Like :meth:`write_text`, but fail if the file exists.

        This guards against concurrent writers only if rename never overwrites, as on HDFS.
        """
        temp_path = self._draft(text)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was written by another job")

    def _draft(self, text: str):
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return temp_path


class TemporaryFolder(SharedPath):
    """A new directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str):
        self.location = f"{parent.rstrip('/')}/cellcohort-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
