"""Small-file I/O on any file system configured for Spark, such as HDFS or an object store."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through Hadoop's ``FileSystem`` API, for which PySpark has no wrapper."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def file_sizes(self) -> dict[str, int]:
        """Map each non-hidden file name to its size in bytes. Empty if the folder is missing."""
        entries = (
            self._files.listStatus(self._path) if self._files.exists(self._path) else []
        )
        sizes = ((entry.getPath().getName(), entry.getLen()) for entry in entries)
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def usage(self) -> tuple[int, int]:
        """Return the folder's total size in bytes and its file count."""
        summary = self._files.getContentSummary(self._path)
        return summary.getLength(), summary.getFileCount()

    def matching_sizes(self) -> Iterator[int]:
        """Treat the path as a glob and yield the size in bytes of each matching file or folder."""
        for entry in self._files.globStatus(self._path) or []:
            yield self._files.getContentSummary(entry.getPath()).getLength()

    def read_text(self, name: str) -> str:
        """Read a file in this folder as text."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file. The target must not exist."""
        temp_path = self._path_of(self._path, f"_draft-{uuid4().hex}")
        target_path = self._path_of(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        self._files.delete(self._path, True)
