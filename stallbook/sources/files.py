"""Read and write small control files (commits, summaries) on any file system accessible to the cluster."""

import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around Hadoop's FileSystem API for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> None:
        """Raise FileNotFoundError unless the path exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"Input not found: {path}")

    def children(self, directory: str) -> list[str]:
        """Return the sorted paths of a directory's immediate children, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read the entire content of a small file as a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a file, creating parent directories as needed."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_tree(self, directory: str) -> None:
        """Recursively delete a directory. Use only on scratch directories that the caller has just created."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def publish(self, temp_path: str, path: str) -> None:
        """Atomically rename a completed file or directory to its final path, which must not already exist."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(self._path(temp_path), hadoop_path):
            raise FileExistsError(f"Cannot publish {temp_path} as {path}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically so readers never see a partial write."""
        temp_path = temp_sibling_path(path)
        self.write_text(temp_path, text)
        self.publish(temp_path, path)

    def claim(self, path: str, text: str) -> bool:
        """Create a file together with its parent directory, and return whether this call was the first to do so.

        Some file systems allow a rename to overwrite a file, but none allow it to overwrite a non-empty directory.
        """
        parent_dir, _, file_name = path.rpartition("/")
        temp_dir = temp_sibling_path(parent_dir)
        self.write_text(f"{temp_dir}/{file_name}", text)
        with suppress(FileExistsError):
            self.publish(temp_dir, parent_dir)
        return self.read_text(path) == text


def temp_sibling_path(path: str) -> str:
    """Return a unique path in the same directory, with a name that Spark's readers ignore."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
