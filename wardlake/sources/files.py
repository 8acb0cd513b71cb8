"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, such as HDFS or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._scratch_folders: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the files and subdirectories in a directory."""
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = make_hidden_temp_path(path)
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Move a fully written file or directory to its final path. Raises FileExistsError if the target exists."""
        if self.exists(target_path) or not self._hadoop.rename(
            self._path(source_path), self._path(target_path)
        ):
            raise FileExistsError(target_path)

    def make_scratch_folder(self, parent_dir: str) -> str:
        """Create a uniquely named scratch directory that is deleted when the application exits."""
        scratch_dir = f"{parent_dir}/wardlake-scratch-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(scratch_dir))
        self._hadoop.deleteOnExit(self._path(scratch_dir))
        self._scratch_folders.add(scratch_dir)
        return scratch_dir

    def remove_scratch_folders(self) -> None:
        """Delete the scratch directories created by this instance without waiting for the application to exit."""
        while self._scratch_folders:
            scratch_dir = self._path(self._scratch_folders.pop())
            self._hadoop.delete(scratch_dir, True)
            self._hadoop.cancelDeleteOnExit(scratch_dir)


def make_hidden_temp_path(path: str) -> str:
    """Return a unique hidden sibling of `path` that Spark readers ignore."""
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/_{name}-{uuid.uuid4().hex}"
