"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# By default a file stream ignores any file that is a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder. No ``_SUCCESS`` marker is needed, as the path is published only once complete."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def get_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched from the JVM in one call instead of two per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\n", df._jdf.inputFiles()).splitlines()


def file_count(df: DataFrame) -> int:
    """Count the input files, including empty ones, without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._location).toUri().toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        if not self._fs.exists(self._location):
            raise FileNotFoundError(f"no such file or folder: {self.path}")
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._entry(pattern))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._location).getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class UniqueFolder(Folder):
    """A folder with a unique random name. Only these folders support deletion, since no other writer uses them."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder now and delete it when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._location)
