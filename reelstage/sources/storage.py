"""File utilities for any Hadoop-compatible file system that Spark can read."""

import uuid

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_created_by_this_run: set[str] = set()


class Location:
    """A file or directory, addressed by the same URI that a Spark reader accepts."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self.path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(self.uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def names(self) -> list[str]:
        """List the entry names in this directory, if it exists, excluding those Spark hides."""
        entries = self.file_system.listStatus(self.path) if self.exists() else []
        return sorted(
            filter(_is_visible, (entry.getPath().getName() for entry in entries))
        )

    def last(self, pattern: str) -> "Location | None":
        """Return the last entry, in sort order, that matches a glob pattern, or None."""
        matches = self.file_system.globStatus((self / pattern).path)
        return self / matches[-1].getPath().getName() if matches else None

    def sizes(self) -> dict[str, int]:
        """Return the size of each entry in this directory, if it exists, including hidden ones."""
        entries = self.file_system.listStatus(self.path) if self.exists() else []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def total_size(self) -> int:
        """Return the total bytes under this path, or 0 if it is missing. No file is opened."""
        return (
            self.file_system.getContentSummary(self.path).getLength()
            if self.exists()
            else 0
        )

    def depth(self) -> int:
        """Return the number of path segments from the file system root."""
        return self.file_system.makeQualified(self.path).depth()

    def own(self, name: str) -> "Location":
        """Register an unused child path as owned by this run, allowing it to be deleted later."""
        entry = self / name
        if entry.exists():
            raise FileExistsError(entry.uri)
        _created_by_this_run.add(entry.uri)
        return entry

    def remove_if_own(self) -> bool:
        """Delete this path if this run owns it or its parent. Return whether it was deleted."""
        is_owned = not _created_by_this_run.isdisjoint(
            [self.uri, self.uri.rpartition("/")[0]]
        )
        return is_owned and self.file_system.delete(self.path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this file to ``target``, which must not exist, creating parent directories."""
        self.file_system.mkdirs(target.path.getParent())
        if target.exists() or not self.file_system.rename(self.path, target.path):
            raise FileExistsError(target.uri)

    def move_or_copy_to(self, target: "Location") -> None:
        """Rename this file or directory to an unused path, falling back to a copy on failure."""
        try:
            self.move_to(target)
        except (OSError, Py4JJavaError):
            fs = self.file_system
            copy = _get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").copy
            copy(fs, self.path, fs, target.path, False, False, fs.getConf())

    def peek(self, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of this file, decompressing it if needed."""
        codec_streams = _get_jvm_class(
            self.spark, "org.apache.spark.sql.execution.datasources.CodecStreams"
        )
        stream = codec_streams.createInputStream(self.file_system.getConf(), self.path)
        try:
            return bytes(
                self.spark._jvm.java.io.BufferedInputStream(stream).readNBytes(size)
            )
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self.file_system.create(temp_file.path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(target)


def list_input_files(df: DataFrame) -> pa.Array:
    """Return the URLs of all input files of ``df``, including empty ones that the scan skips."""
    # Use a single call, since ``inputFiles`` would fetch the URLs from the JVM one by one.
    join = _get_jvm_class(df.sparkSession, "org.apache.hadoop.util.StringUtils").join
    urls = join("\n", df._jdf.inputFiles())
    return pa.array(urls.split("\n") if urls else [], pa.string())


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
