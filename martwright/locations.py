"""Directory listing and small metadata file I/O on any file system that Spark supports."""

from functools import cached_property

from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM, for APIs that PySpark does not expose."""
    return getattr(spark._jvm, name)


def allows_unicode_names(spark: SparkSession) -> bool:
    """Return whether the JVM supports non-ASCII file names (false under the POSIX locale)."""
    return (
        java_class(spark, "java.lang.System").getProperty("sun.jnu.encoding") == "UTF-8"
    )


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self.path = path
        self._parent = parent

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def hadoop_path(self):
        return java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        if self._parent:
            return self._parent.file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self.hadoop_path.getFileSystem(hadoop_conf)

    @property
    def url(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return self.file_system.getFileStatus(self.hadoop_path).isDirectory()

    def names(self) -> set[str]:
        """Return the directory's entry names, or an empty set if it does not exist."""
        return {entry.getPath().getName() for entry in self._entries()}

    def any_entry(self) -> "Location | None":
        """Return an arbitrary directory entry, or None if there are no entries."""
        return next(
            (self / entry.getPath().getName() for entry in self._entries()), None
        )

    def entry_count(self) -> int:
        return len(self._entries())

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def create_text(self, text: str, overwrite: bool = False) -> None:
        self.create_file(text.encode(), overwrite)

    def create_file(self, content: bytes, overwrite: bool = False) -> None:
        """Write a small file. Fail if it already exists, unless ``overwrite`` is set."""
        stream = self.file_system.create(self.hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _entries(self):
        return self.file_system.listStatus(self.hadoop_path) if self.exists() else []
