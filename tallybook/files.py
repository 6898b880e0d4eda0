"""File operations for sources and sinks, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Maps each folder path to the entries that this run created and is still allowed to delete.
_MADE: dict[str, set[str]] = {}


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> "Folder":
        """Return a subfolder, which may not exist yet."""
        return Folder(self._spark, self / name)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def names(self) -> list[str]:
        """List the folder's direct children, or return an empty list if it doesn't exist."""
        if not self.exists("."):
            return []
        statuses = self._fs.listStatus(self._hadoop_path(self.path))
        # Join the paths in the JVM, since fetching a long listing entry by entry is slow.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def has_any(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._fs.globStatus(self._hadoop_path(self / pattern)))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def made_by_this_run(self) -> set[str]:
        """Return the entries created by this run that `discard` can delete."""
        return set(_MADE.get(self.path, ()))

    def draft_name(self, prefix: str = "_draft") -> str:
        """Register and return a unique staging name. Spark skips names that start with "_"."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _MADE.setdefault(self.path, set()).add(name)
        return name

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._fs.mkdirs(self._hadoop_path(self / name))

    def create_text(self, name: str, text: str, temporary: bool = False) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_name = self.draft_name()
        stream = self._fs.create(self._hadoop_path(self / staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name, temporary)

    def rename(self, staging_name: str, new_name: str, temporary: bool = False) -> None:
        """Rename a staging entry without overwriting. It stays deletable only if ``temporary``."""
        src = self._hadoop_path(self / staging_name)
        dst = self._hadoop_path(self / new_name)
        if self.exists(new_name) or not self._fs.rename(src, dst):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not rename {self / staging_name} to {new_name}")
        _MADE[self.path].remove(staging_name)
        if temporary:
            _MADE[self.path].add(new_name)

    def discard(self, name: str) -> None:
        """Delete a staging entry created by this run, or a direct child of one.

        Raises ``ValueError`` for any other path.
        """
        deletable, (parent, _, child) = _MADE.get(self.path, set()), name.rpartition(
            "/"
        )
        if name not in deletable and (
            parent not in deletable or child in ("", ".", "..")
        ):
            raise ValueError(f"'{name}' is not a draft that this run made")
        self._fs.delete(self._hadoop_path(self / name), True)
        deletable.discard(name)
