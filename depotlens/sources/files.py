"""Basic file operations on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme. Unlike ``uri``, it is not percent-encoded."""
        return self._system.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the scheme is not ``file``."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def matching(self, pattern: str) -> list[str]:
        """List the folder's paths whose names match a glob, fetched from the JVM in bulk."""
        jvm = self._spark._jvm
        glob_filter = getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        entries = self._system.listStatus(self._path, glob_filter)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined = (
            getattr(jvm, "scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        return [path for path in joined.split("\0") if path]

    def size(self) -> int | None:
        """Return the file size in bytes, or None for a folder."""
        status = self._system.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_to(self, target: Location) -> None:
        """Copy the file to ``target``. Fails if the target already exists."""
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            self._settings,
        )

    def rename_to(self, target: Location) -> None:
        """Rename the file to ``target``. Fails if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target.uri} was written by someone else")

    def delete(self) -> None:
        self._system.delete(self._path, True)
