"""Directory operations that use the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with `prefix`, or `[]` if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create((self / name)._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the directory. If `target` exists, leave it in place and raise `FileExistsError`."""
        moved = not target.exists() and self._system.rename(self._path, target._path)
        # If the target was created concurrently, Hadoop has moved the source directory inside it.
        nested_dir = target / self._path.getName()
        if moved and not nested_dir.exists():
            return
        if moved:
            self._system.rename(nested_dir._path, self._path)
        error_class = FileExistsError if target.exists() and self.exists() else OSError
        raise error_class(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only if the caller created it during this run."""
        self._system.delete(self._path, True)

    @cached_property
    def _path(self) -> JavaObject:
        return self._path_class(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        if self._parent is not None:
            return self._parent._system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @cached_property
    def _path_class(self) -> JavaClass:
        if self._parent is not None:
            return self._parent._path_class
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
