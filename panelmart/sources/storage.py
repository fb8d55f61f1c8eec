"""File system operations that Spark's readers and writers do not provide."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from panelmart.errors import OverlappingFoldersError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def validate_overwrite_target(spark: SparkSession, source: str, target: str) -> None:
    """Raise if `target` is `source` or one of its ancestors, since overwriting it would delete the source."""
    source_prefix, target_prefix = (
        Storage(spark, path).location.rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix):
        raise OverlappingFoldersError(f"replacing {target} would destroy {source}")


class Storage:
    """A directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(folder)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified directory path, including its scheme."""
        return self._root.toString()

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    @property
    def parent(self) -> "Storage":
        """The parent directory."""
        return Storage(self._spark, self._root.getParent().toString())

    def exists(self, name: str = ".") -> bool:
        """Return whether the relative path `name` exists. Defaults to the directory itself."""
        return self._system.exists(self._child(name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._root)

    def has_data(self) -> bool:
        """Return whether the directory contains anything other than markers, hidden files and empty files."""
        statuses = self._system.listStatusIterator(self._root)
        while statuses.hasNext():
            status = statuses.next()
            if status.getPath().getName()[0] not in "_." and (
                status.isDirectory() or status.getLen()
            ):
                return True
        return False

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths under the directory that match a glob pattern."""
        statuses = self._system.globStatus(
            self._path_type(f"{escape_glob(self.location)}/{pattern}")
        )
        return [
            status.getPath().toString()[len(self.location) :].lstrip("/")
            for status in statuses or []
        ]

    def take_from(self, staging_path: str, prefix: str = "") -> None:
        """Move a job's output from `staging_path` into this directory, moving markers such as _SUCCESS last."""
        source = Storage(self._spark, staging_path)
        self.create()
        for name in sorted(source.names(), key=lambda name: name.startswith("_")):
            if not self._system.rename(source._child(name), self._child(prefix + name)):
                raise OSError(f"cannot move {name} from {source.uri} to {self.uri}")

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_type(
            self._child(name).getParent(), f".{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"cannot create {name} in {self.uri}")

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the block exits."""
        folder = self.new_session_folder(prefix)
        try:
            yield folder
        finally:
            self._system.delete(self._path_type(folder), True)
            self._system.cancelDeleteOnExit(self._path_type(folder))

    def _child(self, name: str):
        return self._path_type(self._root, name)
