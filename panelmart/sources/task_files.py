"""File access from inside tasks, where Hadoop's file systems are out of Python's reach.

Arrow's file systems cover local and mounted disks, HDFS and the common object stores.
"""

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem

from panelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

ENTRY_SCHEMA = pa.schema([("rel_path", pa.string()), ("is_file", pa.bool_())])
DIGEST_TYPE = pa.struct([("n_bytes", pa.int64()), ("sha256", pa.string())])
FIRST_LINE_TYPE = pa.struct([("n_bytes", pa.int64()), ("line", pa.string())])
# What came of storing a file: the receipt of what is now in place and whether it had to be written, or the error.
WRITE_RESULT_TYPE = pa.struct(
    [("receipt", DIGEST_TYPE), ("written", pa.bool_()), ("error", pa.string())]
)

_CHUNK_BYTES = 1 << 20


class TaskFolder:
    """A folder, given by its URI, that can be sent to tasks."""

    def __init__(self, uri: str):
        self._system, self._root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))

    def entries(self, rel_path: str) -> pa.RecordBatch:
        """One `ENTRY` for each file and folder directly inside a subfolder."""
        found = [
            {
                "rel_path": posixpath.join(rel_path, info.base_name),
                "is_file": info.is_file,
            }
            for info in self._system.get_file_info(FileSelector(self._path(rel_path)))
        ]
        return pa.RecordBatch.from_pylist(found, ENTRY_SCHEMA)

    def stream(self, rel_path: str, compression: str | None = None) -> pa.NativeFile:
        """A file's bytes as a stream. With the `compression` "detect" they are unpacked as the name's ending says."""
        return self._system.open_input_stream(
            self._path(rel_path), compression=compression
        )

    def size(self, rel_path: str) -> int | None:
        """A file's bytes, or None if there is no such file."""
        info = self._system.get_file_info(self._path(rel_path))
        return info.size if info.is_file else None

    def receipt(self, rel_path: str) -> dict | None:
        """The `RECEIPT` of a file as it is now, or None if there is no such file."""
        return (
            None
            if self.size(rel_path) is None
            else _compute_digest(self.stream(rel_path))
        )

    def opening(self, rel_path: str) -> dict | None:
        """A text file's `OPENING`, with its first line that is not empty or else ''; None if the file is gone.

        Any other error is raised, so that an outage is retried rather than taken for a bad file.
        """
        try:
            content = self._system.open_input_file(self._path(rel_path))
        except FileNotFoundError:
            return None
        with io.TextIOWrapper(
            content, "utf-8-sig", errors="replace", newline="\n"
        ) as text:
            first = next(
                filter(None, (re.sub(r"\r?\n", "", line) for line in text)), ""
            )
            return {"n_bytes": content.size(), "line": first}

    def lines(self, rel_path: str, start: int, stop: int) -> pa.Array:
        """The lines of a file that begin in the bytes `[start, stop)`, whole and without LF or CRLF."""
        with io.BufferedReader(
            self._system.open_input_file(self._path(rel_path))
        ) as content:
            if start:
                content.seek(start - 1)
                content.readline()
            data = content.read(max(min(stop, content.raw.size()) - content.tell(), 0))
            if data and not data.endswith(b"\n"):
                data += content.readline()
        whole = [data.replace(b"\r\n", b"\n").removesuffix(b"\n")] if data else []
        return pc.split_pattern(pa.array(whole, pa.binary()), b"\n").flatten()

    def store(self, rel_path: str, content: bytes) -> dict:
        """Write a file and return the `OUTCOME`."""
        return self._outcome_of(lambda: self._put(rel_path, pa.BufferReader(content)))

    def copy_from(self, origin: "TaskFolder", rel_path: str) -> dict:
        """Copy a file from another folder, unless this one has the same bytes already, and return the `OUTCOME`."""

        def copy() -> dict:
            size = self.size(rel_path)
            if size is not None and size == origin.size(rel_path):
                if (held := self.receipt(rel_path)) == origin.receipt(rel_path):
                    return {"receipt": held, "written": False}
            return self._put(rel_path, origin.stream(rel_path))

        return self._outcome_of(copy)

    @contextmanager
    def create(self, rel_path: str) -> Iterator[pa.NativeFile]:
        """A stream to a file that appears, or replaces its namesake, only if the block ends well."""
        if {"", ".", ".."} & set(rel_path.split("/")):
            raise ValueError(f"{rel_path!r} is not a path inside the folder")
        parent = posixpath.dirname(self._path(rel_path))
        if self._system.type_name in ("local", "hdfs"):
            self._system.create_dir(parent)
        draft = posixpath.join(parent, f".{uuid.uuid4().hex}")
        try:
            with self._system.open_output_stream(draft, compression=None) as stream:
                yield stream
            self._system.move(draft, self._path(rel_path))
        except BaseException:
            with suppress(OSError):
                self._system.delete_file(draft)
            raise

    def _put(self, rel_path: str, content: pa.NativeFile) -> dict:
        with content, self.create(rel_path) as stream:
            return {"receipt": _compute_digest(content, stream), "written": True}

    def _outcome_of(self, attempt: Callable[[], dict]) -> dict:
        """An error counts against one file only if the folder still takes others. An outage is raised."""
        try:
            return attempt()
        except OSError as error:
            probe = self._path(f".{uuid.uuid4().hex}")
            with self._system.open_output_stream(probe, compression=None) as stream:
                stream.write(b"probe")
            self._system.delete_file(probe)
            return {"written": False, "error": str(error)}

    def _path(self, rel_path: str) -> str:
        return posixpath.join(self._root, rel_path)


def _compute_digest(content: pa.NativeFile, copy: pa.NativeFile | None = None) -> dict:
    """Read a stream to its end, on request into a copy, and return its `RECEIPT`."""
    n_bytes, digest = 0, hashlib.sha256()
    with content:
        while chunk := content.read_buffer(_CHUNK_BYTES):
            n_bytes += chunk.size
            digest.update(chunk)
            if copy is not None:
                copy.write(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}
