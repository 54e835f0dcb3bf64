"""Multi-member gzip files on shared storage, written by tasks and read by byte range."""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem

# Higher levels save only a few percent on web text and are several times slower.
_GZIP_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class StorageDirectory:
    """A directory that tasks access through PyArrow using a file, hdfs, s3, gs or abfs URI."""

    uri: str

    def locate(self, filename: str) -> tuple[FileSystem, str]:
        """Return the file system and path of a file in this directory."""
        file_system, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))
        return file_system, f"{root}/{filename}"

    def read(self, filename: str) -> bytes:
        """Read a small file fully into memory."""
        file_system, path = self.locate(filename)
        with file_system.open_input_file(path) as source:
            return source.read()

    def write(self, filename: str, content: bytes) -> None:
        """Write a small file."""
        file_system, path = self.locate(filename)
        with file_system.open_output_stream(path, compression=None) as sink:
            sink.write(content)


class GzipMemberWriter:
    """Appends gzip members to a new file, which has the suffix ``.open`` until it is complete.

    File names are unique, so a retried task never overwrites the output of another attempt.
    """

    def __init__(self, directory: StorageDirectory, suffix: str) -> None:
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._file_system, self._path = directory.locate(self.name)
        self._sink = self._file_system.open_output_stream(
            f"{self._path}.open", compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Compress and write one member, and return its offset and length."""
        offset = self.size
        self.size += self._sink.write(gzip.compress(content, _GZIP_LEVEL, mtime=0))
        return offset, self.size - offset

    def __enter__(self) -> GzipMemberWriter:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._sink.close()
        if exc_type is None:
            self._file_system.move(f"{self._path}.open", self._path)


class GzipMemberReader:
    """Reads gzip members by byte range. Keeps the last file open and caches the last member."""

    def __init__(self, directory: StorageDirectory) -> None:
        self._folder = directory
        self._source: pa.NativeFile = pa.BufferReader(b"")
        self._name = ""
        self._offset = -1
        self._content = b""

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress one member, verifying its checksum."""
        if filename != self._name:
            self._source.close()
            file_system, path = self._folder.locate(filename)
            self._source, self._name, self._offset = (
                file_system.open_input_file(path),
                filename,
                -1,
            )
        if offset != self._offset:
            self._content = zlib.decompress(
                self._source.read_at(length, offset), _GZIP_WBITS
            )
            self._offset = offset
        return self._content

    def close(self) -> None:
        """Close the open file."""
        self._source.close()
