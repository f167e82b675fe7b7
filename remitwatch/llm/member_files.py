"""Multi-member gzip files that tasks write directly to shared storage and read back by byte range.

Spark has no writer or range reader for this format, so I/O goes through Arrow's file systems. A file is only valid
once a committed Spark table references it. File names are content-addressed, so a retried task cannot corrupt a file
that is in use or change its offsets.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from typing import Self
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

GZIP_FRAMING = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 4


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop path, which unlike a URI is not percent-encoded, to an Arrow file system and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


class MemberWriter:
    """Appends gzip members to a hidden temporary file, which ``publish`` renames to its content hash."""

    def __init__(self, folder: str, suffix: str):
        self._files, self._folder = _resolve_location(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._suffix = suffix
        self._stream = self._files.open_output_stream(self._draft, compression=None)
        self._contents = hashlib.sha1()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Write one gzip member and return its offset and length."""
        member = zlib.compress(data, COMPRESSION_LEVEL, GZIP_FRAMING)
        self._stream.write(member)
        self._contents.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self) -> str:
        self._stream.close()
        filename = self._contents.hexdigest() + self._suffix
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Reads individual gzip members from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_location(folder)
        self._name = self._file = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def read(self, filename: str, offset: int, length: int) -> bytes:
        if filename != self._name:
            self._close()
            self._name, self._file = filename, self._files.open_input_file(
                f"{self._folder}/{filename}"
            )
        return zlib.decompress(self._file.read_at(length, offset), GZIP_FRAMING)

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
