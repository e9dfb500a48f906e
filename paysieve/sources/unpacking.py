"""Streaming decompression that distinguishes corrupt files from storage failures.

Spark decompresses gzip and bzip2 natively, but not zip. On a corrupt file it either fails the job or silently keeps the
data before the corruption, so the file could not be quarantined as a whole.
"""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa


class CorruptFileError(Exception):
    """The file's content is not valid for the compression format indicated by its suffix."""


class StorageReadError(Exception):
    """The file could not be read from storage. This fails the task so that Spark retries it."""


def _open_single_zip_member(packed: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(packed)
    members = [
        name
        for name in archive.namelist()
        if not name.endswith("/") and not name.startswith("__MACOSX/")
    ]
    if len(members) != 1:
        raise zipfile.BadZipFile(
            f"The archive holds {len(members)} files instead of one."
        )
    return archive.open(members[0])


_OPENERS = {
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".xz": lzma.open,
    ".zip": _open_single_zip_member,
}
_CORRUPTION_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)

COMPRESSION_SUFFIXES = tuple(_OPENERS)


def get_compression_suffix(path: str) -> str | None:
    """Return the path's compression suffix, or None if it has none."""
    return next(filter(path.endswith, COMPRESSION_SUFFIXES), None)


@contextmanager
def unpacked(stored: pa.NativeFile, path: str) -> Iterator[BinaryIO]:
    """Yield a decompressed stream. Opening or reading it raises `CorruptFileError` as soon as corruption is found."""
    try:
        with _OPENERS[get_compression_suffix(path)](
            io.BufferedReader(_StorageReader(stored), 1 << 20)
        ) as stream:
            yield stream
    except _CORRUPTION_ERRORS as error:
        raise CorruptFileError(path) from error


class _StorageReader(io.RawIOBase):
    """File wrapper that raises `StorageReadError` on read failures, since decompressors also raise `OSError`."""

    def __init__(self, stored: pa.NativeFile):
        self._stored = stored

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stored.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._stored.readinto(buffer)
        except OSError as error:
            raise StorageReadError(str(error)) from error
