"""File selection and CSV format options for a delivery."""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatchcase

from paysieve.sources.unpacking import get_compression_suffix

# Maximum length of a single value in Spark.
_MAX_VALUE_LENGTH = (1 << 31) - 1


@dataclass(frozen=True)
class Dialect:
    """CSV read options. The defaults describe uncompressed files with single-line records, the cheapest to read.

    Attributes:
        pattern: glob pattern for the file names.
        multiline: whether a quoted field may contain line breaks. If set, byte-order marks are always skipped.
        skip_marks: whether to skip a byte-order mark. Otherwise it becomes part of the first column name.
        unpack: whether to include compressed files. Their names append `.gz`, `.bz2`, `.xz` or `.zip` to the
            pattern, and a zip file may omit `.csv`.
        max_record_bytes: multiline records above this size are quarantined. Two stray quotes merge all lines between
            them into one record, so a limit suited to the data keeps such a file from exhausting a task's memory.
    """

    pattern: str = "*.csv"
    multiline: bool = False
    skip_marks: bool = False
    unpack: bool = False
    max_record_bytes: int = _MAX_VALUE_LENGTH

    @property
    def keeps_marks(self) -> bool:
        return not (self.skip_marks or self.multiline)

    def is_plain(self, path: str) -> bool:
        """Return whether the file belongs to the delivery and is read without decompression."""
        return self._matches(path) and not self.is_packed(path)

    def is_packed(self, path: str) -> bool:
        """Return whether the file belongs to the delivery and must be decompressed."""
        suffix = get_compression_suffix(path)
        if not (self.unpack and suffix):
            return False
        base_path = path.removesuffix(suffix)
        return any(
            map(
                self._matches,
                [
                    path,
                    base_path,
                    f"{base_path}.csv" if suffix == ".zip" else base_path,
                ],
            )
        )

    def _matches(self, path: str) -> bool:
        return fnmatchcase(path.rpartition("/")[2], self.pattern)


DEFAULT_DIALECT = Dialect()
# Dialect for typical exports from spreadsheets, databases and data portals.
EXPORTED = Dialect(multiline=True, skip_marks=True, unpack=True)
