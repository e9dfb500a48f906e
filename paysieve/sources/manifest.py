"""A manifest of the files a recurring job has ingested, compacted into a few tables as batches accumulate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysieve.sources.folders import Folder, Versions, read_from_folders

_TABLE, _SCHEMA = "manifest", "file_path string"


@dataclass(frozen=True)
class Manifest:
    """The file paths ingested so far. Batches are numbered from 1, and each writes a manifest part to its own version.

    Parts are compacted like carries in a binary counter: batch 12 merges parts 11 and 10, which cover batches 9 to
    11, and leaves part 8 unchanged. After n batches, at most log2(n) + 1 parts are read, and each path has been
    written at most that many times.

    Attributes:
        parts: the versions, keyed by number, whose parts together contain every path exactly once.
    """

    parts: Mapping[int, Folder]

    @classmethod
    def of(cls, versions: Versions) -> Manifest:
        published, parts = versions.published(), {}
        batch_no = max(published, default=0)
        while batch_no:
            parts[batch_no], batch_no = published[batch_no], _previous_part_number(
                batch_no
            )
        return cls(parts)

    @property
    def n_batches(self) -> int:
        return max(self.parts, default=0)

    def newcomers(self, files_df: DataFrame) -> DataFrame:
        """Return the rows of `files_df` whose `file_path` has not been ingested. The manifest is never broadcast."""
        if not self.parts:
            return files_df
        ingested_df = read_from_folders(list(self.parts.values()), _TABLE, _SCHEMA)
        return files_df.join(ingested_df.hint("merge"), "file_path", "left_anti")

    def with_batch(self, files_df: DataFrame, version: Folder) -> Manifest:
        """Write the next batch's part to `version`. The returned manifest is valid once that version is published."""
        batch_no = self.n_batches + 1
        paths_df = files_df.select("file_path")
        retained_parts = {
            part_no: part
            for part_no, part in self.parts.items()
            if part_no <= _previous_part_number(batch_no)
        }
        if parts_to_merge := [
            part
            for part_no, part in self.parts.items()
            if part_no not in retained_parts
        ]:
            paths_df = paths_df.union(
                read_from_folders(parts_to_merge, _TABLE, _SCHEMA)
            ).hint("rebalance")
        version.write(_TABLE, paths_df)
        return Manifest({**retained_parts, batch_no: version})


def _previous_part_number(batch_no: int) -> int:
    """Return the last batch not covered by this batch's part: `batch_no` with its lowest set bit cleared."""
    return batch_no & (batch_no - 1)
