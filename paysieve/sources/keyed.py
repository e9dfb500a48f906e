"""A merge-on-read payments table that supports upserts without a full rewrite on each update."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysieve.operators.measured import materialize
from paysieve.operators.merging import deduplicate_payments, upsert_rows
from paysieve.sources.folders import Folder, Versions, read_from_folders

COMPACT_AFTER = 20


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table keyed by row_id, read by merging the `changes` of later versions into the latest `snapshot`.

    The cost of an update is proportional to its changes. Every `compact_after` updates, the changes are compacted
    into a new snapshot, which keeps reads cheap and makes all earlier versions obsolete.

    Attributes:
        recency: the ordering columns. An updated row must sort strictly after the row it replaces.
    """

    versions: Versions
    recency: Sequence[str]
    compact_after: int = COMPACT_AFTER

    def read(self) -> DataFrame:
        return self._overlay(self._layers() or [self.versions.current()])

    def write(self, df: DataFrame, version: Folder) -> DataFrame:
        """Write new and updated rows to the version being published, and read them back."""
        layers = self._layers()
        written_df = version.write("changes" if layers else "snapshot", df)
        if len(layers) >= self.compact_after:
            version.write("snapshot", self._overlay([*layers, version]))
        return written_df

    def _layers(self) -> list[Folder]:
        """Return the latest version that has a snapshot, followed by all later versions."""
        layers: list[Folder] = []
        for _, version in self.versions.newest_first():
            layers.insert(0, version)
            if version.glob("snapshot"):
                break
        return layers

    def _overlay(self, layers: Sequence[Folder]) -> DataFrame:
        snapshot, *deltas = layers
        if not deltas:
            return snapshot.read("snapshot")
        latest_changes_df = deduplicate_payments(
            read_from_folders(deltas, "changes"), self.recency
        )
        return upsert_rows(snapshot.read("snapshot"), materialize(latest_changes_df))
