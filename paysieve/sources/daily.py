"""A date-partitioned table that is appended to in batches and read a few partitions at a time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.session import compute_task_count
from paysieve.sources.folders import Folder, Versions, escape_glob
from paysieve.sources.tables import create_small_df

MAX_FRAGMENTS = 8

_INDEX_SCHEMA = "day date, version string, n_rows bigint"


class DailyTable:
    """All rows published as `name` across `versions`, partitioned by the date of `time_column`.

    Each version stores an index of every partition's fragments, so reads neither scan other partitions nor list
    the versions. A partition with `max_pieces` fragments is compacted into one the next time it is appended to.
    """

    def __init__(
        self,
        versions: Versions,
        name: str,
        schema: StructType,
        time_column: str,
        max_pieces: int,
    ):
        self._root = versions.root
        self._name = name
        self._schema = schema
        self._max_pieces = max_pieces
        self._day = F.to_date(time_column)
        self._pieces: dict[date, dict[str, int]] = {}
        if latest := versions.latest():
            for day, version, n_rows in latest.read(
                f"{name}_index", _INDEX_SCHEMA
            ).collect():
                self._pieces.setdefault(day, {})[version] = n_rows

    @property
    def days(self) -> set[date]:
        return set(self._pieces)

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for `days`, which must be non-empty and contain only days present in the table."""
        folders = [
            self._root / version / self._name / f"day={day}"
            for day in days
            for version in self._pieces[day]
        ]
        return self._root.spark.read.schema(self._schema).parquet(
            *[escape_glob(folder.path) for folder in folders]
        )

    def append(
        self, df: DataFrame, rows_per_day: Mapping[date, int], version: Folder
    ) -> None:
        """Write `df` to the version being published. `rows_per_day` gives its row count for each day."""
        days_to_compact = {
            day
            for day in rows_per_day
            if len(self._pieces.get(day, ())) >= self._max_pieces
        }
        output_counts = {
            day: n + (sum(self._pieces[day].values()) if day in days_to_compact else 0)
            for day, n in rows_per_day.items()
        }
        if days_to_compact:
            df = df.unionByName(self.read(days_to_compact))
        n_tasks = compute_task_count(version.spark, sum(output_counts.values()))
        partitioned_df = df.withColumn("day", self._day).repartitionByRange(
            n_tasks, "day", F.xxhash64(*df.columns)
        )
        partitioned_df.write.partitionBy("day").parquet((version / self._name).path)

        index = [
            (day, *fragment)
            for day in self.days - days_to_compact
            for fragment in self._pieces[day].items()
        ]
        index += [
            (day, version.path.rpartition("/")[2], n_rows)
            for day, n_rows in output_counts.items()
        ]
        version.write(
            f"{self._name}_index", create_small_df(version.spark, index, _INDEX_SCHEMA)
        )
