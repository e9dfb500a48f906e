"""Folders of Parquet tables on any Spark-supported file system, with atomic versioned publishing."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.session import run_concurrently, get_shared_folder

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v[0-9]*-*"

_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch folders", default=None
)


class UnsupportedFileSystemError(OSError):
    """Raised when Arrow has no file system for a path, so only Spark's readers and writers can access it."""


def escape_glob(path: str) -> str:
    """Escape the glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables. Existing contents are never overwritten."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Folder:
        """Return a uniquely named folder under the session's shared folder."""
        return (
            cls(spark, get_shared_folder(spark))
            / "paysieve"
            / f"{prefix}-{uuid.uuid4().hex}"
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, prefix: str) -> Folder:
        """Return the folder at `path`, or a new one whose name starts with `prefix` if no path is given."""
        return cls(spark, path) if path else cls.fresh(spark, prefix)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as the table `name`, optionally partitioned by `partition_by`, and read it back."""
        df.write.parquet((self / name).path, partitionBy=partition_by)
        return self.read(name, df.schema)

    def write_in_buckets(
        self, name: str, df: DataFrame, key: str, n_buckets: int
    ) -> DataFrame:
        """Like `write`, but bucketed by `key` with one file per bucket, so a join on `key` shuffles only the other side.

        Spark reads bucketing metadata only from its catalog. The temporary catalog entry is dropped once the table
        is loaded; the data files remain.
        """
        temp_table = f"paysieve_{uuid.uuid4().hex}"
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            temp_table,
            "parquet",
            path=resolve_hadoop_path(self.spark, (self / name).path)[1].toString(),
        )
        try:
            return self.spark.table(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the written tables by name."""
        written_dfs = run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table `name`. Passing `schema` skips schema inference."""
        return read_from_folders([self], name, schema)

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths under this folder that match `pattern`."""
        hadoop_fs, path = resolve_hadoop_path(
            self.spark, f"{escape_glob(self.path)}/{pattern}"
        )
        return [
            status.getPath().toString() for status in hadoop_fs.globStatus(path) or []
        ]

    def touch(self, name: str) -> None:
        """Create the empty file `name`."""
        hadoop_fs, path = resolve_hadoop_path(self.spark, (self / name).path)
        hadoop_fs.create(path, False).close()


class ScratchFolder(Folder):
    """A temporary folder for this run's intermediate results. No other kind of folder is ever deleted."""

    @classmethod
    def create(cls, spark: SparkSession) -> ScratchFolder:
        """Create a scratch folder that is deleted on application exit at the latest."""
        folder = cls(spark, Folder.fresh(spark, "scratch").path)
        hadoop_fs, path = resolve_hadoop_path(spark, folder.path)
        hadoop_fs.mkdirs(path)
        hadoop_fs.deleteOnExit(path)
        return folder._in_scope()

    @classmethod
    def of_checkpoint(cls, checkpointed_df: DataFrame) -> ScratchFolder:
        """Return the folder that `checkpoint()` just created for `checkpointed_df`."""
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return cls(checkpointed_df.sparkSession, path)._in_scope()

    def remove(self) -> None:
        hadoop_fs, path = resolve_hadoop_path(self.spark, self.path)
        hadoop_fs.delete(path, True)
        hadoop_fs.cancelDeleteOnExit(path)

    def _in_scope(self) -> ScratchFolder:
        if (scope_folders := _scratch_scope.get()) is not None:
            scope_folders.append(self)
        return self


@contextmanager
def scratch_scope() -> Iterator[Callable[[ScratchFolder], None]]:
    """On exit, delete the scratch folders that the current thread created inside the block.

    Yields a function that excludes a folder from cleanup. That folder moves to the enclosing scope, if there is one.
    """
    scope_folders: list[ScratchFolder] = []
    retained_folders: list[ScratchFolder] = []
    token = _scratch_scope.set(scope_folders)
    try:
        yield retained_folders.append
    finally:
        _scratch_scope.reset(token)
        for folder in scope_folders:
            if folder in retained_folders:
                folder._in_scope()
            else:
                folder.remove()


def read_from_folders(
    folders: Sequence[Folder], name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the table `name` from several folders into one DataFrame."""
    reader = folders[0].spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[escape_glob((folder / name).path) for folder in folders])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for `path` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return hadoop_fs, hadoop_fs.makeQualified(hadoop_path)


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for `path`, which is also usable on executors, and the path within it."""
    uri = resolve_hadoop_path(spark, path)[1].toUri()
    try:
        if uri.getScheme() == "file":
            return fs.LocalFileSystem(), uri.getPath()
        return fs.FileSystem.from_uri(uri.toASCIIString().replace("s3a://", "s3://", 1))
    except (OSError, pa.ArrowException) as error:
        raise UnsupportedFileSystemError(f"Arrow cannot open {path}.") from error


@dataclass(frozen=True)
class Versions:
    """The numbered output versions of a recurring job, each published atomically.

    A run writes its tables to its own subfolder and then commits by adding an empty marker file. Readers see only
    committed subfolders, so an interrupted run has no effect and tables from different runs never mix. Nothing is
    renamed or deleted, since object stores cannot do that atomically. Assumes a single writer per folder.
    """

    root: Folder

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, prefix: str = "output"
    ) -> Versions:
        """Return the versions at `path`, or in a new folder whose name starts with `prefix` if no path is given."""
        return cls(Folder.at(spark, path, prefix))

    def newest_first(self) -> Iterator[tuple[int, Folder]]:
        """Yield the number and folder of each published version, newest first. Markers are checked lazily."""
        for name in sorted(
            (path.rpartition("/")[2] for path in self.root.glob(_VERSION_GLOB)),
            reverse=True,
        ):
            if (self.root / name).glob(_PUBLISHED_MARKER):
                yield _parse_version_number(name), self.root / name

    def published(self) -> dict[int, Folder]:
        """Return all published versions by number, oldest first."""
        names = sorted(
            path.split("/")[-2]
            for path in self.root.glob(f"{_VERSION_GLOB}/{_PUBLISHED_MARKER}")
        )
        return {_parse_version_number(name): self.root / name for name in names}

    def next_number(self) -> int:
        return next((number + 1 for number, _ in self.newest_first()), 0)

    def latest(self) -> Folder | None:
        """Return the latest published version, or None if there is none."""
        return next((version for _, version in self.newest_first()), None)

    def current(self) -> Folder:
        """Return the latest published version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.root.path}.")
        return version

    def appended(self, name: str) -> DataFrame:
        """Return the union of the table `name` across all published versions. At least one version must exist."""
        return read_from_folders(
            list(self.published().values()) or [self.current()], name
        )

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Folder]:
        """Yield an empty folder and publish it as version `number` (by default the next) if the block succeeds."""
        if number is None:
            number = self.next_number()
        version = self.root / f"v{number:010d}-{uuid.uuid4().hex[:12]}"
        yield version
        version.touch(_PUBLISHED_MARKER)
        log.info("Published %s", version.path)

    def publish_once(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Return the latest published version, calling `write_fn` to create the first one only if none exists."""
        version = self.latest()
        if version is None:
            with self.publish() as version:
                write_fn(version)
        return version


def _parse_version_number(name: str) -> int:
    return int(name[1:].partition("-")[0])
