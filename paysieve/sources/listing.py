"""Distributed recursive file listing."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.measured import SizedTable, materialize
from paysieve.sources.folders import (
    UnsupportedFileSystemError,
    resolve_arrow_path,
    resolve_hadoop_path,
)
from paysieve.sources.tables import create_small_df

LISTING_SCHEMA = "file_path string, file_size bigint"

# Each task is assigned about this many folders, and lists at most this many additional subfolders.
FOLDERS_PER_TASK = 500

_LISTING_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "file_size": pa.int64()})


def list_files(
    spark: SparkSession, folder: str, is_wanted: Callable[[str], bool]
) -> SizedTable:
    """Return the relative `file_path` and the `file_size` of each file under `folder` that passes `is_wanted`.

    `folder` may also be a single file. Tasks traverse the tree and return their unvisited folders, which are
    repartitioned for the next round. A small tree therefore takes one job, while a large one is spread across the
    cluster. The direct entries of a folder are always listed by a single task. Listing falls back to the driver
    only for file systems that Arrow does not support.
    """
    try:
        store, root = resolve_arrow_path(spark, folder)
    except UnsupportedFileSystemError:
        return _build_listing_table(spark, _list_with_hadoop(spark, folder), is_wanted)
    root_info = store.get_file_info(root)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{folder} does not exist.")
    if root_info.is_file:
        return _build_listing_table(
            spark, iter([(root_info.base_name, root_info.size)]), is_wanted
        )

    walk = partial(_walk_folders, store=store, root=root, is_wanted=is_wanted)
    is_folder = F.isnull("file_size")
    listings: list[SizedTable] = []
    pending_df = create_small_df(spark, [("", None)], LISTING_SCHEMA)
    n_folders = 1
    while n_folders:
        listings.append(
            materialize(
                pending_df.mapInArrow(walk, LISTING_SCHEMA),
                n_folders=F.count_if(is_folder),
            )
        )
        n_folders = listings[-1].totals["n_folders"]
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_folders / FOLDERS_PER_TASK),
        )
        pending_df = (
            listings[-1].rows.where(is_folder).repartition(n_tasks, "file_path")
        )
    return SizedTable(
        reduce(DataFrame.union, [listing.rows for listing in listings]).where(
            ~is_folder
        ),
        sum(listing.n_rows - listing.totals["n_folders"] for listing in listings),
        sum(listing.variable_bytes for listing in listings),
    )


def _walk_folders(
    given: Iterator[pa.RecordBatch],
    store: fs.FileSystem,
    root: str,
    is_wanted: Callable[[str], bool],
) -> Iterator[pa.RecordBatch]:
    """Yield matching files from a bounded breadth-first traversal, then the unvisited folders with a null size."""
    queue = deque(path for batch in given for path in batch["file_path"].to_pylist())
    remaining_visits = len(queue) + FOLDERS_PER_TASK
    while queue and remaining_visits:
        remaining_visits -= 1
        parent = queue.popleft()
        entries = store.get_file_info(
            fs.FileSelector(f"{root}/{parent}".removesuffix("/"), allow_not_found=True)
        )
        queue.extend(
            f"{parent}{entry.base_name}/"
            for entry in entries
            if entry.type == fs.FileType.Directory
        )
        sizes = {
            parent + entry.base_name: entry.size for entry in entries if entry.is_file
        }
        if paths := list(filter(is_wanted, sizes)):
            yield pa.record_batch(
                [paths, [sizes[path] for path in paths]], schema=_LISTING_ARROW_SCHEMA
            )
    yield pa.record_batch(
        [list(queue), [None] * len(queue)], schema=_LISTING_ARROW_SCHEMA
    )


def _list_with_hadoop(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    hadoop_fs, root = resolve_hadoop_path(spark, folder)
    statuses = hadoop_fs.listFiles(root, True)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().toString()[
            len(root.toString()) + 1 :
        ] or root.getName(), status.getLen()


def _build_listing_table(
    spark: SparkSession,
    files: Iterator[tuple[str, int]],
    is_wanted: Callable[[str], bool],
) -> SizedTable:
    matching_files = [(path, size) for path, size in files if is_wanted(path)]
    n_bytes = sum(len(path.encode()) for path, _ in matching_files)
    return SizedTable(
        create_small_df(spark, matching_files, LISTING_SCHEMA),
        len(matching_files),
        n_bytes,
    )
