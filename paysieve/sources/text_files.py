"""Read the lines of a delivery's files, regardless of file name or compression.

Spark's text reader handles most files. However, it skips files and folders whose names start with `.` or `_`, and
cannot open a file with a colon in its name. Those files, along with compressed ones, are read on the executors
through Arrow's file systems instead.

A scan has one row per line, with the file's `url` and `file_size`, the `block` (the file split read by one task), a
`position` that increments by one per line within a block, the `value`, and `is_damaged`, which is set on a blank
sentinel line at the end of a file that failed to decompress. Only Spark's reader populates the size, which is used to
detect whether it dropped a byte-order mark.
"""

from __future__ import annotations

import codecs
import io
import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.measured import materialize_as_parquet
from paysieve.sources.dialect import Dialect
from paysieve.sources.folders import (
    UnsupportedFileSystemError,
    resolve_arrow_path,
    resolve_hadoop_path,
    escape_glob,
)
from paysieve.sources.listing import LISTING_SCHEMA, list_files
from paysieve.sources.tables import create_small_df
from paysieve.sources.unpacking import COMPRESSION_SUFFIXES, CorruptFileError, unpacked

BLOCK_BYTES = 64 << 20

_BATCH_BYTES = 1 << 20
_LINE_SCHEMA = (
    "file_path string, block bigint, position bigint, value binary, is_damaged boolean"
)
_COMPRESSED_NAME_PATTERN = (
    rf"\.(?:{'|'.join(suffix[1:] for suffix in COMPRESSION_SUFFIXES)})\z"
)
# Spark does not skip folders whose names start with a Parquet summary file name.
_PARQUET_SUMMARY_FILES = ("_metadata", "_common_metadata")


def scan_folder(spark: SparkSession, folder: str, dialect: Dialect) -> DataFrame:
    """Recursively scan all files under `folder` that match the dialect."""

    def needs_arrow(path: str) -> bool:
        return dialect.is_packed(path) or (
            dialect.is_plain(path) and _is_skipped_by_spark(path)
        )

    scan_df = _read_with_spark(spark, [folder], dialect)
    arrow_files = list_files(spark, folder, needs_arrow)
    return (
        scan_df.union(_read_with_arrow(arrow_files.rows, folder, dialect))
        if arrow_files.n_rows
        else scan_df
    )


def scan_files(
    spark: SparkSession, folder: str, sizes: Mapping[str, int], dialect: Dialect
) -> DataFrame:
    """Scan only the files in `sizes`, which maps paths relative to `folder` to file sizes. No folder is listed."""
    arrow_paths = {
        path
        for path in sizes
        if dialect.is_packed(path) or _is_skipped_by_spark(path) or ":" in path
    }
    scan_df = _read_with_spark(
        spark,
        [f"{folder}/{path}" for path in sizes if path not in arrow_paths],
        dialect,
    )
    listing_df = create_small_df(
        spark, [(path, sizes[path]) for path in arrow_paths], LISTING_SCHEMA
    )
    return (
        scan_df.union(_read_with_arrow(listing_df, folder, dialect))
        if arrow_paths
        else scan_df
    )


def relative_path(url: Column, spark: SparkSession, folder: str) -> Column:
    """Return a scanned file's path relative to `folder`, or its base name if `folder` is the file itself."""
    _, root = resolve_hadoop_path(spark, folder)
    relative_url = F.regexp_replace(
        url, rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{root.depth()}}}/", ""
    )
    # For files read with Arrow, the url is already the relative path, URL-encoded including the slashes.
    return F.url_decode(
        F.when(
            url.contains("/"), F.replace(relative_url, F.lit("+"), F.lit("%2B"))
        ).otherwise(url)
    )


def _is_skipped_by_spark(path: str) -> bool:
    *folders, file_name = path.split("/")
    names = [
        file_name,
        *[
            folder
            for folder in folders
            if not folder.startswith(_PARQUET_SUMMARY_FILES)
        ],
    ]
    return ":" in file_name or any(
        name.startswith(".") or (name.startswith("_") and "=" not in name)
        for name in names
    )


def _read_with_spark(
    spark: SparkSession, paths: list[str], dialect: Dialect
) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=dialect.pattern
    )
    url = F.col("_metadata.file_path")
    arrow_pattern = ":[^/]*$" + (
        f"|{_COMPRESSED_NAME_PATTERN}" if dialect.unpack else ""
    )
    return (
        reader.text([escape_glob(path) for path in paths], lineSep="\n")
        .where(~url.rlike(arrow_pattern))
        .select(
            url.alias("url"),
            "_metadata.file_size",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            "value",
            F.lit(False).alias("is_damaged"),
        )
    )


def _read_with_arrow(files: DataFrame, folder: str, dialect: Dialect) -> DataFrame:
    """Read uncompressed files in blocks. Each compressed file is streamed once by a single task and materialized."""
    spark = files.sparkSession
    try:
        store, root = resolve_arrow_path(spark, folder)
    except UnsupportedFileSystemError as error:
        sample_paths = [path for path, _ in files.take(20)]
        raise OSError(
            f"Files such as {sample_paths} in {folder} cannot be read in this store."
        ) from error
    if store.get_file_info(root).is_file:
        root = root.rpartition("/")[0]

    is_compressed = F.lit(dialect.unpack) & F.col("file_path").rlike(
        _COMPRESSED_NAME_PATTERN
    )
    max_offset = F.when(is_compressed | (F.col("file_size") == 0), 0).otherwise(
        F.col("file_size") - 1
    )
    blocks_df = files.select(
        "file_path",
        F.explode(F.sequence(F.lit(0), max_offset, F.lit(BLOCK_BYTES))).alias("block"),
    )
    n_bytes, any_compressed = files.agg(
        F.sum("file_size"), F.bool_or(is_compressed)
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BLOCK_BYTES)
    )
    read_fn = partial(_read_blocks, store=store, root=root, dialect=dialect)
    lines_df = blocks_df.repartition(n_tasks, "file_path", "block").mapInArrow(
        read_fn, _LINE_SCHEMA
    )
    if any_compressed:
        lines_df = materialize_as_parquet(lines_df).rows
    file_size = F.lit(None).cast("bigint")
    value = F.col("value").cast("string")
    return lines_df.select(
        F.url_encode("file_path"), file_size, "block", "position", value, "is_damaged"
    )


def _read_blocks(
    blocks: Iterator[pa.RecordBatch], store: fs.FileSystem, root: str, dialect: Dialect
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for row_index, block in enumerate(batch.to_pylist()):
            position = 0
            for lines, is_damaged in _read_block_lines(
                store, root, block["file_path"], block["block"], dialect
            ):
                if block["block"] == position == 0 and not dialect.keeps_marks:
                    lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                yield (
                    batch.take(np.full(len(lines), row_index))
                    .append_column(
                        "position", pa.array(position + np.arange(len(lines)))
                    )
                    .append_column("value", pa.array(lines, pa.binary()))
                    .append_column("is_damaged", pa.repeat(is_damaged, len(lines)))
                )
                position += len(lines)


def _read_block_lines(
    store: fs.FileSystem, root: str, path: str, start: int, dialect: Dialect
) -> Iterator[tuple[list[bytes], bool]]:
    """Yield batches of the lines that start in a block, each with a flag that marks the corrupt-file sentinel."""
    with store.open_input_file(f"{root}/{path}") as raw_file:
        if dialect.is_packed(path):
            try:
                with unpacked(raw_file, path) as content:
                    yield from (
                        (lines, False)
                        for lines in _read_line_batches(content, math.inf)
                    )
            except CorruptFileError:
                yield [b""], True
        else:
            content = io.BufferedReader(raw_file, _BATCH_BYTES)
            first_line_offset = (
                content.seek(start - 1) + len(content.readline()) if start else 0
            )
            yield from (
                (lines, False)
                for lines in _read_line_batches(
                    content, start + BLOCK_BYTES - first_line_offset
                )
            )


def _read_line_batches(content: BinaryIO, n_bytes: float) -> Iterator[list[bytes]]:
    while n_bytes > 0 and (chunk := content.read(min(_BATCH_BYTES, n_bytes))):
        if not chunk.endswith(b"\n"):
            chunk += content.readline()
        n_bytes -= len(chunk)
        yield chunk.removesuffix(b"\n").split(b"\n")
