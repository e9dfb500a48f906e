"""Write any number of Parquet tables, each with its own schema, in a single job.

A Spark writer supports one schema, so it would need a job per table and all column definitions on the driver.
Instead, the schemas are passed as data and cogrouped with their rows, and each task writes whole files with Arrow.
"""

from __future__ import annotations

import uuid
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.sources.folders import (
    Folder,
    UnsupportedFileSystemError,
    resolve_arrow_path,
)

# Target in-memory size of an output file's rows, which a single task holds all at once.
FILE_BYTES = 64 << 20

_FILE_KEY = ["table", "file_no"]


def write_tables(folder: Folder, rows: DataFrame, layouts: SizedTable) -> None:
    """Write one table to `folder` for each row of `layouts`, including empty tables.

    Args:
        rows: the target `table` name, a uniformly distributed numeric `key`, the row size `n_bytes`, and `cells`.
            Each cell is a struct with one field per data type; only the field for its column's type is read.
        layouts: the schema of each `table` as `columns`, an array of structs with a `name` and a `type`.
    """
    try:
        store, root = resolve_arrow_path(folder.spark, folder.path)
    except UnsupportedFileSystemError:
        return _write_tables_with_spark(folder, rows, layouts)

    file_counts_df = rows.groupBy("table").agg(
        F.ceil(F.sum("n_bytes") / FILE_BYTES).alias("n_files")
    )
    large_tables = materialize(
        file_counts_df.where("n_files > 1"), n_files=F.sum("n_files")
    )
    n_files = F.coalesce("n_files", F.lit(1))
    bucketed_df = lookup_join(rows, large_tables, ["table"]).select(
        "table", F.pmod("key", n_files).alias("file_no"), "cells"
    )
    file_no = F.explode(F.sequence(F.lit(0), n_files - 1)).alias("file_no")
    files_df = lookup_join(layouts.rows, large_tables, ["table"], unique=True).select(
        "table", file_no, "columns"
    )

    n_tasks = max(
        int(folder.spark.conf.get("spark.sql.shuffle.partitions")),
        large_tables.totals["n_files"] or 0,
    )
    grouped_rows, grouped_layouts = (
        df.repartition(n_tasks, *_FILE_KEY).groupBy(*_FILE_KEY)
        for df in (bucketed_df, files_df)
    )
    row_counts_df = grouped_rows.cogroup(grouped_layouts).applyInArrow(
        partial(_write_file, store, root), "n_rows bigint"
    )
    row_counts_df.write.format("noop").mode("append").save()


def _write_file(
    store: fs.FileSystem, root: str, rows: pa.Table, layout: pa.Table
) -> pa.Table:
    """Write one Parquet file to a temporary path and rename it when complete. Task retries are idempotent."""
    (file_spec,) = layout.to_pylist()
    columns = {
        column["name"]: pc.struct_field(
            pc.list_element(rows["cells"], index), column["type"]
        )
        for index, column in enumerate(file_spec["columns"])
    }
    table_dir = f"{root}/{file_spec['table']}"
    temp_path = f"{table_dir}/.{uuid.uuid4().hex}"
    store.create_dir(table_dir)
    pq.write_table(pa.table(columns), temp_path, filesystem=store)
    store.move(temp_path, f"{table_dir}/part-{file_spec['file_no']:05d}.parquet")
    return pa.table({"n_rows": [len(rows)]})


def _write_tables_with_spark(
    folder: Folder, rows: DataFrame, layouts: SizedTable
) -> None:
    """Write the tables with one Spark job each, as a fallback for file systems that Arrow does not support."""
    materialized = materialize_as_parquet(
        rows.select("table", "cells").sortWithinPartitions("table")
    )
    for table, columns in layouts.rows.select("table", "columns").toLocalIterator():
        select_exprs = [
            F.col("cells")[index][column["type"]].alias(column["name"])
            for index, column in enumerate(columns)
        ]
        folder.write(
            table, materialized.rows.where(F.col("table") == table).select(select_exprs)
        )
    materialized.release()
