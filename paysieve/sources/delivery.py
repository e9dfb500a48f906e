"""Read a delivery (all CSV files under a folder, recursively) as numbered lines plus one header per file."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.csv_text import (
    clean_name,
    parse_fields,
    is_blank,
    split_raw_fields,
    strip_carriage_return,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.running import add_running_total
from paysieve.session import default_settings, repartition_small_input
from paysieve.sources.dialect import DEFAULT_DIALECT, Dialect
from paysieve.sources.multiline import assemble_records
from paysieve.sources.text_files import relative_path, scan_files, scan_folder

DAMAGED = "damaged"

_BYTE_ORDER_MARK = "\ufeff"

# Parsing a file costs far more than opening it, so balance tasks by bytes rather than by file count.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


@dataclass(frozen=True)
class Delivery:
    """The lines and file metadata of a set of CSV files. Processing is line by line, so files can be of any size.

    Attributes:
        lines: one row (file_path, line_no, line_text, fault) per line. `fault` is only set for malformed records.
        files: one row per file, with file_path, a numeric `file_id`, n_lines and n_data_lines; `header_no`,
            `header_text` and the normalized `names` (null if the quoting is invalid) from the first non-blank line;
            and a `file_fault` if the file could not be decompressed or ends inside a multiline field.
        broken_records: in multiline mode, the line ranges that could not be assembled into records.
    """

    lines: DataFrame
    files: SizedTable
    broken_records: DataFrame | None = None

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Delivery:
        """Build a delivery from the CSV files in a DataFrame of (file_path, line_no, line_text)."""
        lines = lines.where(F.col("file_path").endswith(".csv"))
        files = _describe_files(_count_lines(lines), _null_fault())
        return cls(
            repartition_small_input(lines, files.totals["n_lines"] or 0).withColumn(
                "fault", _null_fault()
            ),
            files,
        )

    @classmethod
    def from_scan(cls, scan_df: DataFrame, folder: str, dialect: Dialect) -> Delivery:
        """Build a delivery from a scan of `folder`, with file paths relative to it.

        Spark reads a large file as many blocks in parallel. A first pass counts the lines in each block to compute
        its line number offset. The lines themselves are never shuffled, unless the dialect allows line breaks in
        quoted fields, in which case each "line" of the delivery is a complete record.
        """
        position = F.col("position")
        is_non_blank = ~is_blank(F.col("line_text"))
        stripped_df = scan_df.withColumn(
            "line_text", strip_carriage_return(F.col("value"))
        )
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("url").orderBy("block")
        )
        blocks = materialize(
            stripped_df.groupBy("url", "file_size", "block")
            .agg(
                F.count("*").alias("n_lines"),
                F.sum(F.octet_length("value") + 1).alias("n_bytes"),
                F.max(position).alias("last"),
                F.count_if(is_non_blank).alias("n_filled"),
                F.min(F.when(is_non_blank, F.struct(position, "line_text"))).alias(
                    "first"
                ),
                F.bool_or("is_damaged").alias("is_damaged"),
            )
            .withColumn("shift", cumulative_lines - F.col("last"))
            .withColumn(
                "file_path", relative_path(F.col("url"), scan_df.sparkSession, folder)
            )
        )
        in_block_range = (F.col("last") - position).between(0, F.col("n_lines") - 1)
        line_no = F.when(in_block_range, position + F.col("shift")).otherwise(
            F.raise_error(
                F.concat(F.lit("A file changed while it was being read: "), "url")
            )
        )
        block_offsets = blocks.select(
            "url", "block", "file_path", "n_lines", "last", "shift"
        )
        lines = lookup_join(stripped_df, block_offsets, ["url", "block"]).withColumn(
            "line_no", line_no
        )
        corruption_fault = F.when(F.col("is_damaged"), DAMAGED)
        if not dialect.multiline:
            files = _describe_files(
                _aggregate_block_counts(blocks.rows, dialect.keeps_marks),
                corruption_fault,
            )
            return cls(
                lines.select(
                    "file_path", "line_no", "line_text", _null_fault().alias("fault")
                ),
                files,
            )

        raw_lines = lines.select(
            "file_path", "line_no", F.col("value").alias("line_text")
        )
        records = assemble_records(raw_lines, dialect.max_record_bytes)
        files = _count_lines(records.rows)
        for invalid_files in (
            records.cut_off_files,
            blocks.where(F.col("is_damaged")).select("file_path", "is_damaged"),
        ):
            files = lookup_join(files, invalid_files, ["file_path"], unique=True)
        return cls(
            records.rows,
            _describe_files(files, F.coalesce(corruption_fault, "file_fault")),
            records.broken.rows,
        )

    def require_files(self) -> Delivery:
        if self.files.n_rows == 0:
            raise FileNotFoundError("The delivery holds no CSV file.")
        return self

    def only(self, condition: Column) -> Delivery:
        """Filter the delivery's files by a condition on the columns of `files`."""
        return replace(self, files=self.files.where(condition))

    def data_lines(self, **file_exprs: Column) -> DataFrame:
        """Return the non-blank lines after each header, adding `file_exprs` evaluated on their file's columns.

        A file-level fault takes precedence over a line's own `fault`.
        """
        file_columns = [expr.alias(name) for name, expr in file_exprs.items()]
        files = self.files.select("file_path", "header_no", "file_fault", *file_columns)
        return (
            lookup_join(
                self.lines.where(~is_blank(F.col("line_text"))),
                files,
                ["file_path"],
                "inner",
            )
            .where(F.col("line_no") > F.col("header_no"))
            .withColumn("fault", F.coalesce("file_fault", "fault"))
            .drop("header_no", "file_fault")
        )

    def numbered_data_lines(self, **file_exprs: Column) -> DataFrame:
        """Return `data_lines` with a `row_id`: the global line number across all files concatenated in path order."""
        n_lines = F.col("n_lines")
        end_offsets = add_running_total(
            self.files.rows,
            "end",
            n_lines,
            by=[],
            order=["file_path"],
            n_rows=self.files.n_rows,
        )
        lines = replace(self, files=self.files.bounding(end_offsets)).data_lines(
            row_id=F.col("end") - n_lines, **file_exprs
        )
        return lines.withColumn("row_id", F.col("row_id") + F.col("line_no"))

    def header_fields(self) -> DataFrame:
        """Return one row per field of each parsable header, with its 1-based position, raw text and normalized name."""
        fields = F.arrays_zip(
            split_raw_fields(F.col("header_text")).alias("raw_name"),
            F.col("names").alias("column_name"),
        )
        return self.files.rows.select(
            "file_path", "file_id", F.posexplode(fields)
        ).select(
            "file_path",
            "file_id",
            (F.col("pos") + 1).cast("bigint").alias("column_no"),
            "col.*",
        )

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the reports to publish: `rejected_files`, which cannot be loaded at all, and any `broken_records`."""
        has_bad_header = F.isnotnull("header_text") & F.isnull("names")
        reason = F.coalesce("file_fault", F.when(has_bad_header, "header")).alias(
            "reason"
        )
        reports = {
            "rejected_files": self.files.rows.select(
                "file_path", "header_text", reason
            ).dropna(subset="reason")
        }
        if self.broken_records is not None:
            reports["broken_records"] = self.broken_records.withColumnRenamed(
                "fault", "reason"
            )
        return reports


@contextmanager
def open_delivery(
    spark: SparkSession, folder: str, dialect: Dialect = DEFAULT_DIALECT
) -> Iterator[Delivery]:
    """Open all files under `folder` that match the dialect. At least one must exist. Read them in the `with` block."""
    with _pin_split_size(spark):
        yield Delivery.from_scan(
            scan_folder(spark, folder, dialect), folder, dialect
        ).require_files()


@contextmanager
def open_files(
    spark: SparkSession, folder: str, sizes: Mapping[str, int], dialect: Dialect
) -> Iterator[Delivery]:
    """Like `open_delivery`, but only for the files in `sizes` (path under `folder` to size), which may be empty."""
    with _pin_split_size(spark):
        yield Delivery.from_scan(
            scan_files(spark, folder, sizes, dialect), folder, dialect
        )


def _pin_split_size(spark: SparkSession) -> AbstractContextManager:
    """Pin the parallelism used to compute file split sizes, so that every pass reads the same blocks.

    Spark derives the split size from the number of cores, which changes as executors are added and removed.
    """
    n_cores = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {**_SCAN_SETTINGS, "spark.sql.files.minPartitionNum": n_cores}
    )


def _null_fault() -> Column:
    return F.lit(None).cast("string")


def _count_lines(lines: DataFrame) -> DataFrame:
    is_non_blank = ~is_blank(F.col("line_text"))
    return lines.groupBy("file_path").agg(
        F.max("line_no").alias("n_lines"),
        F.count_if(is_non_blank).alias("n_filled"),
        F.min(F.when(is_non_blank, F.struct("line_no", "line_text"))).alias("first"),
    )


def _aggregate_block_counts(blocks: DataFrame, keep_bom: bool) -> DataFrame:
    """Derive the `_count_lines` result from block stats. Spark strips the BOM, so it is inferred from the file size."""
    first_line = F.struct(
        (F.col("first.position") + F.col("shift")).alias("line_no"), "first.line_text"
    )
    files = blocks.groupBy("file_path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_filled").alias("n_filled"),
        F.min(F.when(F.col("first").isNotNull(), first_line)).alias("first"),
        (F.lit(keep_bom) & (F.zeroifnull(F.max("file_size")) > F.sum("n_bytes"))).alias(
            "has_mark"
        ),
        F.bool_or("is_damaged").alias("is_damaged"),
    )
    line_one_text = F.when(F.col("first.line_no") == 1, F.col("first.line_text"))
    text_with_bom = F.concat_ws("", F.lit(_BYTE_ORDER_MARK), line_one_text)
    line_with_bom = F.struct(
        F.lit(1).cast("bigint").alias("line_no"), text_with_bom.alias("line_text")
    )
    return files.withColumns(
        {
            "n_filled": F.col("n_filled")
            + (F.col("has_mark") & line_one_text.isNull()).cast("int"),
            "first": F.when(F.col("has_mark"), line_with_bom).otherwise(F.col("first")),
        }
    )


def _describe_files(files: DataFrame, file_fault: Column) -> SizedTable:
    column_names = F.transform(parse_fields(F.col("first.line_text")), clean_name)
    return materialize(
        files.select(
            "file_path",
            F.monotonically_increasing_id().alias("file_id"),
            "n_lines",
            F.greatest(F.col("n_filled") - 1, F.lit(0)).alias("n_data_lines"),
            F.col("first.line_no").alias("header_no"),
            F.col("first.line_text").alias("header_text"),
            column_names.alias("names"),
            file_fault.alias("file_fault"),
        ),
        n_lines=F.sum("n_lines"),
    )
