"""Load CSV files with arbitrary headers, either cleaned with an inferred schema or as-is with a declared one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.csv_text import parse_label, parse_fields, unless_missing
from paysieve.operators.cleaning import is_constant
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.medians import exact_medians
from paysieve.roles import Roles
from paysieve.session import run_concurrently
from paysieve.sources.delivery import Delivery
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.many_tables import write_tables
from paysieve.sources.untyped_csv import inferred_type, value_type_flag

# Payment column roles, using the column names from the raw source files.
RAW_CSV_ROLES = Roles(droppable=("zipcodeOri", "zipMerchant"))

_COLUMN_KEY = ["header_id", "column_no"]
_TYPES = ("bigint", "double", "boolean", "string")
# Memory overhead of a typed cell, excluding its text.
_CELL_BYTES = 48


def clean_by_header(
    delivery: Delivery, output: str | None = None, roles: Roles = RAW_CSV_ROLES
) -> DataFrame:
    """Build one typed, cleaned table per distinct header, and return all tables in long format (one row per cell).

    Types are inferred from all values, and the label is truncated to an integer. Constant droppable columns and
    unlabelled lines are then dropped, and missing values are imputed with the column's median or mode. All headers
    are processed by the same few Spark jobs, and none is collected to the driver. Publishes, as one version,
    `tables/<header_id>`, the `columns` report (with counts taken before unlabelled lines are dropped), and the
    quarantined `rejected` lines and `rejected_files`.
    """
    is_label = F.transform("names", lambda name: name == roles.label)
    labels = F.filter("fields", lambda _, i: F.col("is_label")[i])
    has_bad_label = F.exists(
        labels, lambda label: label.isNotNull() & parse_label(label).isNull()
    )
    with Versions.at(
        delivery.lines.sparkSession, output, "tables"
    ).publish() as version:
        lines = _stage(
            delivery, version, F.when(has_bad_label, "bad_label"), is_label=is_label
        )
        lines = lines.withColumn(
            "is_labelled", F.forall(labels, lambda label: label.isNotNull())
        )
        columns = _describe_columns(delivery, _explode_cells(lines), roles)
        labelled_df = lines.where("is_labelled")
        retained_columns = _add_fill_values(
            _explode_cells(labelled_df), columns.where(~F.col("is_dropped"))
        )
        run_concurrently(
            version.spark,
            lambda: version.write("columns", columns.rows),
            lambda: _write_typed_tables(
                labelled_df, retained_columns, version / "tables"
            ),
        )

    return _cast_cells(_explode_cells(labelled_df), retained_columns).select(
        "file_path",
        "line_no",
        "column_no",
        "column_name",
        "data_type",
        F.coalesce("text_value", "mode").alias("text_value"),
        F.coalesce("number_value", "median").alias("number_value"),
    )


def load_with_schema(
    delivery: Delivery, schema: StructType, output: str | None = None
) -> DataFrame:
    """Publish and return the `rows` table, one row per record, matching `schema` to each file's header by name.

    Columns missing from a file are null. Malformed records and records with a value that fails to cast go to
    `rejected`, and unreadable files go to `rejected_files`. Lines affected by an unclosed quote are rejected
    individually, and `broken_records` reports where the quote opens.
    """
    field_indices = F.array(
        *[F.array_position("names", field.name).cast("int") - 1 for field in schema]
    )
    raw_values = [F.get("fields", F.col("places")[i]) for i in range(len(schema))]
    typed_values = [
        raw.try_cast(field.dataType) for raw, field in zip(raw_values, schema)
    ]
    cast_failures = F.array(
        *[
            raw.isNotNull() & typed.isNull()
            for raw, typed in zip(raw_values, typed_values)
        ]
    )
    with Versions.at(
        delivery.lines.sparkSession, output, "loaded"
    ).publish() as version:
        lines = _stage(
            delivery,
            version,
            F.when(F.array_max(cast_failures), "bad_value"),
            places=field_indices,
        )
        return version.write("rows", lines.select(*typed_values).toDF(*schema.names))


def _stage(
    delivery: Delivery, version: Folder, reject_reason: Column, **file_columns: Column
) -> DataFrame:
    """Parse each line once and return the valid ones, with `fields` padded to the header width and null where missing.

    `reject_reason` is an additional check that rejects a well-formed line when it is not null.
    """
    header_columns = {"header_id": _header_id(), "width": F.array_size("names")}
    lines = delivery.data_lines(**header_columns, **file_columns).withColumn(
        "fields", parse_fields(F.col("line_text"))
    )

    n_missing_fields = F.col("width") - F.array_size("fields")
    quoting_error = F.when(F.isnull("width"), "header").when(
        F.isnull("fields"), "quoting"
    )
    parse_error = quoting_error.when(n_missing_fields < 0, "too_many_fields")
    padded_fields = F.transform(
        F.concat("fields", F.array_repeat(F.lit(""), n_missing_fields)), unless_missing
    )
    lines = lines.withColumns(
        {"reason": F.coalesce("fault", parse_error), "fields": padded_fields}
    ).drop("fault")
    lines = lines.withColumn("reason", F.coalesce("reason", reject_reason))
    lines = lines.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )

    staged_df = version.write("lines", lines)
    rejected_df = staged_df.dropna(subset="reason").select(
        "file_path", "line_no", "reason", "line_text"
    )
    version.write_all(rejected=rejected_df, **delivery.quarantine())
    return staged_df.where(F.isnull("reason"))


def _header_id() -> Column:
    return F.md5(F.to_json("names"))


def _explode_cells(lines: DataFrame) -> DataFrame:
    cells = lines.select(
        "header_id",
        "file_path",
        "line_no",
        F.posexplode("fields").alias("place", "value"),
    )
    return cells.withColumn("column_no", (F.col("place") + 1).cast("bigint"))


def _describe_columns(delivery: Delivery, cells: DataFrame, roles: Roles) -> SizedTable:
    """Return one row per header and column with its name, type, row and missing counts, and whether it is dropped."""
    value = F.col("value")
    is_constant_by_type = [
        expr for dtype in _TYPES for expr in (F.lit(dtype), F.col(dtype))
    ]
    column_stats = (
        cells.groupBy(*_COLUMN_KEY, "value")
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(value.isNull(), F.col("count"))).alias("n_missing"),
            F.bit_or(value_type_flag(value)).alias("kinds"),
            *[is_constant(value.try_cast(dtype)).alias(dtype) for dtype in _TYPES],
        )
    )
    headers = (
        delivery.files.rows.where(F.isnull("file_fault")).select("names").distinct()
    )
    names = headers.select(
        _header_id().alias("header_id"), F.posexplode("names").alias("place", "name")
    )
    names = names.select(
        "header_id",
        (F.col("place") + 1).cast("bigint").alias("column_no"),
        F.col("name"),
    )

    columns = names.join(column_stats, _COLUMN_KEY, "left").fillna(
        0, ["n_rows", "n_missing"]
    )
    data_type = F.when(F.col("name") == roles.label, "bigint").otherwise(
        inferred_type(F.col("kinds"))
    )
    is_dropped = F.col("name").isin(*roles.droppable) & F.coalesce(
        F.create_map(*is_constant_by_type)[data_type], F.lit(True)
    )
    metadata = {
        "column_name": F.col("name"),
        "data_type": data_type,
        "is_dropped": is_dropped,
    }
    return materialize(
        columns.withColumns(metadata).select(
            *_COLUMN_KEY, *metadata, "n_rows", "n_missing"
        )
    )


def _cast_cells(cells: DataFrame, columns: SizedTable) -> DataFrame:
    """Keep the cells that belong to `columns` and cast each to a `number_value` or a `text_value`."""
    value, dtype = F.col("value"), F.col("data_type")
    return lookup_join(cells, columns, _COLUMN_KEY, "inner").withColumns(
        {
            "number_value": F.when(dtype == "bigint", parse_label(value)).when(
                dtype == "double", value.try_cast("double")
            ),
            "text_value": F.when(dtype == "boolean", F.lower(value)).when(
                dtype == "string", value
            ),
        }
    )


def _add_fill_values(cells: DataFrame, columns: SizedTable) -> SizedTable:
    """Add the `median` or `mode` to each entry of `columns` that has missing values."""
    typed_cells = _cast_cells(cells, columns.where(F.col("n_missing") > 0))
    medians = exact_medians(
        typed_cells.dropna(subset="number_value"), _COLUMN_KEY, "number_value"
    ).rows
    counts = (
        typed_cells.dropna(subset="text_value")
        .groupBy(*_COLUMN_KEY, "text_value")
        .count()
    )
    modes = counts.groupBy(*_COLUMN_KEY).agg(
        F.min(F.struct(-F.col("count"), "text_value"))["text_value"].alias("mode")
    )
    with_fill_values = columns.rows.join(
        medians.select(*_COLUMN_KEY, "median"), _COLUMN_KEY, "left"
    ).join(modes, _COLUMN_KEY, "left")
    return materialize(with_fill_values)


def _write_typed_tables(lines: DataFrame, columns: SizedTable, folder: Folder) -> None:
    """Write one table per header.

    Integer columns with a fractional median are widened to double. Empty or duplicate column names are suffixed
    with the column number.
    """
    name = F.col("column_name")
    is_valid_name = (name != "") & (
        F.count("*").over(Window.partitionBy("header_id", F.lower(name))) == 1
    )
    output_columns = columns.rows.withColumns(
        {
            "name": F.when(is_valid_name, name).otherwise(
                F.concat_ws("#", name, "column_no")
            ),
            "type": F.when(F.col("median") % 1 != 0, "double").otherwise(
                F.col("data_type")
            ),
        }
    )
    sorted_columns = F.sort_array(
        F.collect_list(
            F.struct("column_no", "name", "type", "data_type", "mode", "median")
        )
    )
    schemas = materialize(
        output_columns.groupBy(F.col("header_id").alias("table")).agg(
            sorted_columns.alias("columns")
        )
    )

    def cast_and_impute(column: Column) -> Column:
        raw = F.element_at("fields", column["column_no"].cast("int"))
        number = F.when(column["data_type"] == "bigint", parse_label(raw)).otherwise(
            raw.cast("double")
        )
        value_by_type = {
            "bigint": F.coalesce(parse_label(raw), column["median"].try_cast("bigint")),
            "double": F.coalesce(number, column["median"]),
            "boolean": F.coalesce(raw, column["mode"]).cast("boolean"),
            "string": F.coalesce(raw, column["mode"]),
        }
        return F.struct(
            *[
                F.when(column["type"] == dtype, value_by_type[dtype]).alias(dtype)
                for dtype in _TYPES
            ]
        )

    typed_df = lookup_join(
        lines.withColumnRenamed("header_id", "table"), schemas, ["table"], "inner"
    ).select(
        "table",
        F.xxhash64("file_path", "line_no").alias("key"),
        (
            F.octet_length(F.array_join("fields", "")) + _CELL_BYTES * F.col("width")
        ).alias("n_bytes"),
        F.transform("columns", cast_and_impute).alias("cells"),
    )
    write_tables(folder, typed_df, schemas)
