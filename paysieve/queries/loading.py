"""CSV ingestion jobs. Here `data_dir` is the directory of delivered CSV files, not a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.resampling import is_copy
from paysieve.plans.any_csv import clean_by_header, load_with_schema
from paysieve.plans.exports import load_export
from paysieve.plans.prepare import clean_table, prepare
from paysieve.roles import FEATURES, NUMERIC_COLUMNS, PAYMENT_COLUMNS
from paysieve.sources.delivery import open_delivery
from paysieve.sources.dialect import DEFAULT_DIALECT, Dialect
from paysieve.sources.folders import Folder
from paysieve.sources.staging import stage_payments
from paysieve.sources.tables import WIDE_SCHEMA
from paysieve.streaming.ingest import CsvIngest


def stage_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the delivered payment files once as a typed table, quarantining records that do not match the schema."""
    return stage_payments(spark, data_dir, output)


def load_and_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the delivered payments, drop unlabelled rows and constant zip columns, and impute missing values.

    To keep the output schema stable, numeric columns are cast to double and dropped columns are returned as nulls.
    """
    root = Folder.at(spark, output, "cleaned")
    cleaned_df = clean_table(
        stage_payments(spark, data_dir, (root / "staged").path), root.path
    )
    numeric_exprs = {
        name: F.col(name) if name in cleaned_df.columns else F.lit(None)
        for name in NUMERIC_COLUMNS
    }
    return cleaned_df.withColumns(
        {name: expr.cast("double") for name, expr in numeric_exprs.items()}
    ).select(*PAYMENT_COLUMNS)


def load_untyped_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load arbitrary CSV files into one typed and cleaned table per distinct header, and return all their cells."""
    with open_delivery(spark, data_dir) as delivery:
        return clean_by_header(delivery, output)


def load_multiline_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str = WIDE_SCHEMA,
    pattern: str = DEFAULT_DIALECT.pattern,
) -> DataFrame:
    """Load CSV files whose quoted fields may contain line breaks, using the `wide_payments` schema by default."""
    with open_delivery(spark, data_dir, Dialect(pattern, multiline=True)) as delivery:
        return load_with_schema(delivery, StructType.fromDDL(schema), output)


def load_exported_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files exported by other tools into a single typed and cleaned table, and return its cells."""
    return load_export(spark, data_dir, output).cells()


def prepare_oversampled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline with its defaults, from delivered files to oversampled, stratified train and test sets."""
    return prepare(spark, data_dir, output).both_sets.select(
        "split", is_copy(), *FEATURES, "fraud"
    )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally stage the files that arrived since the last call, and return the ingestion log of all files."""
    return CsvIngest(data_dir, Folder.at(spark, output, "ingest")).catch_up()
