"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.roles import PAYMENT_TYPES
from paysieve.sources.folders import Folder, escape_glob

PAYMENT_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in PAYMENT_TYPES.items())
FEED_SCHEMA = (
    f"message_id bigint, row_id bigint, sent_at timestamp_ntz, {PAYMENT_FIELDS}"
)
WIDE_SCHEMA = (
    "row_id bigint, step bigint, customer string, age string, zipcodeori bigint, merchant string, zipmerchant bigint, "
    "category string, amount double, fraud double, channel string, currency string, instalments bigint, fee double, "
    "balance double, distance_km double, memo string"
)
VERDICT_SCHEMA = (
    "verdict_id bigint, row_id bigint, fraud bigint, decided_at timestamp_ntz"
)

# A backlog is processed in micro-batches of about this many bytes.
BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`, which is either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return bool(Folder(spark, data_dir).glob(f"{name}.parquet"))


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages from `payment_feed` as new files arrive."""
    return _stream_table(spark, data_dir, "payment_feed", FEED_SCHEMA)


def stream_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review verdicts from `fraud_verdicts` as new files arrive."""
    return _stream_table(spark, data_dir, "fraud_verdicts", VERDICT_SCHEMA)


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    # The file stream source accepts a single file only when its path is a glob pattern.
    pattern = f"{escape_glob(data_dir)}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(pattern)
    )


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as fitted statistics. Arrow avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
