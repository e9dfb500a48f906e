"""Test session settings scoped to a context manager."""

import time
from pathlib import Path

from paysieve.operators.measured import materialize_as_parquet
from paysieve.session import eager_shuffle_cleanup
from tests.support import assert_same_rows


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for folder in disk_manager.localDirsString()
        for file in Path(folder).glob("*/shuffle_*.data")
    }


def test_eager_shuffle_cleanup_removes_files_and_restores_config(spark):
    existing_files = list_shuffle_files(spark)
    original_conf = spark.conf.getAll
    with eager_shuffle_cleanup(spark):
        materialized = materialize_as_parquet(
            spark.range(1_000).selectExpr("id % 10 AS key").groupBy("key").count()
        )

    # Executors remove shuffle files asynchronously.
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= existing_files
    assert spark.conf.getAll == original_conf
    assert_same_rows(materialized.rows, [(key, 100) for key in range(10)])
