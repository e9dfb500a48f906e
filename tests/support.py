"""Test helpers for building small tables and comparing results."""

import contextlib
import io
import math
import re
import uuid
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "payments",
    "csv_lines",
    "payment_feed",
    "fraud_verdicts",
    "wide_payments",
    "documents",
    "benchmark",
)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def generate_payments(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate synthetic payments for 200 customers and 30 merchants over 120 days, with a 10% fraud rate."""
    return spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "id % 120 AS step",
        "concat('c', pmod(xxhash64(id, 1), 200)) AS customer",
        "concat('m', pmod(xxhash64(id, 2), 30)) AS merchant",
        "string(id % 3) AS age",
        "string(id % 2) AS gender",
        "string(id % 7) AS category",
        "pmod(xxhash64(id, 3), 100000) / 100 AS amount",
        "bigint(pmod(xxhash64(id, 4), 10) = 0) AS fraud",
    )


def records(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=1e-9) -> None:
    """Assert that two collections of rows are equal, ignoring order and allowing a tolerance for doubles."""
    actual = records(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    expected = (
        records(expected) if isinstance(expected, DataFrame) else sort_rows(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
        return a == b

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.columns, f"{df.columns} are not {expected.columns}"
    assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*arguments):
    raise SimulatedCrash("stopped on purpose")


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC: the fraction of (fraud, legitimate) pairs where the fraud scores higher. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by `action`."""
    return len(_run_and_get_job_ids(spark, action))


def count_shuffled_and_written_rows(
    spark: SparkSession, action: Callable[[], object]
) -> SimpleNamespace:
    """Count the shuffle write records (`shuffled`) and output records (`written`) of the jobs triggered by `action`."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in _run_and_get_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return SimpleNamespace(
        shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
        written=sum(stage.outputRecords() for stage in stages),
    )


def _run_and_get_job_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def capture_scan_locations(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the location of every file scan in the plans executed by `action`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    first_execution_id = get_last_execution_id() + 1
    action()
    executions = [
        status_store.execution(execution_id)
        for execution_id in range(first_execution_id, get_last_execution_id() + 1)
    ]
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    return [location for plan in plans for location in _parse_scan_locations(plan)]


def _parse_scan_locations(plan: str) -> list[str]:
    """Extract the locations of the executed file scans from a formatted plan.

    A formatted plan lists the final tree, then the initial (pre-AQE) tree, then the node details of both.
    """
    locations = dict(
        re.findall(r"\((\d+)\) Scan \w+ *\n(?:.+\n)*?Location: \w+ ?\[(.*)\]", plan)
    )
    final_tree = re.split("== Initial Plan ==|\n\n", plan)[0]
    return [
        locations[node_id]
        for node_id in re.findall(r"Scan \w+ +\((\d+)\)", final_tree)
        if node_id in locations
    ]
