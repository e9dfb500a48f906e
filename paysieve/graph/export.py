"""Export node and edge files for bulk loading into a graph database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import present
from paysieve.graph.network import (
    CUSTOMER,
    MERCHANT,
    NODE_TYPES,
    aggregate_edges,
    has_both_endpoints,
)
from paysieve.operators.measured import materialize
from paysieve.session import run_concurrently
from paysieve.sources.folders import Folder, Versions, escape_glob

# RFC 4180 CSV that preserves whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_graph(payments: DataFrame, output: str | None = None) -> DataFrame:
    """Publish the CSV folders `customers`, `merchants` and `edges`, and return the edges read back from the export.

    Payments with a missing customer or merchant are written to the Parquet table `incomplete_payments`.
    """
    edges = materialize(aggregate_edge_stats(payments)).rows
    tables = {
        "edges": edges,
        "customers": _aggregate_nodes(edges, CUSTOMER),
        "merchants": _aggregate_nodes(edges, MERCHANT),
    }
    with Versions.at(payments.sparkSession, output, "graph").publish() as version:
        run_concurrently(
            version.spark,
            partial(
                version.write,
                "incomplete_payments",
                payments.where(~has_both_endpoints()),
            ),
            *[
                partial(_write_csv, rows, version / name)
                for name, rows in tables.items()
            ],
        )
    # Ids may contain line breaks. They may also be empty strings, which the CSV reader parses as null.
    exported_edges = version.spark.read.csv(
        escape_glob((version / "edges").path),
        edges.schema,
        multiLine=True,
        **_CSV_OPTIONS,
    )
    return exported_edges.fillna("", subset=list(NODE_TYPES))


def aggregate_edge_stats(payments: DataFrame) -> DataFrame:
    """Return one row per edge with n_payments, n_fraud, total_amount, first_step and last_step.

    Amounts are summed as decimals when they fit, so totals do not depend on row order.
    """
    amount = present(payments, "amount")
    decimal_sum = F.round(F.sum(amount.try_cast("decimal(28, 10)")), 4).cast("double")
    total_amount = F.when(F.max(F.abs(amount)) < 1e17, decimal_sum).otherwise(
        F.round(F.sum(amount), 4)
    )
    edges = aggregate_edges(
        payments,
        total_amount=total_amount,
        first_step=F.min("step"),
        last_step=F.max("step"),
    )
    return edges.drop("n_labelled")


def _aggregate_nodes(edges: DataFrame, side: str) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("n_payments", "n_fraud")]
    return edges.groupBy(side).agg(F.count("*").alias("degree"), *totals)


def _write_csv(rows: DataFrame, folder: Folder) -> None:
    rows.write.csv(folder.path, **_CSV_OPTIONS)
