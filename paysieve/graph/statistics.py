"""Statistics for each customer or merchant and its one-hop neighbourhood."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.graph.network import (
    NODE_TYPES,
    join_endpoint_attributes,
    aggregate_edges,
    aggregate_nodes,
    has_both_endpoints,
    neighbour_column,
    materialize_nodes,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.session import run_concurrently


def compute_node_stats(payments: DataFrame) -> DataFrame:
    """Compute each node's degree, payment and fraud counts, fraud share, and number of neighbours with fraud elsewhere."""
    edges = materialize(aggregate_edges(payments)).rows
    fraud_nodes = materialize_nodes(
        aggregate_nodes(edges.where(F.col("n_fraud") > 0)).select(
            "node_type", "node_id", "n_fraud"
        )
    )
    is_risky = neighbour_column("n_fraud") > F.col("n_fraud")
    nodes = aggregate_nodes(
        join_endpoint_attributes(edges, fraud_nodes, "n_fraud"),
        n_risky_neighbours=F.count_if(is_risky),
    )
    return nodes.select(
        "node_type",
        "node_id",
        "degree",
        "n_payments",
        "n_fraud",
        F.try_divide("n_fraud", "n_labelled").alias("fraud_share"),
        "n_risky_neighbours",
    )


def add_point_in_time_features(payments: DataFrame) -> DataFrame:
    """Return each dated payment with the degree and fraud share of its customer and merchant as of the start of its day.

    Payments are pre-aggregated per node and day, so a window partition has at most one row per day, even for hot nodes.
    """
    dated = payments.where(has_both_endpoints() & F.isnotnull("step")).select(
        "row_id", "step", *NODE_TYPES, "fraud"
    )
    first_meetings = materialize(
        dated.groupBy(*NODE_TYPES).agg(F.min("step").alias("step"))
    ).rows
    stats_tables = run_concurrently(
        payments.sparkSession,
        *[
            partial(_node_stats_at_day_start, dated, first_meetings, s)
            for s in NODE_TYPES
        ],
    )
    features = dated
    for side, node_stats in zip(NODE_TYPES, stats_tables):
        features = lookup_join(features, node_stats, [side, "step"], keys_from=dated)
    return features.select(
        "row_id",
        "customer_degree",
        "merchant_degree",
        "customer_fraud_share",
        "merchant_fraud_share",
        "fraud",
    )


def _node_stats_at_day_start(
    payments: DataFrame, first_meetings: DataFrame, side: str
) -> SizedTable:
    """Compute the degree and fraud share of each node of type `side` at the start of each day it has a payment."""
    new_edges = first_meetings.select(side, "step", F.lit(True).alias("is_new"))
    daily_counts = (
        payments.select(side, "step", "fraud")
        .unionByName(new_edges, allowMissingColumns=True)
        .groupBy(side, "step")
        .agg(
            F.count("is_new").alias("n_new"),
            F.count_if(F.col("fraud") == 1).alias("n_fraud"),
            F.count("fraud").alias("n_labelled"),
        )
    )
    prior_days = (
        Window.partitionBy(side)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    degree = F.coalesce(F.sum("n_new").over(prior_days), F.lit(0))
    fraud_share = F.try_divide(
        F.sum("n_fraud").over(prior_days), F.sum("n_labelled").over(prior_days)
    )
    return materialize(
        daily_counts.select(
            side,
            "step",
            degree.alias(f"{side}_degree"),
            fraud_share.alias(f"{side}_fraud_share"),
        )
    )
