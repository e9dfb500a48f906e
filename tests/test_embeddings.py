"""Tests for node embeddings against a dense matrix reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.functions.randomness import chance
from paysieve.graph.embeddings import _partition_edges, embed_nodes
from paysieve.graph.network import PaymentGraph
from paysieve.roles import SEED
from paysieve.session import TASK_ROWS_KEY, default_settings
from tests.support import generate_payments, records


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_partitioned_embeddings_with_skewed_customer_match_dense_reference(spark):
    skewed_df = spark.range(60).selectExpr(
        "'busy' AS customer", "concat('m', id) AS merchant", "0L AS fraud"
    )
    payments_df = (
        generate_payments(spark, 150).select(skewed_df.columns).union(skewed_df)
    )
    graph = PaymentGraph.of(payments_df)
    with default_settings(spark, {TASK_ROWS_KEY: "50"}):
        actual = sorted(embed_nodes(graph, dimensions=3).collect())

    weights = (
        payments_df.toPandas()
        .groupby(["customer", "merchant"])
        .size()
        .unstack(fill_value=0)
        .to_numpy()
    )
    random_init_cols = [
        chance(SEED, f"embedding x{axis}", F.col("merchant")) - 0.5 for axis in range(3)
    ]
    current = np.array(
        [
            row[1:]
            for row in records(
                payments_df.select("merchant", *random_init_cols).distinct()
            )
        ]
    )
    for matrix in (weights, weights.T, weights, weights.T, weights):
        previous = current
        current = matrix / np.sqrt(matrix.sum(axis=0)) @ unit(current)
    assert np.array([row.embedding for row in actual]) == pytest.approx(
        unit(np.vstack([current, previous])), abs=1e-9
    )


def test_edge_partitioning_colocates_each_merchant_with_its_neighbours(spark):
    endpoint_exprs = (
        "string(id div 5) AS customer",
        "string(id div 100 * 5 + id % 5) AS merchant",
    )
    graph = PaymentGraph.of(
        spark.range(4_000).selectExpr(*endpoint_exprs, "0L AS fraud")
    )
    with default_settings(spark, {TASK_ROWS_KEY: "500"}):
        blocks_df, oversized_df = _partition_edges(graph)
    block_merchant_pairs = records(blocks_df.select("block", "merchant").distinct())
    assert (
        oversized_df is None
        and len(block_merchant_pairs) == 200
        and len({block for block, _ in block_merchant_pairs}) > 4
    )
