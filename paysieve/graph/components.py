"""Connected components and fraud ring detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.randomness import seeded_hash
from paysieve.graph.network import (
    CUSTOMER,
    MERCHANT,
    PaymentGraph,
    symmetrize_edges,
    join_node_attributes,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.roles import SEED


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (a, b) with its connected component id as `group`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is mapped to the node with the lowest
    hash among itself and its neighbours, and the resulting groups become the nodes of a smaller graph. The number
    of iterations is logarithmic in component size, regardless of diameter, and a high-degree node only costs a
    partial min aggregation.
    """
    mappings: list[SizedTable] = []
    previous_edges = None
    while True:
        mappings.append(_contract_to_min_neighbour(edges, SEED + len(mappings)))
        cross_group_edges = relabel_nodes(edges, mappings[-1], "a", "b").where(
            F.col("a") != F.col("b")
        )
        remaining_edges = materialize_as_parquet(
            cross_group_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if previous_edges:
            previous_edges.release()
        if remaining_edges.n_rows == 0:
            return resolve_final_groups(mappings)
        previous_edges = remaining_edges
        edges = remaining_edges.rows


def _contract_to_min_neighbour(edges: DataFrame, seed: int) -> SizedTable:
    """Run one contraction step with one round of pointer jumping, which roughly halves the number of iterations."""
    node_hash, neighbour_hash = (
        seeded_hash(seed, "components", F.col(endpoint)) for endpoint in "ab"
    )
    min_hash_node = F.min_by(
        F.when(node_hash < neighbour_hash, F.col("a")).otherwise(F.col("b")),
        F.least(node_hash, neighbour_hash),
    )
    parents = materialize(
        symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(min_hash_node.alias("group"))
    )
    mapping = materialize(relabel_nodes(parents.rows, parents, "group"))
    parents.release()
    return mapping


def relabel_nodes(df: DataFrame, mapping: SizedTable, *columns: str) -> DataFrame:
    """Replace the node id in each of `columns` with its `group` in `mapping`. Unmapped nodes are unchanged."""
    replacements = {name: F.coalesce(f"{name}_group", name) for name in columns}
    return (
        join_node_attributes(df, mapping, columns, "group")
        .withColumns(replacements)
        .select(df.columns)
    )


def resolve_final_groups(mappings: Sequence[SizedTable]) -> DataFrame:
    """Compose `mappings` to get the final group of each node in the first. A group missing from a mapping is final.

    Composing in reverse order joins the small, later mappings first and the largest one only once.
    """
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        composed = mapping.bounding(relabel_nodes(mapping.rows, composed, "group"))
    return composed.rows


def find_fraud_rings(payments: DataFrame) -> DataFrame:
    """Assign each customer and merchant with a fraudulent payment to a ring, a connected component of such payments.

    Each ring is identified by its smallest customer id and includes its customer, merchant and fraud counts.
    """
    graph = PaymentGraph.of(payments.where(F.col("fraud") == 1))
    components = connected_components(
        graph.edges.rows.select(F.col(CUSTOMER).alias("a"), F.col(MERCHANT).alias("b"))
    )
    members = materialize(graph.with_names(components)).rows
    is_customer = F.col("node_type") == CUSTOMER
    rings = members.groupBy("group").agg(
        F.min(F.when(is_customer, F.col("node_id"))).alias("ring_id"),
        F.count_if(is_customer).alias("n_customers"),
        F.count_if(~is_customer).alias("n_merchants"),
        F.sum(F.when(is_customer, F.col("n_payments"))).alias("n_payments"),
    )
    return lookup_join(
        members.select("node_type", "node_id", "group"), materialize(rings), ["group"]
    ).drop("group")
