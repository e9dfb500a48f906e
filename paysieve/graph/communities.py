"""Modularity-based community detection on the customer-merchant graph."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.randomness import chance
from paysieve.graph.components import resolve_final_groups, relabel_nodes
from paysieve.graph.network import (
    CUSTOMER,
    MERCHANT,
    NODE_TYPES,
    PaymentGraph,
    symmetrize_edges,
    join_node_attributes,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.operators.running import add_running_total
from paysieve.roles import SEED
from paysieve.session import run_concurrently

# Fraction of proposed merges deferred to a later iteration. This breaks up long chains of proposals, where
# otherwise only the last merge in the chain could be applied per iteration.
_MERGE_SKIP_PROBABILITY = 0.1


@dataclass(frozen=True)
class Communities:
    """Community detection result. `members` has one row (node_type, node_id, community_id) per node."""

    members: DataFrame
    modularity: float
    n_communities: int


@dataclass(frozen=True)
class _CommunityGraph:
    """Aggregated graph with one node per community.

    Attributes:
        links: edges (a, b, weight) in both directions; a self-loop has twice the community's internal weight.
        volumes: each community's id as `node` and its total edge weight as `volume`.
        total: the sum of all volumes.
    """

    links: SizedTable
    volumes: SizedTable
    total: float

    @classmethod
    def of(cls, links: DataFrame, total_volume: float) -> _CommunityGraph:
        aggregated_links = materialize_as_parquet(
            links.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
        internal_weight = F.sum(
            F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)
        ).alias("inner")
        volumes = aggregated_links.rows.groupBy(F.col("a").alias("node")).agg(
            F.sum("weight").alias("volume"), internal_weight
        )
        modularity = F.sum(
            F.col("inner") / total_volume - (F.col("volume") / total_volume) ** 2
        )
        return cls(
            aggregated_links, materialize(volumes, modularity=modularity), total_volume
        )

    @property
    def modularity(self) -> float:
        return self.volumes.totals["modularity"] or 0.0


def find_communities(graph: PaymentGraph, tolerance: float = 0.005) -> Communities:
    """Greedily increase modularity until the summed gain of each community's best merge is at most `tolerance`.

    Each customer is first assigned to one of its merchants, and adjacent communities are then merged in batches.
    As a result, every community is connected and modularity never decreases.
    """
    initial_mapping, community_graph = _initialize_communities(graph)
    mappings = [initial_mapping]
    for iteration in itertools.count():
        best_merges = _find_best_merges(community_graph)
        if (best_merges.totals["gain"] or 0.0) <= tolerance:
            break
        merges = _select_safe_merges(best_merges, community_graph.total, iteration)
        mappings.append(
            materialize(
                relabel_nodes(
                    community_graph.volumes.renamed(node="node", group="node").rows,
                    merges,
                    "group",
                )
            )
        )
        stale_tables = (best_merges, community_graph.links, community_graph.volumes)
        community_graph = _CommunityGraph.of(
            relabel_nodes(community_graph.links.rows, mappings[-1], "a", "b"),
            community_graph.total,
        )
        for table in stale_tables:
            table.release()
    members = graph.with_names(resolve_final_groups(mappings)).select(
        "node_type", "node_id", F.col("group").alias("community_id")
    )
    return Communities(
        members, community_graph.modularity, community_graph.volumes.n_rows
    )


def _initialize_communities(graph: PaymentGraph) -> tuple[SizedTable, _CommunityGraph]:
    """Try two initial assignments and return the one with the higher modularity.

    Each customer is assigned either to the merchant it pays most often, or to the one whose payment count most
    exceeds the expected count. The second is usually better, because it stops a high-degree merchant such as a
    chain store from absorbing unrelated customers.
    """
    edges = graph.edges.rows
    total_volume = float(graph.nodes.totals["total_weight"] or 1)

    def assign_customers(
        candidate_edges: DataFrame, score: Column
    ) -> tuple[SizedTable, _CommunityGraph]:
        top_merchant = F.max_by(MERCHANT, F.struct(score, -F.col(MERCHANT)))
        customers = candidate_edges.groupBy(F.col(CUSTOMER).alias("node")).agg(
            top_merchant.alias("group")
        )
        mapping = materialize(
            customers.union(graph.side(MERCHANT).rows.select("node", "node"))
        )
        links = relabel_nodes(edges, mapping, CUSTOMER).withColumnsRenamed(
            {CUSTOMER: "a", MERCHANT: "b"}
        )
        return mapping, _CommunityGraph.of(symmetrize_edges(links), total_volume)

    expected_weight = (
        2 / total_volume * F.col("customer_n_payments") * F.col("merchant_n_payments")
    )
    candidates = run_concurrently(
        edges.sparkSession,
        lambda: assign_customers(edges, F.col("weight")),
        lambda: assign_customers(
            join_node_attributes(edges, graph.nodes, NODE_TYPES, "n_payments"),
            F.col("weight") - expected_weight,
        ),
    )
    return max(candidates, key=lambda candidate: round(candidate[1].modularity, 12))


def _find_best_merges(community_graph: _CommunityGraph) -> SizedTable:
    """Return the best merge partner `b`, the gain and both volumes for each community `a` with a positive gain."""
    pairs = join_node_attributes(
        community_graph.links.rows.where(F.col("a") != F.col("b")),
        community_graph.volumes,
        "ab",
        "volume",
    )
    total_volume = community_graph.total
    gain = 2 * (
        F.col("weight") / total_volume
        - (F.col("a_volume") / total_volume) * (F.col("b_volume") / total_volume)
    )
    best_merge = F.max_by(
        F.struct("b", "gain", "a_volume", "b_volume"), F.struct("gain", -F.col("b"))
    )
    candidates = pairs.withColumn("gain", gain).where(F.col("gain") > 0)
    return materialize(
        candidates.groupBy("a").agg(best_merge.alias("best")).select("a", "best.*"),
        gain=F.sum("gain"),
    )


def _select_safe_merges(
    best_merges: SizedTable, total_volume: float, iteration: int
) -> SizedTable:
    """Select the merges, as (node, group), that increase modularity even when applied simultaneously.

    A community only merges into a larger one, and does not move if it is itself a merge target. Each merge
    increases the target's volume and so reduces the gain of the next. Merges into a target are therefore accepted
    in descending order of gain per volume, as long as their gain exceeds that penalty.
    """
    gain, volume = F.col("gain"), F.col("a_volume")
    is_target_larger = (volume < F.col("b_volume")) | (
        (volume == F.col("b_volume")) & (F.col("a") > F.col("b"))
    )
    proposals = best_merges.rows.where(
        is_target_larger
        & (chance(SEED + iteration, "hesitate", F.col("a")) >= _MERGE_SKIP_PROBABILITY)
    )
    targets = best_merges.bounding(proposals.select(F.col("b").alias("a")).distinct())
    eligible = lookup_join(proposals, targets, ["a"], "left_anti")
    ranked = add_running_total(
        eligible,
        "admitted",
        volume,
        by=["b"],
        order=[F.desc(gain / volume), "a"],
        n_rows=best_merges.n_rows,
    )
    penalty = (
        2 * (volume / total_volume) * ((F.col("admitted") - volume) / total_volume)
    )
    return best_merges.bounding(ranked.where(gain > penalty)).renamed(
        node="a", group="b"
    )
