"""Incrementally refresh a stored customer-merchant graph and emit change sets for a graph database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.graph.export import aggregate_edge_stats
from paysieve.graph.network import NODE_TYPES, has_both_endpoints
from paysieve.operators import merging
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.sieve import BloomFilter
from paysieve.sources.folders import Folder, Versions

_PAYMENT_COLUMNS = (*NODE_TYPES, "step", "amount", "fraud")
_NODE_KEY = ("node_type", "node_id")


def refresh_graph(
    history: DataFrame, feed: DataFrame, verdicts: DataFrame, output: str | None = None
) -> DataFrame:
    """Apply all feed messages and verdicts so far to the graph at `output`, and return the changed edges.

    The first run bootstraps the graph from `history`. A refresh publishes the new `edges` and `nodes` together
    with the corresponding `edge_changes` and `node_changes`. If nothing has changed, it publishes nothing and
    returns the changes from the last refresh.
    """
    versions = Versions.at(history.sparkSession, output, "graph")
    previous = versions.publish_once(
        lambda version: _write_initial_graph(history, version)
    )
    changes = _compute_edge_changes(
        previous.read("edges"),
        history.select("row_id", *_PAYMENT_COLUMNS),
        feed,
        verdicts,
    )
    if not changes.n_rows:
        return (
            previous.read("edge_changes")
            if previous.glob("edge_changes")
            else changes.rows
        )

    action = F.col("action")
    candidate_edges, unaffected_edges = BloomFilter(changes, NODE_TYPES).split(
        previous.read("edges")
    )
    unchanged_edges = unaffected_edges.union(
        lookup_join(
            candidate_edges,
            changes.select(*NODE_TYPES),
            NODE_TYPES,
            "left_anti",
            unique=True,
        )
    )
    edges = unchanged_edges.unionByName(
        changes.rows.where(action != "deleted").drop("action")
    )

    degree_delta = F.when(action == "inserted", 1).when(action == "deleted", -1)
    endpoints = _unpivot_endpoints(
        changes.rows.withColumn("gain", degree_delta).dropna(subset="gain"), "gain"
    )
    node_deltas = materialize(
        endpoints.groupBy(*_NODE_KEY).agg(F.sum("gain").alias("gain"))
    )
    candidate_nodes, unaffected_nodes = BloomFilter(node_deltas, _NODE_KEY).split(
        previous.read("nodes")
    )
    nodes = (
        candidate_nodes.unionByName(node_deltas.rows, allowMissingColumns=True)
        .fillna(0)
        .groupBy(*_NODE_KEY)
    )
    degree_aggs = F.sum("degree").alias("old_degree"), F.sum(
        F.col("degree") + F.col("gain")
    ).alias("degree")
    nodes = materialize(nodes.agg(*degree_aggs)).rows
    node_action = (
        F.when(F.col("old_degree") == 0, "inserted")
        .when(F.col("degree") == 0, "deleted")
        .alias("action")
    )

    with versions.publish() as version:
        return version.write_all(
            edges=edges,
            nodes=unaffected_nodes.unionByName(
                nodes.where("degree > 0").drop("old_degree")
            ),
            edge_changes=changes.rows,
            node_changes=nodes.select("node_type", "node_id", node_action).dropna(
                subset="action"
            ),
        )["edge_changes"]


def _write_initial_graph(history: DataFrame, version: Folder) -> None:
    edges = version.write("edges", aggregate_edge_stats(history))
    version.write(
        "nodes",
        _unpivot_endpoints(edges)
        .groupBy("node_type", "node_id")
        .agg(F.count("*").alias("degree")),
    )


def _unpivot_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.unpivot(list(columns), list(NODE_TYPES), "node_type", "node_id")


def _compute_edge_changes(
    stored_edges: DataFrame, history: DataFrame, feed: DataFrame, verdicts: DataFrame
) -> SizedTable:
    """Re-aggregate only the edges that a message or verdict could affect, and diff them against the stored edges.

    Bloom filters run before the exact joins, so most unaffected payments and edges are never shuffled.
    """
    affected_ids = materialize(
        feed.select("row_id").union(verdicts.select("row_id")).distinct()
    )
    candidates, unaffected = BloomFilter(affected_ids, ["row_id"]).split(history)
    affected_edges = lookup_join(
        candidates, affected_ids, ["row_id"], "left_semi", unique=True
    ).select(*NODE_TYPES)
    affected_edges = materialize(
        affected_edges.union(feed.select(*NODE_TYPES))
        .where(has_both_endpoints())
        .distinct()
    )

    messages = materialize(
        merging.latest_messages(feed, _PAYMENT_COLUMNS).select(history.columns)
    )
    updated = merging.apply_verdicts(
        merging.upsert_rows(candidates, messages), verdicts
    ).select(history.columns)
    bloom_filter = BloomFilter(affected_edges, NODE_TYPES)
    values = F.struct(*stored_edges.drop(*NODE_TYPES).columns)
    snapshots = {
        "old": bloom_filter.keep(stored_edges),
        "new": aggregate_edge_stats(bloom_filter.keep(unaffected.union(updated))),
    }
    before, after = (
        lookup_join(edges, affected_edges, NODE_TYPES, "left_semi", unique=True).select(
            *NODE_TYPES, values.alias(name)
        )
        for name, edges in snapshots.items()
    )

    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed = before.join(after, list(NODE_TYPES), "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return materialize(changed.select(*NODE_TYPES, action.alias("action"), "new.*"))
