"""Shortest-path hop distances from a set of source customers."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.network import CUSTOMER, NODE_TYPES, PaymentGraph
from paysieve.operators.measured import materialize
from paysieve.session import compute_task_count

# Compact the accumulated BFS layers once they exceed this count, so a deep search does not build a wide query plan.
_MAX_LAYERS = 32


def compute_hop_distances(graph: PaymentGraph, is_source: Column) -> DataFrame:
    """Compute each node's hop count to the nearest customer matching `is_source`, or null if none is reachable.

    Runs a breadth-first search with no depth limit. A layer's neighbours are all in the previous or the next layer,
    so each iteration only checks the previous frontier instead of the full visited set.
    """
    frontier = graph.side(CUSTOMER).where(is_source).select("node")
    previous_frontier = frontier.rows.limit(0)
    layers = []
    with graph.sender() as send:
        for hops, side in enumerate(itertools.cycle(NODE_TYPES)):
            layers.append(frontier.rows.withColumn("hops", F.lit(hops).cast("bigint")))
            if frontier.n_rows == 0:
                break
            if len(layers) > _MAX_LAYERS:
                n_tasks = compute_task_count(
                    previous_frontier.sparkSession, graph.nodes.n_rows
                )
                layers = [
                    materialize(reduce(DataFrame.union, layers).coalesce(n_tasks)).rows
                ]
            previous_frontier, frontier = frontier.rows, materialize(
                _exclude_visited(send(side, frontier), previous_frontier)
            )
    return graph.with_names(reduce(DataFrame.union, layers)).select(
        "node_type", "node_id", "hops"
    )


def _exclude_visited(reached: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the distinct nodes in `reached` but not in `visited`, using one partial aggregation instead of a join."""
    combined = reached.select("node", F.lit(True).alias("is_new")).union(
        visited.select("node", F.lit(False))
    )
    return (
        combined.groupBy("node")
        .agg(F.bool_and("is_new").alias("is_new"))
        .where("is_new")
        .select("node")
    )
