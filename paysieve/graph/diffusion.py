"""PageRank and fraud risk propagation. Both solve: value = source + damping * weighted mean of neighbour values."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.network import (
    CUSTOMER,
    MERCHANT,
    OPPOSITE_NODE_TYPE,
    NODE_TYPES,
    PaymentGraph,
)
from paysieve.operators.measured import materialize

DAMPING = 0.85

# Values below this threshold have lost precision to underflow and are treated as 0.
_EPSILON = 1e-300


def pagerank(
    graph: PaymentGraph, damping: float = DAMPING, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's weighted PageRank to within the relative `tolerance`. The values sum to 1."""
    # Rank per unit of edge weight satisfies the diffusion equation. Normalising to sum to 1 at most doubles the error.
    source = (1 - damping) / max(graph.nodes.n_rows, 1) / F.col("n_payments")
    ranks = materialize(
        diffuse(graph, source, damping, tolerance / 2).select(
            "node_type",
            "node_id",
            (F.col("value") * F.col("n_payments")).alias("pagerank"),
        ),
        total=F.sum("pagerank"),
    )
    return ranks.rows.withColumn(
        "pagerank", F.col("pagerank") / (ranks.totals["total"] or 1.0)
    )


def compute_fraud_risk(
    graph: PaymentGraph, damping: float = DAMPING, tolerance: float = 1e-2
) -> DataFrame:
    """Compute each node's own fraud rate and its propagated risk, to within the relative `tolerance`."""
    fraud_rate = F.coalesce(F.try_divide("n_fraud", "n_labelled"), F.lit(0.0))
    return diffuse(graph, (1 - damping) * fraud_rate, damping, tolerance).select(
        "node_type",
        "node_id",
        fraud_rate.alias("own_share"),
        F.least("value", F.lit(1.0)).alias("risk"),
    )


def diffuse(
    graph: PaymentGraph, source: Column, damping: float, tolerance: float
) -> DataFrame:
    """Solve the diffusion equation and return the nodes with the solution as `value`.

    `source` must be a non-negative expression over the node columns.

    The graph is bipartite, so customers and merchants are updated alternately using successive over-relaxation
    (SOR). The optimal relaxation factor for such a system is known (Young, 1950), and it needs well under half
    as many iterations as the unrelaxed method.

    Convergence is decided by an error bound rather than a fixed iteration count. If no relative residual exceeds r,
    each value's relative error is at most r times the mean length of the walks that contribute to it, and that
    length is bounded using the ratio of the largest value to the smallest. This keeps even nodes far from any
    source accurate.
    """
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    value = F.col("value")
    residual = F.col("residual")
    neighbour_mean = F.sum(F.col("weight") * value) / F.sum("weight")
    aggregations = [
        F.max("source").alias("source"),
        F.max("old").alias("old"),
        neighbour_mean.alias("inflow"),
    ]
    delta = F.col("source") + damping * F.col("inflow") - F.col("old")
    update_columns = [
        "node",
        "source",
        (F.col("old") + relaxation_factor * delta).alias("value"),
        delta.alias("residual"),
    ]
    convergence_metrics = {
        "residual": F.max(F.abs(residual) / (F.abs(value) + _EPSILON)),
        "least": F.min(F.when(value > _EPSILON, value)),
        "most": F.max(F.when(value > _EPSILON, value)),
    }

    initial_columns = [
        "node",
        source.alias("source"),
        (source / (1 - damping)).alias("value"),
    ]
    state = {side: graph.side(side).select(*initial_columns) for side in NODE_TYPES}
    with graph.sender() as send:
        for iteration, side in enumerate(itertools.cycle((MERCHANT, CUSTOMER))):
            old_state, opposite_state = state[side], state[OPPOSITE_NODE_TYPE[side]]
            old_values = old_state.rows.select("node", "source", value.alias("old"))
            messages = send(
                OPPOSITE_NODE_TYPE[side], opposite_state.select("node", "value")
            ).unionByName(old_values, allowMissingColumns=True)
            state[side] = materialize(
                messages.groupBy("node").agg(*aggregations).select(*update_columns),
                **convergence_metrics,
            )
            if iteration >= len(NODE_TYPES):
                old_state.release()
            if (
                iteration
                and _error_bound(
                    state[side].totals,
                    opposite_state.totals,
                    relaxation_factor,
                    damping,
                )
                <= tolerance
            ):
                break
    solutions = [
        state[side].rows.select("node", F.greatest(value, F.lit(0.0)).alias("value"))
        for side in NODE_TYPES
    ]
    return graph.with_names(DataFrame.union(*solutions))


def _error_bound(
    current: dict, previous: dict, relaxation_factor: float, damping: float
) -> float:
    """Return an upper bound on the relative error, given the convergence metrics of the last two iterations."""
    residual = relaxation_factor * (current["residual"] or 0.0) + (
        relaxation_factor - 1
    ) * (previous["residual"] or 0.0)
    extremes = [
        metrics[key]
        for metrics in (current, previous)
        for key in ("least", "most")
        if metrics[key]
    ] or [1.0]
    walk_length = (
        (math.log(max(extremes)) - math.log(min(extremes))) / -math.log(damping)
        + 1
        + 1 / (1 - damping)
    )
    return residual * walk_length
