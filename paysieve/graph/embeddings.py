"""Customer and merchant embeddings, where nodes with similar neighbourhoods have high cosine similarity."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.randomness import chance
from paysieve.graph.network import (
    CUSTOMER,
    MERCHANT,
    OPPOSITE_NODE_TYPE,
    PaymentGraph,
    join_node_attributes,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.roles import SEED
from paysieve.session import compute_task_count, get_max_task_rows

# Above this degree, sharing a merchant is an increasingly weak signal that customers share other merchants.
_HUB_DEGREE = 1_000
# Minimum number of customer groups per block, which keeps block sizes balanced.
_GROUPS_PER_BLOCK = 4


def embed_nodes(
    graph: PaymentGraph, dimensions: int = 32, n_iterations: int = 2, seed: int = SEED
) -> DataFrame:
    """Return one row (node_type, node_id, embedding) per node. Vectors are unit length, so dot products are cosines.

    Uses iterated random projection, based on FastRP (Chen et al., 2019). Merchants are initialised with random
    vectors, then the two sides alternately sum their neighbours' normalised vectors, so nearby nodes become similar.
    A high-traffic node is less informative about any one neighbour, so its vector is divided by the square root of
    its payment count.

    Edges are partitioned into blocks by customer. Each iteration therefore shuffles one vector in each direction per
    (block, merchant) pair rather than per edge, and customer vectors stay local to their task. Customers with too
    many edges for one block fall back to join-based aggregation.
    """
    axes = [f"x{i}" for i in range(dimensions)]
    random_columns = [
        (chance(seed, f"embedding {axis}", F.col("node_id")) - 0.5).alias(axis)
        for axis in axes
    ]
    sums = [F.sum(name).alias(name) for name in ("n_payments", *axes)]
    merchants = materialize(
        graph.side(MERCHANT).rows.select("node", "n_payments", *random_columns)
    )
    blocks, oversized_edges = _partition_edges(graph)

    def propagate(vectors: SizedTable, side: str) -> DataFrame:
        """Propagate merchant `vectors` one hop to customer sums or two hops to partial merchant sums, per `side`."""
        scaled = _scale_by_payment_count(vectors, axes)
        cogrouped = blocks.groupBy("block").cogroup(
            lookup_join(routing_table.rows, scaled, ["node"], unique=True).groupBy(
                "route"
            )
        )
        schema = ", ".join(
            ["node bigint", *[f"{name} double" for name in ("n_payments", *axes)]]
        )
        block_sums = cogrouped.applyInArrow(partial(_sum_in_block, axes, side), schema)
        if oversized_edges is None:
            return block_sums
        oversized_sums = _sum_by_join(oversized_edges, MERCHANT, scaled, axes)
        if side == MERCHANT:
            oversized_sums = _sum_by_join(
                oversized_edges,
                CUSTOMER,
                _scale_by_payment_count(materialize(oversized_sums), axes),
                axes,
            )
        return block_sums.union(oversized_sums)

    blocks.persist()
    try:
        routing_table = materialize(
            blocks.select(
                F.col("block").alias("route"), F.col(MERCHANT).alias("node")
            ).distinct()
        )
        for _ in range(n_iterations):
            previous_merchants, merchants = merchants, materialize(
                propagate(merchants, MERCHANT).groupBy("node").agg(*sums)
            )
            previous_merchants.release()
        customers = materialize(propagate(merchants, CUSTOMER))
        routing_table.release()
    finally:
        blocks.unpersist()

    unit_vectors = DataFrame.union(
        *[_rescale(side, axes, "1").rows for side in (merchants, customers)]
    )
    node_vectors = lookup_join(
        unit_vectors,
        graph.nodes.select("node", "node_type", "node_id"),
        ["node"],
        unique=True,
    )
    return node_vectors.select(
        "node_type", "node_id", F.array(*axes).alias("embedding")
    )


def _partition_edges(graph: PaymentGraph) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges partitioned by customer `block`, and separately the edges of oversized customers, if any.

    As in MinHash, each customer is keyed by the first of its merchants in a random order. Customers with merchants
    in common therefore tend to share a block, so each merchant is replicated to few blocks. The partitioning never
    affects the result.
    """
    edges = graph.edges.rows
    spark = graph.edges.rows.sparkSession
    n_blocks = compute_task_count(spark, graph.edges.n_rows)
    max_task_rows = get_max_task_rows(spark)
    sort_key = chance(SEED, "block", F.col(MERCHANT)) * F.greatest(
        f"{MERCHANT}_degree", F.lit(_HUB_DEGREE)
    )
    edges_by_customer = join_node_attributes(
        edges, graph.side(MERCHANT), [MERCHANT], "degree"
    ).groupBy(CUSTOMER)
    fits_in_block = F.col("degree") <= max_task_rows
    customers = materialize(
        edges_by_customer.agg(
            F.min_by(MERCHANT, sort_key).alias("leader"), F.count("*").alias("degree")
        ),
        n_oversized=F.count_if(~fits_in_block),
    )
    n_groups = F.ceil(F.sum("degree") * _GROUPS_PER_BLOCK / max_task_rows).alias(
        "n_groups"
    )
    skewed_keys = materialize(
        customers.rows.groupBy("leader").agg(n_groups).where("n_groups > 1")
    )
    salt = F.pmod(F.xxhash64(CUSTOMER), F.coalesce("n_groups", F.lit(1)))
    block = F.when(
        fits_in_block, F.pmod(F.xxhash64("leader", salt), F.lit(n_blocks))
    ).alias("block")
    customer_blocks = customers.bounding(
        lookup_join(customers.rows, skewed_keys, ["leader"]).select(CUSTOMER, block)
    )
    assigned_edges = lookup_join(edges, customer_blocks, [CUSTOMER])
    blocks = (
        assigned_edges.dropna(subset="block")
        .repartition(2 * n_blocks, "block")
        .sortWithinPartitions("block")
    )
    if not customers.totals["n_oversized"]:
        return blocks, None
    return (
        blocks,
        materialize(assigned_edges.where(F.isnull("block")).drop("block")).rows,
    )


def _sum_in_block(
    axes: list[str], side: str, edges: pa.Table, merchants: pa.Table
) -> pa.Table:
    """Sum a block's scaled merchant vectors per customer. If `side` is MERCHANT, scale and sum those per merchant."""
    merchants, weight = merchants.sort_by("node"), edges["weight"].to_numpy().astype(
        float
    )
    merchant_idx = np.searchsorted(
        merchants["node"].to_numpy(), edges[MERCHANT].to_numpy()
    )
    nodes, customer_idx = np.unique(edges[CUSTOMER].to_numpy(), return_inverse=True)
    sums = [
        np.bincount(customer_idx, weight * merchants[axis].to_numpy()[merchant_idx])
        for axis in axes
    ]
    n_payments = np.bincount(customer_idx, weight)
    if side == MERCHANT:
        scale = (
            1
            / np.sqrt(n_payments)
            / np.maximum(np.sqrt(sum(axis * axis for axis in sums)), 1e-300)
        )
        sums = [
            np.bincount(merchant_idx, weight * (axis * scale)[customer_idx])
            for axis in sums
        ]
        nodes = merchants["node"]
        n_payments = np.bincount(merchant_idx, weight)
    return pa.table([nodes, n_payments, *sums], names=["node", "n_payments", *axes])


def _sum_by_join(
    edges: DataFrame, side: str, vectors: SizedTable, axes: list[str]
) -> DataFrame:
    """Join the `vectors` of one `side` to `edges` and compute their weighted sum per node on the opposite side."""
    joined = lookup_join(
        edges, vectors.select(F.col("node").alias(side), *axes), [side], "inner"
    )
    sums = [
        F.sum("weight").alias("n_payments"),
        *[F.expr(f"sum(weight * {axis}) AS {axis}") for axis in axes],
    ]
    return joined.groupBy(F.col(OPPOSITE_NODE_TYPE[side]).alias("node")).agg(*sums)


def _scale_by_payment_count(vectors: SizedTable, axes: list[str]) -> SizedTable:
    return _rescale(vectors, axes, "1 / sqrt(n_payments)")


def _rescale(vectors: SizedTable, axes: list[str], target_norm: str) -> SizedTable:
    """Rescale each vector to the L2 norm given by the SQL expression `target_norm`."""
    sum_of_squares = " + ".join(f"{axis} * {axis}" for axis in axes)
    with_factor = vectors.rows.selectExpr(
        "*", f"{target_norm} / greatest(sqrt({sum_of_squares}), 1e-300) AS factor"
    )
    return vectors.bounding(
        with_factor.selectExpr("node", *[f"{axis} * factor AS {axis}" for axis in axes])
    )
