"""Find each merchant's top-k most similar merchants by the Jaccard similarity of their customer sets.

Shared customers are counted with a self-join of the edges on the customer. A customer who pays nearly every merchant
would make that join quadratic, so the highest-degree customers (hubs) are never expanded into pairs. The result is
still exact:

1. Each merchant carries a short array of its hubs, so shared hubs are counted by array intersection.
2. That leaves pairs that share only hubs. These are found at their lowest-degree shared hub. All other shared hubs
   come earlier in the merchant's array, which gives an upper bound on the similarity; if the bound is below the
   merchant's current k-th best score, that hub is pruned for the merchant.
3. Among a hub's merchants with the same higher-degree hubs, those with the fewest customers are the most similar to
   any other merchant. Only these representatives become candidates. The top hub has k + 1, regardless of its degree.

In the worst case, a few dozen hubs each pay a different half of the merchants, nearly every merchant is a
representative, and the run time is quadratic. Memory and storage are not: pairs are scored in the cells of a grid
join, and each task emits only the top k per merchant. Pairs from non-hub customers go through the shuffle that counts
them, and are reduced to the top k before anything is materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.graph.network import (
    CUSTOMER,
    MERCHANT,
    PaymentGraph,
    symmetrize_edges,
    join_node_attributes,
)
from paysieve.operators.joins import lookup_join, many_to_many_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.sources.tables import create_small_df

HUB_DEGREE = 64
MAX_HUBS = 4096


def find_similar_merchants(
    graph: PaymentGraph,
    k: int = 10,
    hub_degree: int = HUB_DEGREE,
    max_hubs: int = MAX_HUBS,
) -> DataFrame:
    """Return up to `k` rows per merchant with other_merchant, n_shared, similarity and similarity_rank.

    Ties are broken by name. Hubs are the `max_hubs` highest-degree customers with more than `hub_degree` merchants.
    These two settings split the work between two exact methods and never change the result.
    """
    hubs = _find_hubs(graph, hub_degree, max_hubs)
    merchants = _collect_merchant_hubs(graph, hubs)
    non_hub_edges = graph.edges.bounding(
        lookup_join(graph.edges.rows, hubs, [CUSTOMER], "left_anti")
    )
    top_k = _materialize_top_k(
        symmetrize_edges(_score_pairs(non_hub_edges, merchants)), k
    )
    if hubs.n_rows:
        candidates = _score_hub_candidates(merchants, top_k, k)
        # Candidate scores count only hubs, so take the max to keep the full count of a pair that was already found.
        max_aggs = [F.max(name).alias(name) for name in ("n_shared", "similarity")]
        top_k = _materialize_top_k(
            candidates.unionByName(top_k.rows.drop("rank"))
            .groupBy("a", "b")
            .agg(*max_aggs),
            k,
        )

    return join_node_attributes(
        top_k.rows, graph.side(MERCHANT), "ab", "node_id"
    ).select(
        F.col("a_node_id").alias("merchant"),
        F.col("b_node_id").alias("other_merchant"),
        "n_shared",
        "similarity",
        F.col("rank").cast("bigint").alias("similarity_rank"),
    )


def _find_hubs(graph: PaymentGraph, hub_degree: int, max_hubs: int) -> SizedTable:
    """Return the hubs as `customer`, with a `hub` index in descending order of degree."""
    high_degree = graph.side(CUSTOMER).rows.where(F.col("degree") > hub_degree)
    hubs = [
        row["node"]
        for row in high_degree.orderBy(F.desc("degree"), "node").take(max_hubs)
    ]
    return SizedTable(
        create_small_df(
            high_degree.sparkSession, enumerate(hubs), f"hub int, {CUSTOMER} bigint"
        ),
        len(hubs),
        0,
    )


def _collect_merchant_hubs(graph: PaymentGraph, hubs: SizedTable) -> SizedTable:
    """Return each merchant as `node`, with its `degree` and a sorted array of its `hubs`."""
    edge_counts = (
        lookup_join(graph.edges.rows, hubs, [CUSTOMER])
        .groupBy(F.col(MERCHANT).alias("node"), "hub")
        .count()
    )
    return materialize(
        edge_counts.groupBy("node").agg(
            F.sum("count").alias("degree"),
            F.sort_array(F.collect_list("hub")).alias("hubs"),
        )
    )


def _count_shared_customers(edges: SizedTable) -> DataFrame:
    """Count the customers shared by each merchant pair a < b, given the non-hub `edges`."""
    left, right = (
        edges.select(CUSTOMER, F.col(MERCHANT).alias(endpoint)) for endpoint in "ab"
    )
    pairs = many_to_many_join(left.rows, right, [CUSTOMER]).where(
        F.col("a") < F.col("b")
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_shared"))


def _score_hub_candidates(
    merchants: SizedTable, top_k: SizedTable, k: int
) -> DataFrame:
    """Score each merchant `a`, by shared hubs only, against the representatives `b` that could enter its top `k`."""
    # Two merchants whose lowest-degree shared hub is `hub` share at most `reach` hubs.
    merchant_hubs = merchants.rows.select(
        "*", F.posexplode("hubs").alias("place", "hub")
    )
    merchant_hubs = merchant_hubs.withColumn("reach", F.col("place") + 1).withColumn(
        "hubs", F.slice("hubs", 1, "reach")
    )

    prefix_window = Window.partitionBy("hubs").orderBy("degree", "node")
    # Keep k + 1, because a merchant may be one of the representatives itself.
    lowest_degree = merchant_hubs.withColumn(
        "turn", F.row_number().over(prefix_window)
    ).where(F.col("turn") <= k + 1)
    representatives = lowest_degree.selectExpr(
        "hub", "node AS b", "degree AS b_degree", "reach AS b_reach", "hubs AS b_hubs"
    )

    thresholds = top_k.where(F.col("rank") == k).renamed(node="a", bar="similarity")
    probes = (
        lookup_join(merchant_hubs, merchants.bounding(thresholds.rows), ["node"])
        .selectExpr(
            "hub",
            "node AS a",
            "degree AS a_degree",
            "reach",
            "hubs",
            "coalesce(bar, 0) AS bar",
        )
        .where(F.col("reach") / F.col("a_degree") >= F.col("bar"))
    )
    is_candidate = (F.col("a") != F.col("b")) & (
        _jaccard(F.least("reach", "b_reach")) >= F.col("bar")
    )
    candidates = many_to_many_join(probes, materialize(representatives), ["hub"]).where(
        is_candidate
    )
    candidates = candidates.withColumn(
        "n_shared", F.array_size(F.array_intersect("hubs", "b_hubs")).cast("bigint")
    )
    candidates = candidates.select(
        "hub", "a", "b", "n_shared", _jaccard(F.col("n_shared")).alias("similarity")
    )
    # A pair is undercounted at its higher-degree hubs, and counted in full at its last shared hub.
    return _top_k_per_group(candidates, ["hub", "a"], k).drop("hub", "rank")


def _score_pairs(edges: SizedTable, merchants: SizedTable) -> DataFrame:
    """Add shared hubs to `n_shared` for the pairs from `_count_shared_customers`, and compute their similarity.

    A merchant with many pairs has many edges, so hot keys are detected on the edges and the pairs are built only once.
    """
    join_keys = edges.rows.select(
        *[F.col(MERCHANT).alias(endpoint) for endpoint in "ab"]
    )
    return (
        join_node_attributes(
            _count_shared_customers(edges),
            merchants,
            "ab",
            "degree",
            "hubs",
            keys_from=join_keys,
        )
        .withColumn(
            "n_shared",
            F.col("n_shared") + F.array_size(F.array_intersect("a_hubs", "b_hubs")),
        )
        .select("a", "b", "n_shared", _jaccard(F.col("n_shared")).alias("similarity"))
    )


def _jaccard(n_shared: Column) -> Column:
    return n_shared / (F.col("a_degree") + F.col("b_degree") - n_shared)


def _materialize_top_k(scored_pairs: DataFrame, k: int) -> SizedTable:
    return materialize(_top_k_per_group(scored_pairs, ["a"], k))


def _top_k_per_group(scored_pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    # Spark applies the limit within each task before the shuffle, so a merchant with many pairs stays cheap.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("similarity"), "b")
    )
    return scored_pairs.withColumn("rank", rank).where(F.col("rank") <= k)
