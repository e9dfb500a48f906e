"""Test graph algorithms against reference solutions on small graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.graph import distances
from paysieve.graph import similarity
from paysieve.graph.components import connected_components
from paysieve.graph.embeddings import embed_nodes
from paysieve.graph.network import PaymentGraph
from paysieve.graph.similarity import find_similar_merchants
from paysieve.operators.measured import materialize
from paysieve.queries import graph
from paysieve.session import TASK_ROWS_KEY, default_settings, get_shared_folder
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.tables import read_table, create_small_df
from tests.odd_tables import write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    roc_auc,
    run_sql,
)


def write_payments(folder, payments) -> str:
    write_table(
        folder / "payments.parquet",
        [dict(zip(("customer", "merchant", "fraud"), row)) for row in payments],
    )
    return str(folder)


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """A hub with a ten-edge path, a fraud-free component, an all-fraud component, and payments with a null endpoint."""
    hub = [(f"c{i}", "hub", int(i == 0)) for i in range(60) for _ in range(1 + i % 3)]
    chain = [(f"c{59 + i + step}", f"m{i}", None) for i in range(5) for step in (0, 1)]
    isolated = [
        ("", "", 0),
        ("", "hub ", 2),
        ("hub", "bad", 1),
        ("hub", "bad", 1),
        (None, "hub", 1),
        ("c64", None, 1),
    ]
    return write_payments(tmp_path_factory.mktemp("shapes"), hub + chain + isolated)


@pytest.fixture(scope="module")
def wheel_dir(tmp_path_factory):
    """Thousands of merchants with one repeat customer each, linked only by a hub making a third of all payments."""
    payments = [
        (customer, f"m{i}", 0)
        for i in range(5000)
        for customer in ("hub", f"c{i}", f"c{i}")
    ]
    return write_payments(tmp_path_factory.mktemp("wheel"), payments)


class ReferenceGraph:
    """In-memory reference implementation of the payment graph."""

    def __init__(self, data_dir: str):
        self.weights = defaultdict(Counter)
        self.labels = defaultdict(list)
        sql = "SELECT customer, merchant, fraud FROM payments WHERE customer IS NOT NULL AND merchant IS NOT NULL"
        for customer, merchant, fraud in run_sql(data_dir, sql).fetchall():
            edge = ("customer", customer), ("merchant", merchant)
            for node, neighbour in (edge, edge[::-1]):
                self.weights[node][neighbour] += 1
                self.labels[node] += [] if fraud is None else [fraud == 1]
        self.nodes = sorted(self.weights)

    def walk_matrix(self) -> np.ndarray:
        weights = np.array(
            [[self.weights[a][b] for b in self.nodes] for a in self.nodes], dtype=float
        )
        return weights / weights.sum(axis=1, keepdims=True)

    def hops(self, sources, within=None) -> dict:
        hops = dict.fromkeys(sources, 0)
        queue = list(sources)
        for node in queue:
            for neighbour in self.weights[node]:
                if neighbour not in hops and (within is None or neighbour in within):
                    hops[neighbour] = hops[node] + 1
                    queue.append(neighbour)
        return hops

    def modularity_and_gains(self, community: dict) -> tuple[float, float]:
        """Return the modularity of a community assignment and the sum of each community's best single-merge gain."""
        total_weight = sum(neighbours.total() for neighbours in self.weights.values())
        edge_fractions = Counter()
        volumes = Counter()
        best_gains = Counter()
        for node, neighbours in self.weights.items():
            for neighbour, weight in neighbours.items():
                edge_fractions[community[node], community[neighbour]] += (
                    weight / total_weight
                )
                volumes[community[node]] += weight / total_weight
        for (a, b), fraction in edge_fractions.items():
            if a != b:
                best_gains[a] = max(
                    best_gains[a], 2 * (fraction - volumes[a] * volumes[b])
                )
        return (
            sum(edge_fractions[a, a] - volume**2 for a, volume in volumes.items()),
            best_gains.total(),
        )


def test_pagerank_matches_exact_solution(spark, shapes_dir):
    reference = ReferenceGraph(shapes_dir)
    n = len(reference.nodes)
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * reference.walk_matrix().T, np.full(n, 0.15 / n)
    )
    ranks = records(graph.graph_pagerank(spark, shapes_dir))
    assert_same_rows(
        ranks,
        [(*node, rank) for node, rank in zip(reference.nodes, exact)],
        rel_tol=1e-3,
        abs_tol=0,
    )
    assert sum(rank for _, _, rank in ranks) == pytest.approx(1, abs=1e-12)


def test_risk_propagation_is_accurate_far_from_fraud(spark, at_scale, shapes_dir):
    reference = ReferenceGraph(shapes_dir)
    fraud_rates = np.array(
        [np.mean(reference.labels[node] or [0]) for node in reference.nodes]
    )
    exact = np.linalg.solve(
        np.eye(len(fraud_rates)) - 0.85 * reference.walk_matrix(), 0.15 * fraud_rates
    )
    expected = [
        (*node, rate, risk)
        for node, rate, risk in zip(reference.nodes, fraud_rates, exact)
    ]
    assert_same_rows(
        graph.fraud_risk_propagation(spark, shapes_dir),
        expected,
        rel_tol=1e-2,
        abs_tol=0,
    )


def test_hops_match_reference_bfs(spark, either_scale, shapes_dir, monkeypatch):
    monkeypatch.setattr(distances, "_MAX_LAYERS", 5)
    reference = ReferenceGraph(shapes_dir)
    hops = reference.hops(
        [
            node
            for node in reference.nodes
            if node[0] == "customer" and any(reference.labels[node])
        ]
    )
    assert_same_rows(
        graph.hops_to_fraud(spark, shapes_dir),
        [(*node, hops.get(node)) for node in reference.nodes],
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(999)]
        + [(1000, i) for i in range(1001, 2000)]
        + [(2000, 2000)]
    )
    components = defaultdict(list)
    for node, component_id in records(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    ):
        components[component_id].append(node)
    assert sorted(components.values()) == [
        list(range(1000)),
        list(range(1000, 2000)),
        [2000],
    ]


def test_fraud_rings_match_sql_without_broadcast_joins(spark, at_scale, odd_dir):
    assert_matches_sql(
        graph.fraud_rings(spark, odd_dir), odd_dir, graph.FRAUD_RINGS_SQL
    )


@pytest.mark.parametrize("tables", ["small_dir", "shapes_dir", "wheel_dir"])
def test_communities_are_connected_and_near_local_optimum(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    reference = ReferenceGraph(data_dir)
    community = {
        row[:2]: row[2]
        for row in records(graph.graph_communities(spark, data_dir, str(tmp_path)))
    }
    assert sorted(community) == reference.nodes
    for community_id in set(community.values()):
        members = {node for node in reference.nodes if community[node] == community_id}
        assert reference.hops([min(members)], within=members).keys() == members

    def get_top_merchant(node):
        return (
            node
            if node[0] == "merchant"
            else min(reference.weights[node].items(), key=lambda e: (-e[1], e[0]))[0]
        )

    modularity, gains = reference.modularity_and_gains(community)
    assert (
        modularity
        >= reference.modularity_and_gains(
            {node: get_top_merchant(node) for node in reference.nodes}
        )[0]
    )
    assert gains <= 0.005
    summary_df = Versions.at(spark, str(tmp_path)).current().read("summary")
    assert_same_rows(summary_df, [(len(set(community.values())), modularity)])


@pytest.mark.parametrize("hub_degree, max_hubs", [(0, 1000), (5, 1000), (5, 2)])
def test_similar_merchants_are_independent_of_hub_settings(
    spark, tmp_path, hub_degree, max_hubs
):
    rng = random.Random(3)
    degrees = [150, 150, 120, 70, 70, 30, 8] + [rng.randrange(1, 4) for _ in range(120)]
    payments = [
        (f"c{i}", f"m{m}", 0)
        for i, degree in enumerate(degrees)
        for m in rng.sample(range(150), degree)
    ]
    data_dir = write_payments(tmp_path, payments)
    similar_df = find_similar_merchants(
        PaymentGraph.of(read_table(spark, data_dir, "payments")),
        10,
        hub_degree,
        max_hubs,
    )
    assert_matches_sql(similar_df, data_dir, graph.SIMILAR_MERCHANTS_SQL)


def test_similarity_materializes_only_top_pairs_with_half_overlapping_hubs(
    spark, tmp_path, monkeypatch
):
    rng, materialized = random.Random(5), []
    payments = [
        (f"c{i}", f"m{m}", 0) for i in range(24) for m in rng.sample(range(400), 200)
    ]
    data_dir = write_payments(tmp_path, payments)
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    with default_settings(spark, {TASK_ROWS_KEY: "20000"}):
        assert_matches_sql(
            graph.merchant_similarity(spark, data_dir),
            data_dir,
            graph.SIMILAR_MERCHANTS_SQL,
        )
    assert max(table.n_rows for table in materialized) <= len(payments)


def test_similarity_materializes_only_top_pairs_when_max_hubs_is_exceeded(
    spark, tmp_path, monkeypatch
):
    rng, materialized = random.Random(6), []
    payments = [
        (f"c{i}", f"m{m}", 0) for i in range(24) for m in rng.sample(range(400), 200)
    ]
    data_dir = write_payments(tmp_path, payments)
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    similar_df = find_similar_merchants(
        PaymentGraph.of(read_table(spark, data_dir, "payments")), max_hubs=2
    )
    assert_matches_sql(similar_df, data_dir, graph.SIMILAR_MERCHANTS_SQL)
    assert max(table.n_rows for table in materialized) <= len(payments)


def test_iterative_algorithm_retains_only_latest_checkpoints(spark, shapes_dir):
    get_shared_folder(spark)
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    before = set(checkpoint_dir.glob("rdd-*"))
    ranks_df = graph.graph_pagerank(spark, shapes_dir)
    assert (
        0 < len(set(checkpoint_dir.glob("rdd-*")) - before) <= 8
        and not ranks_df.isEmpty()
    )


def test_embeddings_predict_held_out_edges(spark, data_dir):
    payments_df = read_table(spark, data_dir, "payments")
    is_holdout = F.xxhash64("customer", "merchant") % 10 == 0
    rows = embed_nodes(PaymentGraph.of(payments_df.where(~is_holdout))).collect()
    vectors = {
        (node_type, node_id): np.array(vector) for node_type, node_id, vector in rows
    }
    holdout = [
        (("customer", c), ("merchant", m))
        for c, m in records(payments_df.where(is_holdout)["customer", "merchant"])
    ]
    holdout = [edge for edge in holdout if all(node in vectors for node in edge)]
    merchants = sorted(node for node in vectors if node[0] == "merchant")
    random_pairs = zip(
        [customer for customer, _ in holdout],
        random.Random(4).choices(merchants, k=len(holdout)),
    )
    cosines = [
        vectors[customer] @ vectors[merchant]
        for customer, merchant in [*holdout, *random_pairs]
    ]
    assert roc_auc([1] * len(holdout) + [0] * len(holdout), cosines) > 0.85


def test_every_node_has_unit_norm_embedding(spark, shapes_dir):
    norms = [
        (*row[:2], float(np.linalg.norm(row[2])))
        for row in graph.node_embeddings(spark, shapes_dir).collect()
    ]
    assert_same_rows(norms, [(*node, 1.0) for node in ReferenceGraph(shapes_dir).nodes])


@pytest.mark.parametrize(
    "query",
    [
        graph.graph_pagerank,
        graph.fraud_rings,
        graph.hops_to_fraud,
        graph.graph_communities,
        graph.merchant_similarity,
    ],
)
def test_empty_graph_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_payments(tmp_path, [(None, "m", 1)])).isEmpty()
