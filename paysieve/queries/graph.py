"""Queries on the bipartite customer-merchant graph. Payments with a null customer or merchant are excluded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.graph import components, diffusion, refresh, statistics
from paysieve.graph.communities import find_communities
from paysieve.graph.distances import compute_hop_distances
from paysieve.graph.embeddings import embed_nodes
from paysieve.graph.export import export_graph
from paysieve.graph.network import PaymentGraph
from paysieve.graph.similarity import find_similar_merchants
from paysieve.queries.updates import UP_TO_DATE_PAYMENTS_SQL
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table, create_small_df

log = logging.getLogger(__name__)

_LINKED_PAYMENTS_SQL = (
    "SELECT * FROM payments WHERE customer IS NOT NULL AND merchant IS NOT NULL"
)

# One row per payment and direction.
_DIRECTED_EDGES_SQL = f"""
SELECT 'customer' AS node_type, customer AS node_id, 'merchant' AS to_type, merchant AS to_id, fraud
FROM ({_LINKED_PAYMENTS_SQL})
UNION ALL SELECT 'merchant', merchant, 'customer', customer, fraud FROM ({_LINKED_PAYMENTS_SQL})
"""


def _load_graph(spark: SparkSession, data_dir: str) -> PaymentGraph:
    return PaymentGraph.of(read_table(spark, data_dir, "payments"))


def graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish node and edge files for bulk loading into a graph database, and return the written edges."""
    return export_graph(read_table(spark, data_dir, "payments"), output)


def edges_sql(payments_sql: str) -> str:
    """Build a query that aggregates the payments returned by `payments_sql` into edges."""
    return f"""
    SELECT customer, merchant, count(*) AS n_payments, count(*) FILTER (fraud = 1) AS n_fraud,
           round(sum(amount) FILTER (NOT isnan(amount)), 4) AS total_amount,
           min(step) AS first_step, max(step) AS last_step
    FROM ({payments_sql}) WHERE customer IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL
    """


EDGES_SQL = edges_sql("FROM payments")


def refresh_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed and verdicts into the stored graph, and return the edge changes to apply to a graph database."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("payments", "payment_feed", "fraud_verdicts")
    ]
    return refresh.refresh_graph(*tables, output)


EDGE_CHANGES_SQL = f"""
SELECT customer, merchant,
       CASE WHEN o.n_payments IS NULL THEN 'inserted' WHEN n.n_payments IS NULL THEN 'deleted' ELSE 'updated' END
       AS action, n.* EXCLUDE (customer, merchant)
FROM ({EDGES_SQL}) o FULL JOIN ({edges_sql(UP_TO_DATE_PAYMENTS_SQL)}) n USING (customer, merchant)
WHERE (o.n_payments, o.n_fraud, o.total_amount, o.first_step, o.last_step)
      IS DISTINCT FROM (n.n_payments, n.n_fraud, n.total_amount, n.first_step, n.last_step)
"""


def graph_node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree, fraud rate and number of risky neighbours of each customer and merchant."""
    return statistics.compute_node_stats(read_table(spark, data_dir, "payments"))


NODE_STATS_SQL = f"""
WITH arcs AS ({_DIRECTED_EDGES_SQL})
SELECT node_type, node_id, count(DISTINCT to_id) AS degree, count(*) AS n_payments,
       count(*) FILTER (fraud = 1) AS n_fraud, n_fraud / nullif(count(fraud), 0) AS fraud_share,
       count(DISTINCT to_id) FILTER (is_risky) AS n_risky_neighbours
FROM (
    SELECT *, EXISTS (FROM arcs b WHERE b.fraud = 1 AND b.node_type = a.to_type AND b.node_id = a.to_id
                      AND b.to_id <> a.node_id) AS is_risky
    FROM arcs a
) GROUP BY 1, 2
"""


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time customer and merchant degree and fraud rate to each payment, using only earlier days."""
    return statistics.add_point_in_time_features(
        read_table(spark, data_dir, "payments")
    )


FEATURES_BEFORE_DAY_SQL = f"""
SELECT row_id, count(DISTINCT merchant) OVER c AS customer_degree, count(DISTINCT customer) OVER m AS merchant_degree,
       avg((fraud = 1)::INT) OVER c AS customer_fraud_share, avg((fraud = 1)::INT) OVER m AS merchant_fraud_share, fraud
FROM ({_LINKED_PAYMENTS_SQL}) WHERE step IS NOT NULL
WINDOW c AS (PARTITION BY customer ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY merchant ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def merchant_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each merchant's top ten matches by Jaccard similarity of customers, to show where fraud may spread."""
    return find_similar_merchants(_load_graph(spark, data_dir))


SIMILAR_MERCHANTS_SQL = f"""
WITH edges AS (
    SELECT customer, merchant, count(*) OVER (PARTITION BY merchant) AS size FROM ({_LINKED_PAYMENTS_SQL}) GROUP BY 1, 2
), pairs AS (
    SELECT a.merchant, b.merchant AS other_merchant, count(*) AS n_shared,
           n_shared / (max(a.size) + max(b.size) - n_shared) AS similarity
    FROM edges a JOIN edges b ON a.customer = b.customer AND a.merchant <> b.merchant GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY similarity DESC, other_merchant) AS similarity_rank
FROM pairs QUALIFY similarity_rank <= 10
"""


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each customer and merchant, with edges weighted by payment count."""
    return diffusion.pagerank(_load_graph(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score for each customer and merchant by propagating known fraud through the graph."""
    return diffusion.compute_fraud_risk(_load_graph(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of customers and merchants linked by fraudulent payments."""
    return components.find_fraud_rings(read_table(spark, data_dir, "payments"))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE arcs AS (FROM ({_DIRECTED_EDGES_SQL}) WHERE fraud = 1), reached AS (
    SELECT node_type, node_id, node_id AS origin FROM arcs WHERE node_type = 'customer'
    UNION SELECT to_type, to_id, origin FROM reached JOIN arcs USING (node_type, node_id)
          WHERE to_type = 'merchant' OR origin < to_id
)
SELECT node_type, node_id, ring_id, count(*) FILTER (node_type = 'customer') OVER ring AS n_customers,
       count(*) FILTER (node_type = 'merchant') OVER ring AS n_merchants, (sum(n) OVER ring // 2)::BIGINT AS n_payments
FROM (SELECT node_type, node_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
JOIN (SELECT node_type, node_id, count(*) AS n FROM arcs GROUP BY ALL) USING (node_type, node_id)
WINDOW ring AS (PARTITION BY ring_id)
"""


def hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each customer and merchant to the nearest customer with a fraudulent payment."""
    return compute_hop_distances(_load_graph(spark, data_dir), F.col("n_fraud") > 0)


def graph_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run community detection, publish the `members` and a `summary` with the modularity, and return `members`."""
    communities = find_communities(_load_graph(spark, data_dir))
    log.info(
        "Found %d communities with a modularity of %.4f",
        communities.n_communities,
        communities.modularity,
    )
    summary = create_small_df(
        spark,
        [(communities.n_communities, communities.modularity)],
        "n_communities bigint, modularity double",
    )
    with Versions.at(spark, output, "communities").publish() as version:
        return version.write_all(members=communities.members, summary=summary)[
            "members"
        ]


def node_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each customer and merchant as a 32-dimensional unit vector. Close vectors mean similar neighbourhoods."""
    return embed_nodes(_load_graph(spark, data_dir))
