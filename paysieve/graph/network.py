"""Build the customer-merchant graph and pass messages along its edges."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import CachedLookupJoin, lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_partitioned
from paysieve.operators.running import add_row_number

CUSTOMER, MERCHANT = "customer", "merchant"
NODE_TYPES = (CUSTOMER, MERCHANT)
OPPOSITE_NODE_TYPE = {CUSTOMER: MERCHANT, MERCHANT: CUSTOMER}


def has_both_endpoints() -> Column:
    """Whether a payment has a customer and a merchant, and so belongs in the graph. Neither is ever imputed."""
    return F.isnotnull(CUSTOMER) & F.isnotnull(MERCHANT)


def aggregate_edges(payments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate payments per customer-merchant pair into n_payments, n_fraud, n_labelled and `extra_aggs`."""
    return (
        payments.where(has_both_endpoints())
        .groupBy(*NODE_TYPES)
        .agg(
            F.count("*").alias("n_payments"),
            F.count_if(F.col("fraud") == 1).alias("n_fraud"),
            F.count("fraud").alias("n_labelled"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
    )


def aggregate_nodes(
    edges: DataFrame, node_types: Iterable[str] = NODE_TYPES, /, **extra_aggs: Column
) -> DataFrame:
    """Roll up the output of `aggregate_edges` per node of `node_types`: degree, summed counts and `extra_aggs`."""
    endpoints = edges.unpivot(
        [name for name in edges.columns if name not in NODE_TYPES],
        list(node_types),
        "node_type",
        "node_id",
    )
    return endpoints.groupBy("node_type", "node_id").agg(
        F.count("*").alias("degree"),
        *[F.sum(name).alias(name) for name in ("n_payments", "n_fraud", "n_labelled")],
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )


def materialize_nodes(nodes: DataFrame, **totals: Column) -> SizedTable:
    """Materialize a table keyed by node_type and node_id. The merchant partition is often small enough to broadcast."""
    return materialize_partitioned(nodes, "node_type", NODE_TYPES, **totals)


def join_endpoint_attributes(
    edges: DataFrame | CachedLookupJoin,
    nodes: SizedTable,
    *columns: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `customer_<column>` and `merchant_<column>` from a result of `materialize_nodes`.

    To join the same edges to several node tables in turn, pass them as a `CachedLookupJoin` keyed on the customer.
    For `keys_from`, see `lookup_join`.
    """

    def select_attributes(node_type: str) -> SizedTable:
        renamed = [F.col(name).alias(f"{node_type}_{name}") for name in columns]
        return nodes.part("node_type", node_type).select(
            F.col("node_id").alias(node_type), *renamed
        )

    if isinstance(edges, CachedLookupJoin):
        joined = edges.join(select_attributes(CUSTOMER), "left")
        edges = edges.rows
    else:
        joined = lookup_join(
            edges, select_attributes(CUSTOMER), [CUSTOMER], keys_from=keys_from
        )
    return lookup_join(
        joined,
        select_attributes(MERCHANT),
        [MERCHANT],
        keys_from=edges if keys_from is None else keys_from,
    )


def neighbour_column(column: str) -> Column:
    """Return the opposite endpoint's `column` from `join_endpoint_attributes`, for use inside `aggregate_nodes`."""
    is_customer = F.col("node_type") == CUSTOMER
    return F.when(is_customer, F.col(f"{MERCHANT}_{column}")).otherwise(
        F.col(f"{CUSTOMER}_{column}")
    )


def join_node_attributes(
    df: DataFrame,
    nodes: SizedTable,
    endpoints: Iterable[str],
    *columns: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """For each node index column in `endpoints`, add `<endpoint>_<column>` from a table keyed by `node`."""
    joined = df
    for endpoint in endpoints:
        attributes = nodes.renamed(
            **{endpoint: "node"}, **{f"{endpoint}_{name}": name for name in columns}
        )
        joined = lookup_join(
            joined,
            attributes,
            [endpoint],
            keys_from=df if keys_from is None else keys_from,
        )
    return joined


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged, and with columns `a` and `b` swapped."""
    directions = [
        F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(*directions)), *pairs.drop("a", "b").columns)


@dataclass(frozen=True)
class PaymentGraph:
    """The graph with integer node indices, for iterative algorithms.

    Attributes:
        nodes: the columns of `aggregate_nodes`, plus the index `node`: even for customers, odd for merchants, and
            increasing with node_id within each node type.
        edges: the node indices of the `customer` and the `merchant`, and their payment count as `weight`.
    """

    nodes: SizedTable
    edges: SizedTable

    @classmethod
    def of(cls, payments: DataFrame) -> PaymentGraph:
        edge_counts = materialize(aggregate_edges(payments)).rows
        node_counts = materialize(aggregate_nodes(edge_counts))
        numbered = add_row_number(
            node_counts.rows,
            "node",
            by=["node_type"],
            order=["node_id"],
            n_rows=node_counts.n_rows,
        )
        node_index = 2 * F.col("node") + (F.col("node_type") == MERCHANT).cast("bigint")
        nodes = materialize_nodes(
            numbered.withColumn("node", node_index), total_weight=F.sum("n_payments")
        )
        edges = join_endpoint_attributes(edge_counts, nodes, "node").select(
            *[F.col(f"{node_type}_node").alias(node_type) for node_type in NODE_TYPES],
            F.col("n_payments").alias("weight"),
        )
        return cls(nodes, materialize(edges))

    def side(self, node_type: str) -> SizedTable:
        """Return the nodes of one type: customers or merchants."""
        return self.nodes.part("node_type", node_type)

    def with_names(self, results: DataFrame) -> DataFrame:
        """Left-join the nodes to `results`, a narrow table with at most one row per `node`."""
        return lookup_join(self.nodes.rows, self.nodes.bounding(results), ["node"])

    @contextmanager
    def sender(self) -> Iterator[Callable[[str, SizedTable], DataFrame]]:
        """Yield `send(node_type, values)`, which sends each row of `values` to all neighbours of its `node`.

        The result has one row per edge: the receiving `node`, the edge's `weight` and the sender's other columns.
        High-degree nodes are spread over many tasks, and the edges are shuffled at most once per node type.
        """
        with ExitStack() as exit_stack:

            @cache
            def get_edge_join(node_type: str) -> CachedLookupJoin:
                return exit_stack.enter_context(
                    CachedLookupJoin(self.edges, [node_type])
                )

            def send(node_type: str, values: SizedTable) -> DataFrame:
                senders = values.bounding(
                    values.rows.withColumnRenamed("node", node_type)
                )
                if senders.is_small:
                    # Co-locating each customer's edges maximizes partial aggregation of per-node sums before the shuffle.
                    messages = lookup_join(
                        get_edge_join(CUSTOMER).rows, senders, [node_type], "inner"
                    )
                else:
                    messages = get_edge_join(node_type).join(senders)
                return messages.drop(node_type).withColumnRenamed(
                    OPPOSITE_NODE_TYPE[node_type], "node"
                )

            yield send
