"""Query tests on six synthetic payments, with expected values computed by hand rather than by SQL."""

from datetime import date, timedelta

import pytest

from paysieve.queries import features, graph, imbalance, profiling, streams, updates
from paysieve.roles import PAYMENT_COLUMNS
from paysieve.sources.folders import Versions
from tests.odd_tables import NAN, START, write_table
from tests.support import assert_same_rows, records

COLUMNS = ("row_id", "step", "customer", "merchant", "category", "amount", "fraud")
PAYMENTS = [
    (1, 0, "ann", "bar", "food", 10.0, 0),
    (2, 0, "ann", "gym", "food", 30.0, 0),
    (3, 1, "bob", "bar", None, 10.0, 1),
    (4, 2, "bob", "bar", "nan", NAN, 0),
    (5, 2, "cy", "gym", "toys", 30.0, None),
    (6, None, None, "bar", "food", None, 1),
]
# (message_id, day sent, payment). Message 11 is superseded by 10, which was sent later, and 12 is delivered twice.
MESSAGES = [
    (10, 1, (7, 3, "dee", "bar", "pets", 40.0, 1)),
    (11, 0, (7, 2, "dee", "bar", "pets", NAN, 0)),
    (12, 0, (5, 3, "ann", "gym", None, 20.0, 0)),
    (12, 0, (5, 3, "ann", "gym", None, 20.0, 0)),
]
# (verdict_id, day decided, row_id, fraud)
VERDICTS = [
    (20, 15, 7, 0),
    (21, 2, 5, 1),
    (22, 3, 5, None),
    (23, 1, 1, 1),
    (24, 1, 1, 0),
    (25, 1, 3, 0),
    (26, 1, 9, 1),
]

DAY = [date(2024, 7, 1), date(2024, 7, 2)]

# Maps each query to (row filter, columns to compare or "*" for all, expected rows).
CASES = {
    imbalance.split_sizes: (
        "strategy = 'none'",
        "split fraud n_rows n_split",
        [("train", 0, 2, 4), ("train", 1, 2, 4), ("test", 0, 1, 1), ("test", 1, 0, 1)],
    ),
    profiling.distinct_counts: (
        "n_distinct > 0",
        "*",
        [
            ("step", 3),
            ("customer", 3),
            ("merchant", 2),
            ("category", 3),
            ("amount", 2),
            ("fraud", 2),
        ],
    ),
    imbalance.imbalance_by_segment: (
        "column_name = 'category'",
        "*",
        [
            ("category", "food", 3, 2, 1, 100 / 3, 2),
            ("category", "nan", 2, 1, 1, 50.0, 1),
        ],
    ),
    imbalance.imbalance_by_step: (
        "true",
        "*",
        [(0, 2, 0, 0, 2, 2, 0, 2), (1, 0, 1, 0, 0, 2, 1, 2), (2, 1, 0, 1, 1, 3, 1, 3)],
    ),
    imbalance.amount_profile_by_class: (
        "category = 'food'",
        "*",
        [("food", 0, 2, 0, 20.0, 20.0, 10.0), ("food", 1, 0, 1, None, None, None)],
    ),
    profiling.feed_drift_report: (
        "column_name = 'category' AND value != 'toys'",
        "value n_history n_feed history_pct feed_pct status",
        [
            ("food", 3, 0, 50.0, 0.0, "gone"),
            ("nan", 2, 1, 100 / 3, 50.0, "known"),
            ("pets", 0, 1, 0.0, 50.0, "new"),
        ],
    ),
    graph.graph_node_stats: (
        "node_id IN ('ann', 'bob', 'cy', 'bar')",
        "node_id degree n_payments n_fraud fraud_share n_risky_neighbours",
        [
            ("ann", 2, 2, 0, 0.0, 1),
            ("bob", 1, 2, 1, 0.5, 0),
            ("cy", 1, 1, 0, None, 0),
            ("bar", 2, 3, 1, 1 / 3, 0),
        ],
    ),
    graph.graph_features: (
        "row_id > 1",
        "*",
        [
            (2, 0, 0, None, None, 0),
            (3, 0, 1, None, 0.0, 1),
            (4, 1, 2, 1.0, 0.5, 0),
            (5, 0, 1, None, 0.0, None),
        ],
    ),
    graph.merchant_similarity: (
        "true",
        "*",
        [("bar", "gym", 1, 1 / 3, 1), ("gym", "bar", 1, 1 / 3, 1)],
    ),
    graph.refresh_graph: (
        "true",
        "*",
        [
            ("ann", "gym", "updated", 2, 1, 50.0, 0, 3),
            ("bob", "bar", "updated", 2, 0, 10.0, 1, 2),
            ("cy", "gym", "deleted", None, None, None, None, None),
            ("dee", "bar", "inserted", 1, 0, 40.0, 3, 3),
        ],
    ),
    updates.upsert_feed: (
        "row_id IN (4, 5, 7)",
        "row_id action message_id category amount",
        [
            (4, "kept", None, "nan", None),
            (5, "updated", 12, None, 20.0),
            (7, "inserted", 10, "pets", 40.0),
        ],
    ),
    updates.merge_late_labels: (
        "row_id NOT IN (4, 6)",
        "*",
        [
            (1, 0, 0, 24, "confirmed"),
            (2, 0, 0, None, "kept"),
            (3, 1, 0, 25, "changed"),
            (5, None, 1, 21, "filled"),
        ],
    ),
    streams.stream_stage_feed: (
        "true",
        "row_id message_id n_messages amount",
        [(5, 12, 1, 20.0), (7, 10, 2, 40.0)],
    ),
    streams.stream_class_balance: ("true", "*", [(3, 1, 1, 0, 1)]),
    streams.stream_null_counts: (
        "column_name IN ('age', 'category', 'amount')",
        "*",
        [
            (DAY[0], "age", 2, 2),
            (DAY[0], "amount", 1, 2),
            (DAY[0], "category", 1, 2),
            (DAY[1], "age", 1, 1),
        ],
    ),
    streams.stream_amount_drift: (
        "window_start NOT BETWEEN '2024-06-26' AND '2024-06-30'",
        "*",
        [
            (date(2024, 6, 25), 1, 0.0, 0.0),
            (DAY[0], 2, 1.0, 1.0),
            (DAY[1], 1, 2.0, 0.0),
        ],
    ),
    streams.stream_unseen_values: ("true", "*", [("category", "pets", 2, 11)]),
    # The imputed amounts are 10, 30, 10, 10 and 10, with a mean of 14 and a standard deviation of 8.
    streams.stream_transform: (
        "true",
        "message_id status category amount",
        [(10, "unseen", None, None), (11, "unseen", None, None), (12, "ok", 0, 0.75)],
    ),
    streams.stream_label_join: (
        "true",
        "message_id verdict_id amount fraud",
        [(10, 20, 40.0, 0), (12, 21, 20.0, 1)],
    ),
}


@pytest.fixture(scope="module")
def six_payments(tmp_path_factory) -> str:
    def make_payment(values: tuple) -> dict:
        return dict.fromkeys(("row_id", *PAYMENT_COLUMNS)) | dict(zip(COLUMNS, values))

    feed = [
        {"message_id": i, "sent_at": START + timedelta(day), **make_payment(values)}
        for i, day, values in MESSAGES
    ]
    verdicts = [
        {
            "verdict_id": i,
            "row_id": row_id,
            "fraud": fraud,
            "decided_at": START + timedelta(day),
        }
        for i, day, row_id, fraud in VERDICTS
    ]
    folder = tmp_path_factory.mktemp("six")
    write_table(folder / "payments.parquet", list(map(make_payment, PAYMENTS)))
    write_table(folder / "payment_feed.parquet", feed)
    write_table(folder / "fraud_verdicts.parquet", verdicts)
    return str(folder)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, six_payments, query):
    condition, columns, expected = CASES[query]
    assert_same_rows(
        query(spark, six_payments).where(condition).select(columns.split()), expected
    )


def test_graph_export_writes_node_files_and_quarantines_incomplete_payments(
    spark, six_payments, tmp_path
):
    graph.graph_export(spark, six_payments, str(tmp_path))
    version = Versions.at(spark, str(tmp_path)).current()
    customers_df, merchants_df = (
        spark.read.csv((version / name).path, header=True)
        for name in ("customers", "merchants")
    )
    assert customers_df.columns == ["customer", "degree", "n_payments", "n_fraud"]
    assert records(customers_df) == [
        ("ann", "2", "2", "0"),
        ("bob", "1", "2", "1"),
        ("cy", "1", "1", "0"),
    ]
    assert records(merchants_df) == [("bar", "2", "3", "1"), ("gym", "2", "2", "0")]
    assert records(version.read("incomplete_payments")[["row_id"]]) == [(6,)]


def test_encode_identifiers_saves_both_vocabularies(spark, six_payments, tmp_path):
    encoded_df = features.encode_identifiers(spark, six_payments, str(tmp_path))
    assert records(encoded_df) == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 1, 0),
        (4, 1, 0),
        (5, 2, 1),
        (6, 3, 0),
    ]
    vocabularies = {"customer": ["ann", "bob", "cy", "nan"], "merchant": ["bar", "gym"]}
    expected = [
        (column, value, code)
        for column in vocabularies
        for code, value in enumerate(vocabularies[column])
    ]
    assert (
        records(Versions.at(spark, str(tmp_path)).current().read("vocabulary"))
        == expected
    )
