"""Test that Bloom filtering keeps unaffected rows out of refresh joins."""

from pyspark.sql import functions as F

from paysieve.graph.refresh import refresh_graph
from paysieve.operators.measured import materialize
from paysieve.operators.sieve import BloomFilter
from paysieve.session import BROADCAST_BYTES_KEY, default_settings
from tests.support import count_shuffled_and_written_rows, generate_payments, records


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, either_scale
):
    df = spark.range(3_000).selectExpr("nullif(id, 1) AS key")
    lookup_table = materialize(spark.range(0, 3_000, 10).selectExpr("int(id) AS key"))
    candidates_df, unmatched_df = BloomFilter(lookup_table, ["key"]).split(df)
    assert records(candidates_df.union(unmatched_df)) == records(df)
    assert unmatched_df.where("key % 10 = 0").isEmpty()


def test_refresh_does_not_shuffle_history_when_changes_exceed_broadcast_threshold(
    spark, tmp_path
):
    history_df = generate_payments(spark, 20_000).withColumn(
        "customer", F.col("row_id").cast("string")
    )
    changes = []
    feed_df = history_df.where("row_id < 200").withColumn("step", F.col("step") + 1)
    feed_df = feed_df.selectExpr(
        "*", "row_id AS message_id", "timestamp_seconds(row_id) AS sent_at"
    )
    verdicts_df = feed_df.selectExpr(
        "row_id",
        "1 - fraud AS fraud",
        "message_id AS verdict_id",
        "sent_at AS decided_at",
    )
    refresh_graph(history_df, feed_df.limit(0), verdicts_df.limit(0), str(tmp_path))

    def run_refresh():
        changes.extend(
            records(
                refresh_graph(history_df, feed_df, verdicts_df, str(tmp_path))[
                    "customer", "action"
                ]
            )
        )

    with default_settings(
        spark,
        {BROADCAST_BYTES_KEY: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        row_counts = count_shuffled_and_written_rows(spark, run_refresh)
    assert changes == sorted((str(row_id), "updated") for row_id in range(200))
    assert row_counts.shuffled < 10_000
