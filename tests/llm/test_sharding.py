from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysieve.functions.randomness import seeded_hash
from paysieve.llm.sharding import shuffle_into_shards, write_shards
from paysieve.sources.folders import Versions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    uses_python_udf,
)
from tests.support import assert_same_rows, get_physical_plan


def collect_ids_in_shard_order(sharded_df) -> list[int]:
    return [
        row["doc_id"]
        for row in sorted(
            sharded_df.collect(), key=lambda row: (row["shard"], row["slot"])
        )
    ]


@pytest.mark.parametrize("n_rows", [3, 16, 1_003])
def test_slots_are_contiguous_and_shard_sizes_differ_by_at_most_one(
    spark, either_scale, n_rows
):
    sharded_df = shuffle_into_shards(
        documents(spark, ["same"] * n_rows), 8, bucket_rows=10
    )
    assignments = collect_by_doc_id(sharded_df, "shard", "slot")
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(8)
        for slot in range(len(range(shard, n_rows, 8)))
    ]
    assert not uses_python_udf(sharded_df)


def test_single_bucket_matches_fisher_yates_shuffle(spark):
    step = F.col("id")
    swap_indices = (
        spark.range(60)
        .select(F.pmod(seeded_hash(7, "swap", F.lit(0).cast("bigint"), step), step + 1))
        .collect()
    )
    expected = list(range(60))
    for i, (j,) in enumerate(swap_indices):
        expected[i], expected[j] = expected[j], expected[i]
    assert (
        collect_ids_in_shard_order(
            shuffle_into_shards(documents(spark, [""] * 60), 1, seed=7)
        )
        == expected
    )


def test_multiple_buckets_match_reference_two_pass_shuffle(spark, either_scale):
    n_rows, n_buckets, id_col = 230, 23, F.col("id")
    doc_buckets = (
        spark.range(n_rows)
        .select(F.pmod(seeded_hash(7, "scatter", id_col), F.lit(n_buckets)))
        .collect()
    )
    steps_df = spark.range(n_buckets * n_rows).selectExpr(
        f"id div {n_rows} AS bucket", f"id % {n_rows} AS step"
    )
    swap_index = F.pmod(
        seeded_hash(7, "swap", F.col("bucket"), F.col("step")), F.col("step") + 1
    )
    swap_indices = {
        (bucket, i): j
        for bucket, i, j in steps_df.withColumn("drawn", swap_index).collect()
    }

    expected = []
    for bucket in range(n_buckets):
        doc_ids = [
            doc_id
            for doc_id, (doc_bucket,) in enumerate(doc_buckets)
            if doc_bucket == bucket
        ]
        for i in range(len(doc_ids)):
            j = swap_indices[bucket, i]
            doc_ids[i], doc_ids[j] = doc_ids[j], doc_ids[i]
        expected += doc_ids
    assert (
        collect_ids_in_shard_order(
            shuffle_into_shards(
                documents(spark, ["text"] * n_rows), 4, seed=7, bucket_rows=10
            )
        )
        == expected
    )


def test_order_is_well_shuffled_and_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ["some text"] * 4_000)
    sharded_df = shuffle_into_shards(docs_df, 4, bucket_rows=50)
    order = collect_ids_in_shard_order(sharded_df)
    assert order == collect_ids_in_shard_order(
        shuffle_into_shards(docs_df.repartition(5), 4, bucket_rows=50, task_bytes=2_000)
    )
    assert order != collect_ids_in_shard_order(
        shuffle_into_shards(docs_df, 4, bucket_rows=50, seed=1)
    )
    assert (np.diff(order) > 0).mean() == pytest.approx(0.5, abs=0.02)
    transition_counts = Counter(
        (doc_id // 1_000, position // 1_000) for position, doc_id in enumerate(order)
    )
    assert (
        200 < min(transition_counts.values()) and max(transition_counts.values()) < 300
    )
    assert get_physical_plan(shuffle_into_shards(docs_df, 4)).count(") Exchange") == 1


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        documents(spark, EDGE_CASE_TEXTS * 9), 3, bucket_rows=5
    )
    assert_same_rows(
        write_shards(sharded_df, Versions.at(spark, str(tmp_path))).select(
            sharded_df.columns
        ),
        sharded_df,
    )
    for shard in range(3):
        files = sorted(Path(tmp_path).glob(f"*/shards/shard={shard}/*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(33))
