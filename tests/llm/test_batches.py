import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import batches
from paysieve.llm.words import TokenizedTexts
from paysieve.session import default_settings
from tests.llm.support import documents, split_words


@settings(deadline=None)
@given(st.lists(st.text("aA\x00é \n\x1f", max_size=40), min_size=2, max_size=6))
def test_tokenizes_sliced_array_without_hash_collisions(texts):
    words = TokenizedTexts.of(pa.array(texts).slice(1))
    expected = [word.encode() for text in texts[1:] for word in split_words(text)]
    assert (
        words.as_array().to_pylist()
        == words.tidied().as_array().to_pylist()
        == expected
    )
    assert words.counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark, monkeypatch):
    monkeypatch.setattr(batches, "GROUP_BYTES", 200)
    run_bounds = batches.run_bounds

    def compute_group_sizes(batch):
        bounds = run_bounds(batch["key"].to_numpy())
        batch_sizes = np.full(len(bounds) - 1, len(batch))
        yield pa.record_batch(
            {
                "key": batch["key"].take(bounds[:-1]),
                "n": np.diff(bounds),
                "in_call": batch_sizes,
            }
        )

    df = spark.range(900).selectExpr("CAST(floor(sqrt(id)) AS bigint) AS key")
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = batches.map_groups(
            df,
            ["key"],
            compute_group_sizes,
            "key bigint, n bigint, in_call bigint",
            n_tasks=2,
        ).collect()
    assert sorted((key, n) for key, n, _ in result) == [
        (key, 2 * key + 1) for key in range(30)
    ]
    assert max(batch_size for *_, batch_size in result) <= 25 + 59


def test_spark_sends_long_texts_in_small_arrow_batches(spark):
    def measure_buffer_size(texts):
        yield pa.record_batch({"n_bytes": [texts.get_total_buffer_size()]})

    df = spark.range(30, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 1000000)) AS text"
    )
    assert (
        max(
            n_bytes
            for (n_bytes,) in batches.map_text_batches(
                df, measure_buffer_size, "n_bytes bigint"
            ).collect()
        )
        < 10_000_000
    )


def test_map_text_batches_respects_byte_limit(spark):
    def count_rows(texts):
        yield pa.record_batch({"n": [len(texts)]})

    counts = batches.map_text_batches(
        documents(spark, ["x" * 10] * 95, 1), count_rows, "n bigint", text_bytes=100
    ).collect()
    assert [n for (n,) in counts] == [10] * 9 + [5]
