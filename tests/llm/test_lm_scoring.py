import math
import random

import pytest
from pyspark.sql import functions as F

from paysieve.llm import events
from paysieve.llm.lm_scoring import score_documents
from paysieve.session import BROADCAST_BYTES_KEY, default_settings
from tests.llm.brute_force import PpmModel, compute_token_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def train_and_score(spark, training, held_out, order):
    docs = documents(spark, [*training, *held_out]).withColumn(
        "unseen", F.when(F.col("doc_id") >= len(training), True)
    )
    return score_documents(docs, order, held_out_column="unseen")


def assert_scores_match_reference(spark, training, held_out, order):
    texts = [*training, *held_out]
    model = PpmModel(training, order)
    expected = [
        (i, *counts, model.score(texts[i]))
        for i, counts in enumerate(compute_token_scores(texts, training))
    ]
    scored = train_and_score(spark, training, held_out, order)
    assert_same_rows(
        scored["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        expected,
    )


@pytest.mark.parametrize("order, broadcast_bytes", [(0, 1 << 20), (6, 4_000)])
def test_scores_match_reference_ppm_model_regardless_of_broadcast_threshold(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(events, "_HELD_COUNTS", 100)
    rng = random.Random(1)
    training = [
        *EDGE_CASE_TEXTS[::2],
        *[generate_text(rng, rng.randrange(60), vocabulary=300) for _ in range(40)],
    ]
    held_out = [
        *EDGE_CASE_TEXTS,
        "ÿ\xff unheard-of ß",
        *[generate_text(rng, rng.randrange(60)).title() for _ in range(20)],
    ]
    with default_settings(spark, {BROADCAST_BYTES_KEY: str(broadcast_bytes)}):
        assert_scores_match_reference(spark, training, held_out, order)


def test_handles_skewed_words_and_contexts(spark, at_scale):
    rng = random.Random(2)
    assert_scores_match_reference(
        spark,
        ["the same"] * 60 + [generate_text(rng, 30)],
        [generate_text(rng, 40), "the sane"],
        2,
    )


def test_byte_probabilities_sum_to_one_in_any_context():
    model = PpmModel(["abracadabra", "a cab"], 3)
    for context in (b"abr", b"zra", b"zzz", b"\n\n\n"):
        assert sum(model.chance(context, byte) for byte in range(256)) == pytest.approx(
            1
        )


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(3)
    words = [generate_text(rng, 3).replace(" ", "") for _ in range(50)]
    *training, held_out_text = (" ".join(rng.choices(words, k=80)) for _ in range(30))
    bits_per_byte = collect_by_doc_id(
        train_and_score(
            spark,
            training,
            [held_out_text, "".join(rng.sample(held_out_text, len(held_out_text)))],
            4,
        ),
        "bits_per_byte",
    )
    assert bits_per_byte[-2] < 1 and bits_per_byte[-1] > math.log2(
        len(set(held_out_text))
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = train_and_score(spark, [], ["two words", None], 1)
    assert_same_rows(
        scored["n_tokens", "n_known", "base_score", "bits_per_byte"],
        [(3, 0, 0, 8), (1, 0, 0, 8)],
    )
    with pytest.raises(ValueError, match="order"):
        train_and_score(spark, [], [], 7)
