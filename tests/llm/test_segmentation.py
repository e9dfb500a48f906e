import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from paysieve.llm import lattice
from paysieve.llm.pieces import DEFAULT_MODEL, PieceTrie, Vocabulary
from paysieve.llm.segmentation import decode_tokens, encode_batch, sample_segmentations
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import assert_same_rows

ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def draw(vocabulary):
    trie = PieceTrie.of(vocabulary)

    def draw_samples(texts: list[str], n_samples: int) -> list[dict]:
        seeds = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
        batch = pa.record_batch(
            {"key": np.arange(len(texts)), "seed": seeds, "text": texts}
        )
        return encode_batch(batch, vocabulary, trie, n_samples, ALPHA).to_pylist()

    return draw_samples


def enumerate_segmentations(
    text: str, processor, vocabulary
) -> dict[tuple[int, ...], float]:
    """Return every segmentation of the text into vocabulary pieces, mapped to its probability."""

    def segment(suffix: str) -> list[tuple[int, ...]]:
        if not suffix:
            return [()]
        splits = [
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        return [
            (piece_id, *tail)
            for piece_id, remainder in splits
            if piece_id != processor.unk_id()
            for tail in segment(remainder)
        ]

    weights = {
        ids: np.exp(ALPHA * vocabulary.log_weights[list(ids)].sum())
        for ids in segment(processor.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_exhaustive_sampling_returns_each_segmentation_once_with_its_probability(
    draw, processor, vocabulary
):
    expected = enumerate_segmentations("to  them.", processor, vocabulary)
    samples = draw(["to  them."], len(expected) + 5)
    assert len(samples) == len(expected) > 50
    assert {
        tuple(row["token_ids"]): np.exp(row["log_prob"]) for row in samples
    } == pytest.approx(expected)
    assert {row["log_inclusion"] for row in samples} == {0}
    assert tuple(processor.encode("to  them.")) in expected


def test_samples_without_replacement_with_unbiased_estimates(
    draw, processor, vocabulary
):
    probs = enumerate_segmentations("in it", processor, vocabulary)
    n = 6_000
    samples = draw(["in it"] * n, 3)
    first_counts, second_counts = (
        Counter(tuple(row["token_ids"]) for row in samples if row["sample_no"] == i)
        for i in (0, 1)
    )
    estimates = Counter()
    for row in samples:
        estimates[tuple(row["token_ids"])] += (
            np.exp(row["log_prob"] - row["log_inclusion"]) / n
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert first_counts[ids] / n == pytest.approx(prob, abs=4 * np.sqrt(prob / n))
        assert second_counts[ids] / n == pytest.approx(
            second_prob, abs=4 * np.sqrt(second_prob / n)
        )
        assert estimates[ids] == pytest.approx(prob, abs=4 * np.sqrt(prob / n))


@pytest.mark.parametrize("long_chunk", [1, 5, 300])
def test_long_chunk_threshold_does_not_change_samples(draw, monkeypatch, long_chunk):
    rng = random.Random(6)
    texts = [
        "x" * 900,
        "".join(rng.choices("acgt", k=800)),
        "a" + " " * 700 + "😀",
        "",
        generate_text(rng, 60),
        "x" * 900,
    ]
    expected = draw(texts, 4)
    monkeypatch.setattr(lattice, "_LONG_CHUNK", long_chunk)
    actual = draw(texts, 4)
    assert [row["token_ids"] for row in actual] == [
        row["token_ids"] for row in expected
    ]
    assert [row["log_prob"] for row in actual] == pytest.approx(
        [row["log_prob"] for row in expected]
    )


@pytest.mark.parametrize(
    "window_bytes, long_chunk", [(40, 1_024), (700, 1_024), (700, 5)]
)
def test_window_size_does_not_change_samples(
    draw, monkeypatch, window_bytes, long_chunk
):
    rng = random.Random(7)
    texts = [
        "",
        "-" * 700,
        "".join(rng.choices("acgt", k=300)),
        "",
        "a" + " " * 200 + "😀é",
        generate_text(rng, 200),
        "",
    ]
    expected = draw(texts, 4)
    monkeypatch.setattr(lattice, "WINDOW_BYTES", window_bytes)
    monkeypatch.setattr(lattice, "_LONG_CHUNK", long_chunk)
    actual = draw(texts, 4)
    assert [row["token_ids"] for row in actual] == [
        row["token_ids"] for row in expected
    ]
    for score_col in ("log_prob", "log_inclusion"):
        assert [row[score_col] for row in actual] == pytest.approx(
            [row[score_col] for row in expected]
        )


def test_peak_memory_scales_with_window_size_not_full_lattice(draw, monkeypatch):
    def measure_peak_bytes() -> int:
        tracemalloc.start()
        try:
            assert all(row["round_trips"] for row in draw(["-" * 12_000], 2))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_bytes = measure_peak_bytes()
    monkeypatch.setattr(lattice, "WINDOW_BYTES", 10_000)
    assert measure_peak_bytes() < baseline_bytes / 8


def test_samples_are_distinct_and_round_trip(spark, vocabulary, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x41>",
        " " * 40,
        "a;\r\n" * 50,
        generate_text(random.Random(1), 20_000),
    ]
    samples_df = sample_segmentations(documents(spark, texts), vocabulary, 3)
    rows = (
        samples_df.withColumn("text", decode_tokens(F.col("token_ids"), vocabulary))
        .toArrow()
        .to_pylist()
    )
    for row in rows:
        assert row["round_trips"] and row["text"] == processor.decode(
            row["token_ids"]
        ) == (texts[row["doc_id"]] or "")
        assert -np.inf < row["log_prob"] <= 0 and -np.inf < row["log_inclusion"] <= 0
    distinct_counts = Counter(
        doc_id
        for doc_id, _ in {(row["doc_id"], tuple(row["token_ids"])) for row in rows}
    )
    assert distinct_counts == Counter(row["doc_id"] for row in rows)
    assert [distinct_counts[i] for i in range(len(texts))] == [1, 1, 2, 1] + [3] * (
        len(texts) - 4
    )


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    rng = random.Random(2)
    shared_text = generate_text(rng, 200)
    rows = [
        (None, shared_text),
        (1, shared_text),
        (1, shared_text),
        *[(i, generate_text(rng, 50)) for i in range(2, 30)],
    ]
    samples_df = sample_segmentations(
        table(spark, rows, 1).withColumn("seed", F.lit("clash")), vocabulary
    )
    assert_same_rows(
        samples_df,
        sample_segmentations(table(spark, rows).repartition(4), vocabulary),
        0,
        0,
    )
    assert (
        samples_df.where("doc_id IS NULL OR doc_id = 1")
        .select("token_ids")
        .distinct()
        .count()
        == 4
    )
    assert samples_df.intersect(
        sample_segmentations(table(spark, rows), vocabulary, seed=1)
    ).isEmpty()
    assert sample_segmentations(table(spark, []), vocabulary).isEmpty()


def test_decodes_sentencepiece_ids_and_handles_edge_cases(spark, vocabulary, processor):
    id_lists = [
        None,
        [],
        [1, *processor.encode(" Grüße\n😀"), None, 2],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded_df = spark.createDataFrame(list(zip(id_lists)), "ids array<int>").select(
        decode_tokens(F.col("ids"), vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        " Grüße\n😀",
        "\ufffd",
    ]
