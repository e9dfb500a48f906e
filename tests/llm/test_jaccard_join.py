import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import incidence, tiles
from paysieve.llm.batches import lengths_to_offsets
from paysieve.llm.jaccard_join import cluster_similar
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
)

RESULT_COLUMNS = ("n_shingles", "n_links", "component_id")


@pytest.fixture(scope="module")
def texts():
    """Loose and tight clusters, a transitive chain with dissimilar ends, shared boilerplate, and tiny vocabularies."""
    rng = random.Random(3)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(rng, 30)] * 50]
    for n_words, n_members in [(40, 6), (120, 70), (300, 8), (2_000, 3)]:
        original = generate_text(rng, n_words)
        corpus += [
            replace_random_words(rng, original, rng.randrange(4))
            for _ in range(n_members)
        ]
        corpus += [original.upper(), original + " " + generate_text(rng, n_words // 10)]
    chain = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 60)
    corpus += [" ".join(chain[start : start + 100]) for start in range(0, 120, 4)]
    corpus += [
        f"{boilerplate} {generate_text(rng, rng.randrange(1, 30))}" for _ in range(40)
    ]
    corpus += [
        generate_text(rng, rng.randrange(1, 25), vocabulary=2) for _ in range(60)
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    "n, threshold, block_rows", [(3, "0.9", 512), (5, "0.8", 8), (1, "0.5", 30)]
)
def test_links_and_components_match_brute_force(spark, texts, n, threshold, block_rows):
    result = cluster_similar(
        documents(spark, texts),
        n,
        float(threshold),
        count_links=True,
        block_rows=block_rows,
    )
    expected = cluster_by_jaccard(texts, n, threshold)
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == expected
    assert collect_by_doc_id(result, "kept") == [
        component == i for i, (_, _, component) in enumerate(expected)
    ]


@pytest.mark.parametrize("n, threshold, block_rows", [(3, "0.9", 3), (1, "0.5", 8)])
def test_skipping_connected_tiles_preserves_components(
    spark, texts, n, threshold, block_rows
):
    result = cluster_similar(
        documents(spark, texts), n, float(threshold), block_rows=block_rows
    )
    assert collect_by_doc_id(result, "component_id") == [
        component for *_, component in cluster_by_jaccard(texts, n, threshold)
    ]


def test_tile_input_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    """The near-duplicates are linked only through the original, and one text in 50 is a false-positive candidate."""
    row_counts, map_groups = [], tiles.map_groups

    def map_groups_spy(df, *args):
        row_counts[-1] += df.count()
        return map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", map_groups_spy)
    rng = random.Random(6)
    original = generate_text(rng, 100)
    for size in (400, 1_600):
        texts = [original] + [
            replace_random_words(rng, original, 2 if i % 50 == 0 else 1)
            for i in range(1, size)
        ]
        row_counts.append(0)
        components = collect_by_doc_id(
            cluster_similar(documents(spark, texts), 3, 0.9, block_rows=64),
            "component_id",
        )
        assert components == [
            component for *_, component in cluster_by_jaccard(texts, 3, "0.9")
        ]
    assert row_counts[1] <= 5 * row_counts[0], row_counts


def test_skewed_shingles_are_split_without_losing_links(spark, at_scale):
    rng = random.Random(4)
    original = generate_text(rng, 24)
    texts = (
        [f"{original} end{i}" for i in range(45)]
        + [original] * 45
        + [generate_text(rng, 24)]
    )
    result = cluster_similar(
        documents(spark, texts), 3, 0.9, count_links=True, block_rows=100
    )
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == cluster_by_jaccard(
        texts, 3, "0.9"
    )
    pruned_result = cluster_similar(documents(spark, texts), 3, 0.9, block_rows=10)
    assert collect_by_doc_id(pruned_result, "component_id") == collect_by_doc_id(
        result, "component_id"
    )


def test_within_column_restricts_comparisons_to_same_group(spark, texts):
    crawl = F.get(F.lit(["spring", "autumn"]), (F.col("doc_id") % 3).cast("int"))
    result = cluster_similar(
        documents(spark, texts).withColumn("shift", crawl),
        within_column="shift",
        block_rows=8,
    )
    components = collect_by_doc_id(result, "component_id")
    for group in range(3):
        expected = cluster_by_jaccard(texts[group::3], 5, "0.8")
        assert components[group::3] == [
            3 * component + group for *_, component in expected
        ]


def test_similarity_threshold_is_inclusive(spark):
    words = "a b c d e f g h i j".split()
    texts = [" ".join(words), " ".join(words[:9]), " ".join(words[2:])]
    result = cluster_similar(documents(spark, texts), 1, 0.9, count_links=True)
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == [
        (10, 1, 0),
        (9, 1, 0),
        (8, 0, 2),
    ]


@pytest.mark.parametrize("density", [0.002, 0.5])
def test_overlaps_match_matrix_product_for_sparse_and_dense_panels(
    density, monkeypatch
):
    monkeypatch.setattr(incidence, "_PANEL_CELLS", 20_000)
    rng = np.random.default_rng(5)
    left, right = (
        rng.random((n_rows, 900)) < np.linspace(0, density, 900) for n_rows in (150, 90)
    )
    blocks = [
        incidence.SparseBlock.of(
            lengths_to_offsets(matrix.sum(axis=1)), matrix.nonzero()[1]
        )
        for matrix in (left, right)
    ]
    assert (incidence.compute_overlaps(*blocks) == left.astype(int) @ right.T).all()
