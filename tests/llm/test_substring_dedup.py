import random

import pytest

from paysieve.llm import suffix_tree
from paysieve.llm.batches import run_bounds
from paysieve.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
    replace_random_words,
)


def corpus(window: int) -> list[str | None]:
    """Build a test corpus with repeated passages just below, at and above the window length.

    Also includes exact and near duplicates, a repeat within one document, and a passage shared by many documents.
    """
    rng = random.Random(window)
    texts = list(EDGE_CASE_TEXTS)
    for length in (window - 1, window, window + 1, 3 * window):
        passage = generate_text(rng, length)
        texts += [
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 9)}",
            passage.replace(" ", " \n") + " " + generate_text(rng, 40),
        ]
    original = generate_text(rng, 500)
    repeated_passage = generate_text(rng, window + 4)
    boilerplate = generate_text(rng, window + 2)
    texts += [replace_random_words(rng, original, 6) for _ in range(3)] + [
        f"{repeated_passage} {generate_text(rng, 7)} {repeated_passage}"
    ]
    texts += [
        f"{generate_text(rng, 5)} {boilerplate} {generate_text(rng, 5)}"
        for _ in range(50)
    ]
    texts += [generate_text(rng, window)] * 40 + [generate_text(rng, window - 1)] * 4
    return texts + [generate_text(rng, 150, vocabulary=2) for _ in range(8)]


def assert_matches_brute_force(spark, window: int, **options) -> None:
    texts = corpus(window)
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window, **options),
        "text",
        "n_words",
        "n_removed",
    )
    for text, (deduped_text, n_words, n_removed), expected_words in zip(
        texts, actual, remove_repeated_spans(texts, window), strict=True
    ):
        assert (split_words(deduped_text), n_words, n_words - n_removed) == (
            expected_words,
            len(split_words(text)),
            len(expected_words),
        )
        assert n_removed or deduped_text == text


@pytest.mark.parametrize("window", [1, 14, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    assert_matches_brute_force(spark, window)


def test_prefixes_are_extended_until_subtrees_fit_leaf_limit(spark, monkeypatch):
    original_maximal_repeats = suffix_tree.maximal_repeats

    def maximal_repeats_with_limit(leaves, window):
        bounds = run_bounds(leaves["prefix"].to_numpy())
        if (bounds[1:] - bounds[:-1]).max() > 12:
            raise MemoryError("The subtree is too large.")
        return original_maximal_repeats(leaves, window)

    monkeypatch.setattr(suffix_tree, "maximal_repeats", maximal_repeats_with_limit)
    assert_matches_brute_force(spark, 12, subtree_leaves=12)


def test_does_not_require_broadcast(spark, at_scale):
    assert_matches_brute_force(spark, 9)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["  Title\n\na b\tc\n\nEnd ", "x  a b c", "a b c y a b c z"]
    expected_spans = [[(1, 4)], [(1, 4)], [(0, 3), (4, 7)]]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), 3), "text", "removed_spans"
    )
    assert [text for text, _ in actual] == ["  Title\n\nEnd ", "x  ", "y z"]
    assert [
        [(span["start"], span["end"]) for span in removed_spans]
        for _, removed_spans in actual
    ] == expected_spans
