import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.llm.edit_blocks import build_one_edit_blocks
from paysieve.llm.sorted_scan import SortedWords
from paysieve.llm.spelling import group_spellings, extract_letter_runs
from paysieve.sources.tables import create_small_df
from tests.llm.brute_force import is_within, cluster_spelling_variants
from tests.llm.support import CONFLICTING_COLUMN_NAMES, collect_by_doc_id, documents
from tests.support import assert_same_rows, records


def make_words_df(spark, words):
    return create_small_df(spark, zip(words), "word string")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("ab😀", min_size=1, max_size=5), min_size=1, max_size=25),
        min_size=1,
        max_size=3,
    )
)
def test_scan_finds_exactly_the_pairs_at_edit_distance_one_per_block(blocks):
    words = [word for block in blocks for word in sorted(block)]
    bounds = np.cumsum([0, *map(len, blocks)])
    pairs = [
        pair
        for start, end in zip(bounds, bounds[1:])
        for pair in combinations(range(start, end), 2)
    ]
    expected = [
        (i, j)
        for i, j in pairs
        if words[i] != words[j] and is_within(words[i], words[j], 1)
    ]
    assert sorted(zip(*SortedWords(words, bounds).scan())) == expected


def test_scan_computes_far_fewer_rows_than_all_pairs():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcdef", k=12)) for _ in range(4_000)})
    sorted_words = SortedWords(words, np.array([0, len(words)]))
    sorted_words.scan()
    assert sorted_words.n_rows < math.comb(len(words), 2) / 5


@pytest.mark.parametrize("block_words", [10_000, 30])
def test_groups_match_brute_force(spark, block_words):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé😀", k=rng.randrange(7))) for _ in range(900)}
    words = [
        word
        for word in [None, *sorted(words)]
        for _ in range(min(int(rng.paretovariate(0.6)), 200))
    ]
    actual_df = group_spellings(
        make_words_df(spark, words),
        min_length=0,
        min_count=2,
        min_ratio=2,
        block_words=block_words,
    )
    assert_same_rows(actual_df, cluster_spelling_variants(words, 0, 2, 2))


def test_variants_resolve_to_root_with_lexicographic_tie_break(spark, at_scale):
    counts = {
        "colour": 625,
        "colours": 125,
        "dolours": 25,
        "dolourz": 5,
        "dolourzz": 4,
        "colou": 9,
    }
    counts |= {"greyer": 5, "grayer": 25, "gréyer": 25, "bolder": 5, "colder": 24}
    words_df = make_words_df(
        spark, [word for word, n in counts.items() for _ in range(n)]
    )
    words_df = words_df.withColumns(
        {
            name: F.lit("mine")
            for name in [*CONFLICTING_COLUMN_NAMES, "n", "form", "block"]
        }
    )
    assert records(group_spellings(words_df)) == [
        ("bolder", None, "bolder", 5, 1, None),
        ("colder", None, "colder", 24, 1, None),
        ("colour", None, "colour", 625, 1, None),
        ("colours", "colour", "colour", 125, 2, 625),
        ("dolours", "colours", "colour", 25, 2, 125),
        ("dolourz", "dolours", "colour", 5, 1, 25),
        ("grayer", None, "grayer", 25, 2, None),
        ("greyer", "grayer", "grayer", 5, 2, 25),
        ("gréyer", None, "gréyer", 25, 2, None),
    ]


def test_words_with_common_prefix_are_split_into_small_blocks(spark, at_scale):
    words = [
        "anticonstitution" + "".join(suffix) for suffix in product("abcde", repeat=4)
    ]
    blocks = build_one_edit_blocks(
        make_words_df(spark, words), F.col("word"), n_parts=4, max_rows=30
    )
    assert max(n for _, n in blocks.rows.groupBy("block").count().collect()) <= 30
    assert blocks.n_rows == blocks.rows.count() <= 4 * len(words)


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 10_000
    actual_df = group_spellings(
        make_words_df(spark, [long_word] * 5 + [long_word[:-1], long_word[:-2] + "cc"]),
        min_count=1,
    )
    assert records(actual_df["word", "root"]) == [
        (long_word[:-1], long_word),
        (long_word, long_word),
        (long_word[:-2] + "cc",) * 2,
    ]


def test_empty_input_returns_no_rows_and_min_ratio_must_exceed_one(spark):
    assert group_spellings(make_words_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="above 1"):
        group_spellings(make_words_df(spark, []), min_ratio=1)


def test_extracts_full_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = documents(spark, [None, "", "ÉCOLE's no1 Straße\nżółw", "x" * 70_000])
    actual = collect_by_doc_id(
        docs_df.withColumn("runs", extract_letter_runs(F.col("text"), 2)), "runs"
    )
    assert actual == [[], [], ["École", "no", "straße"], ["x" * 70_000]]
