import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import quantile_sketch
from paysieve.llm.quality import (
    ThresholdPolicy,
    QualityRule,
    judge_quality,
    compute_quality_thresholds,
    compute_text_counts,
)
from tests.llm.brute_force import compute_inlier_range, compute_quality_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    table,
)
from tests.support import assert_same_rows, get_physical_plan


def test_counts_and_base_filter_match_reference(spark):
    rng = random.Random(1)
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [*EDGE_CASE_TEXTS, "a\na\n a\n\n\na\r\n#*$%&|<>!", "a a a a", "a b c a b c"]
    texts += [" ".join(distinct_words[:n_words]) for n_words in (49, 50)]
    texts += [
        " ".join(distinct_words[:15] + distinct_words[: 15 + extra])
        for extra in (29, 30)
    ]
    texts += [
        generate_text(rng, rng.randrange(200), vocabulary=rng.randrange(2, 12))
        for _ in range(30)
    ]
    result = judge_quality(documents(spark, texts))
    expected = [compute_quality_counts(text) for text in texts]
    assert (
        collect_by_doc_id(
            result,
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        == expected
    )
    assert collect_by_doc_id(result, "base_failed") == [
        n < 50 or 2 * n_repeated > n for n, *_, n_repeated in expected
    ]
    assert result.where("kept AND base_failed").isEmpty()
    assert not uses_python_udf(result)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 400_000
    trigram = [
        F.concat(F.lit("w"), (F.col("id") + offset).cast("string"))
        for offset in range(3)
    ]
    assert (
        spark.range(n_words - 2).select(F.hash(*trigram)).distinct().count()
        < n_words - 2
    )

    text = " ".join(f"w{i}" for i in range(n_words))
    counts = compute_text_counts(documents(spark, [text, f"{text} w7 w8 w9 w10"]))
    assert collect_by_doc_id(counts, "n_words", "n_repeat_words") == [
        (n_words, 0),
        (n_words + 4, 8),
    ]


def test_plan_splits_text_and_hashes_ngrams_only_once(spark):
    plan = get_physical_plan(
        compute_text_counts(spark.range(3).selectExpr("CAST(id AS string) AS text"))
    )
    assert plan.count("split(") == plan.count("hash(") == 1


def test_uses_per_group_thresholds_with_language_fallback(spark, either_scale):
    rng = random.Random(2)

    def make_plain_text():
        return generate_text(rng, 80)

    def make_markup_text():
        return make_plain_text().replace(" ", "* ", 40)

    baseline_rows = [(make_plain_text(), "en", "news") for _ in range(150)] + [
        (make_markup_text(), "en", None) for _ in range(25)
    ]
    baseline_rows += [(make_markup_text(), None, "wiki") for _ in range(25)]
    cases = {
        (make_markup_text(), "en", "news"): ["symbols"],
        (make_plain_text().upper(), "en", "news"): ["capitals"],
        (" ".join(word * 4 for word in make_plain_text().split()), "en", "news"): [
            "word_length"
        ],
        (make_markup_text(), "en", None): [],
        (make_markup_text(), "en", "tiny"): ["symbols"],
        (make_markup_text(), None, "tiny"): [],
        (make_plain_text().upper(), "rare", "tiny"): ["capitals"],
    }
    result = judge_quality(
        table(spark, [(i, *row) for i, row in enumerate([*cases, *baseline_rows])])
    )
    expected_failures = [*cases.values(), *[[]] * len(baseline_rows)]
    assert collect_by_doc_id(result, "failed_rules", "kept") == [
        (failed, not failed) for failed in expected_failures
    ]


def make_text_with_symbols(n_symbols: int) -> str:
    return " ".join(f"w{i}" + "*" * (i < n_symbols) for i in range(100))


def compute_symbol_thresholds(
    spark, symbol_counts: dict[str, list[int]]
) -> dict[str, float]:
    rows = [
        (make_text_with_symbols(n), "en", source)
        for source in symbol_counts
        for n in symbol_counts[source]
    ]
    thresholds = compute_quality_thresholds(
        table(spark, [(i, *row) for i, row in enumerate(rows)])
    ).where("rule = 'symbols'")
    return {json.loads(row["group"])[1]: row["high"] for row in thresholds.collect()}


def test_thresholds_track_distribution_tail_and_vary_smoothly_with_source_size(spark):
    sizes = [1, 2, 19, 20, 21, 99, 100]
    tails = {
        "none": [0] * 1_500,
        "short": [0] * 160 + [1, 2] * 20,
        "long": [0] * 160 + [2, 4, 6, 8] * 10,
    }
    upper_bounds = compute_symbol_thresholds(
        spark, tails | {str(size): [50] * size for size in sizes}
    )
    assert 1.5 * upper_bounds["none"] < upper_bounds["short"] < upper_bounds["long"] / 3
    assert (
        upper_bounds["1"]
        < 0.49
        < upper_bounds["99"]
        == pytest.approx(upper_bounds["100"], rel=0.01)
    )
    assert [upper_bounds["19"], upper_bounds["21"]] == pytest.approx(
        [upper_bounds["20"]] * 2, rel=0.02
    )


def test_filter_decisions_match_exact_quantiles(spark):
    rng = random.Random(4)
    group_params = {
        ("en", "news"): (300, 0.5),
        ("en", "code"): (120, 9),
        ("en", "tiny"): (4, 3),
        ("fr", "news"): (60, 2),
    }
    rows = [
        (*group, int(rng.expovariate(1 / mean)))
        for group, (size, mean) in group_params.items()
        for _ in range(size)
    ]
    rows += [
        (*group, n_symbols) for group in group_params for n_symbols in (20, 45, 100)
    ]
    docs = table(
        spark,
        [
            (i, make_text_with_symbols(n), lang, source)
            for i, (lang, source, n) in enumerate(rows)
        ],
    )
    kept_flags = collect_by_doc_id(
        judge_quality(
            docs,
            ThresholdPolicy(rules=[QualityRule("symbols", "n_symbols", "n_words")]),
        ),
        "kept",
    )

    for group in group_params:
        ratios_by_level = [
            [row[2] / 100 for row in rows if row[:depth] == group[:depth]]
            for depth in range(3)
        ]
        _, upper_bound = compute_inlier_range(
            ratios_by_level, step=0.01, reach=3, prior_size=20
        )
        for row, is_kept in zip(rows, kept_flags):
            # Skip values within the sketch's error margin of the threshold, since they may fall on either side.
            if (
                row[:2] == group
                and abs((row[2] - 1) / 100 - upper_bound) > 0.02 * upper_bound
            ):
                assert is_kept == ((row[2] - 1) / 100 <= upper_bound)
    assert 5 <= kept_flags.count(False) < 12


def test_merged_sketches_match_global_sketch_and_respect_error_bound(spark):
    values = np.append(np.random.default_rng(3).lognormal(0, 3, 4_000), np.zeros(1_000))
    rows = [(i % 7, 0, x) for i, x in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, "part int, whole int, x double")
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["whole", "part"], F.col("x")), ["whole"]
    )
    assert_same_rows(merged, quantile_sketch.build_sketches(df, ["whole"], F.col("x")))

    quantiles = {"low": 0.1, "median": 0.5, "high": 0.99}
    _, n, *estimates = quantile_sketch.estimate_quantiles(
        merged, ["whole"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert n == 5_000
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)
