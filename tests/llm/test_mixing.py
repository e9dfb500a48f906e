import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm.cube import balanced_sample, run_cube_method
from paysieve.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.brute_force import compute_capped_targets
from tests.llm.support import collect_by_doc_id, split_words, table


@pytest.fixture(scope="module")
def rows():
    """A dominant source, one capped immediately, one capped only after redistribution, and one with no words."""
    rng = random.Random(1)
    counts = {"Z": 700, "a": 2, "b": 106, "é": 150, "😀": 120, None: 140}
    docs = [
        ("w " * int(rng.lognormvariate(3, 1)), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    docs += [(None, "empty"), ("", "empty"), (None, "Z")]
    return [(i, text, "en", source) for i, (text, source) in enumerate(docs)]


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark, rows):
    weights = dict(assign_cyclic_weights(table(spark, rows), [1, 2, 3]).collect())
    assert weights == {"Z": 1, "a": 2, "b": 3, "empty": 1, "é": 2, "😀": 3, None: 1}


@pytest.mark.parametrize("block_rows", [12, 20_000])
def test_each_source_meets_capped_word_and_document_targets(spark, rows, block_rows):
    docs = table(spark, rows)
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    mixed = mix_sources(docs, weights, block_rows=block_rows).collect()

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_capped_targets(sizes, dict(weights.collect()), sizes.total(), 3)
    assert sum(targets.values()) == pytest.approx(sizes.total())
    for source, target in targets.items():
        source_rows = [row for row in mixed if row["source"] == source]
        epochs = target / sizes[source] if sizes[source] else 0
        assert {
            (row["source_size"], round(row["target"], 6)) for row in source_rows
        } == {(sizes[source], round(target, 6))}
        assert {row["copies"] for row in source_rows} <= {
            np.floor(epochs),
            np.ceil(epochs),
        }
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)
        assert (
            abs(sum(row["copies"] for row in source_rows) - epochs * len(source_rows))
            < 2
        )


def test_mix_depends_on_seed_but_not_on_partitioning_or_join_strategy(
    spark, rows, request
):
    weights = spark.createDataFrame(
        [("Z", 1.0), (None, 0.25), (None, 0.25), ("absent", 9.0)],
        "name string, w double",
    )
    mixed = mix_sources(table(spark, rows), weights, budget=0.5)
    copies = collect_by_doc_id(mixed, "copies")
    assert {source for (*_, source), n in zip(rows, copies) if n} == {"Z", None}
    assert Counter(
        row["doc_id"] for row in explode_copies(mixed).collect()
    ) == +Counter(dict(enumerate(copies)))
    assert copies != collect_by_doc_id(
        mix_sources(table(spark, rows), weights, budget=0.5, seed=1), "copies"
    )
    request.getfixturevalue("at_scale")
    assert copies == collect_by_doc_id(
        mix_sources(table(spark, rows[::-1]).repartition(7), weights, budget=0.5),
        "copies",
    )


def test_excess_budget_fills_every_source_to_its_cap(spark):
    docs = table(spark, [(1, "a b c", "en", "x"), (2, "d", "en", "y")])
    assert collect_by_doc_id(
        mix_sources(docs, assign_cyclic_weights(docs, [1]), budget=10),
        "target",
        "copies",
    ) == [(9, 3), (3, 3)]


def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units():
    rng = np.random.default_rng(2)
    sizes = np.sort(rng.integers(0, 40, 500))
    probs = rng.random(500)
    updated_probs = np.array(
        run_cube_method(probs.tolist(), sizes.tolist(), rng, lands=False)
    )
    assert ((updated_probs > 0) & (updated_probs < 1)).sum() <= 2
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_outlier_unit_is_resolved_before_landing_phase():
    rng = np.random.default_rng(4)
    sizes = [*sorted(rng.integers(10, 1_000, 400).tolist()), 20_000]
    errors = [
        abs(
            np.dot(run_cube_method([0.4] * 401, sizes, rng, lands=True), sizes)
            - 0.4 * sum(sizes)
        )
        for _ in range(20)
    ]
    assert max(errors) < 1_000


def test_units_are_sampled_with_their_inclusion_probabilities():
    rng = np.random.default_rng(3)
    sizes = [0, 0, 5, 5, 9, 30, 400]
    probs = [0.5, 0.1, 0.9, 0.3, 0.3, 0.7, 0.2]
    samples = np.array(
        [run_cube_method(probs, sizes, rng, lands=True) for _ in range(5_000)]
    )
    assert set(samples.ravel()) == {0, 1}
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.025)


def test_merging_blocks_preserves_inclusion_probabilities_and_balance(spark):
    rng = np.random.default_rng(5)
    n_strata = 1_000
    n_units = 24
    sizes = rng.integers(1, 100, n_units)
    probs = rng.uniform(0.05, 0.95, n_units)
    # Every stratum contains the same units, so the strata are independent trials of the same sampling design.
    stratum, unit = np.divmod(np.arange(n_strata * n_units), n_units)
    units = {
        "doc": np.arange(len(unit)),
        "size": sizes[unit],
        "chance": probs[unit],
        "stratum": stratum,
    }
    units = spark.createDataFrame(
        pa.table({**units, "stratum_rows": np.full(len(unit), n_units)})
    )

    sampled_ids = (
        balanced_sample(units, seed=1, block_rows=6).toArrow()["doc"].to_numpy()
    )
    samples = np.bincount(sampled_ids, minlength=len(unit)).reshape(n_strata, n_units)
    assert samples.max() == 1
    assert (
        np.abs(samples.mean(axis=0) - probs)
        < 4 * np.sqrt(probs * (1 - probs) / n_strata)
    ).all()
    assert np.abs(samples @ sizes - probs @ sizes).max() <= sizes.max()
    assert np.abs(samples.sum(axis=1) - probs.sum()).max() < 2


def test_very_long_text_is_counted_and_sampled_without_truncation(spark):
    docs = table(
        spark, [(1, "w " * 600_000, "en", "x"), (2, "w " * 200_000, "en", "y")]
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs, [1]), budget=1.5)
    assert collect_by_doc_id(mixed, "size", "copies") == [(600_000, 1), (200_000, 3)]
