"""Which rows are drawn is random, so these tests check counts, fairness and repeatability."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.operators.classes import ClassSizes
from paysieve.operators.resampling import balance, oversample, thin, undersample
from paysieve.operators.splitting import count_test_rows, stable_split, stratified_split
from paysieve.queries import sampling
from paysieve.queries.cleaning import LABELLED_PAYMENTS_SQL
from paysieve.sources.folders import Versions
from paysieve.sources.tables import create_small_df
from tests.odd_tables import EDGE_CASE_TEXTS, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
)

LABELLED_FEATURES_SQL = f"SELECT row_id, age, gender, category, amount, fraud FROM ({LABELLED_PAYMENTS_SQL})"


def classes(spark, *sizes):
    """Rows numbered from 0: first `sizes[0]` of label 0, then `sizes[1]` of label 1, and so on."""
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    return create_small_df(spark, enumerate(labels), "row_id bigint, fraud bigint")


def allocate_train_counts(sizes: dict, n_train: int) -> dict:
    shares = {
        label: Fraction(size * n_train, sum(sizes.values()))
        for label, size in sizes.items()
    }
    places = {label: math.floor(share) for label, share in shares.items()}
    for label in sorted(sizes, key=lambda label: (-(shares[label] % 1), label))[
        : n_train - sum(places.values())
    ]:
        places[label] += 1
    return places


def assert_uniformly_distributed(row_ids, first: int, n_rows: int) -> None:
    counts, _ = np.histogram(row_ids, bins=10, range=(first, first + n_rows))
    assert abs(counts - len(row_ids) / 10).max() <= 5 * math.sqrt(len(row_ids) / 10)


def test_oversampling_keeps_every_row_and_copies_within_each_class(spark, either_scale):
    table = classes(spark, 300, 1, 90, 300)
    rows = records(oversample(table))
    assert Counter(label for _, label, _ in rows) == {0: 300, 1: 300, 2: 300, 3: 300}
    assert [row[:2] for row in rows if row[2] == 0] == records(table)
    assert {row[:2] for row in rows} == set(records(table))
    assert len(set(rows)) == len(rows)


def test_oversampling_draws_uniformly_and_independently(spark):
    copies = (
        oversample(classes(spark, 20_000, 420_000))
        .where("copy_no > 0")
        .toPandas()["row_id"]
    )
    assert len(copies) == 400_000
    assert_uniformly_distributed(copies, 0, 20_000)
    assert np.bincount(copies).var() == pytest.approx(20, rel=0.05)


def test_one_row_is_copied_by_many_tasks(spark):
    copies = (
        oversample(classes(spark, 1, 600_000))
        .where("copy_no > 0")
        .withColumn("task", F.spark_partition_id())
    )
    n_copies, n_tasks = copies.agg(
        F.count_distinct("copy_no"), F.count_distinct("task")
    ).first()
    assert n_copies == 599_999 and n_tasks > 1


def test_undersampling_draws_exactly_and_uniformly(spark, either_scale):
    kept = undersample(classes(spark, 50_000, 2_000, 2_001)).toPandas()
    assert kept["fraud"].value_counts().to_dict() == {0: 2_000, 1: 2_000, 2: 2_000}
    assert kept["row_id"].is_unique
    assert_uniformly_distributed(kept.query("fraud == 0")["row_id"], 0, 50_000)


def test_thinning_keeps_the_smallest_class_and_about_as_much_of_the_others(spark):
    counts = dict(
        thin(classes(spark, 50_000, 2_000)).groupBy("fraud").count().collect()
    )
    assert counts[1] == 2_000 and abs(counts[0] - 2_000) <= 5 * math.sqrt(2_000)


@pytest.mark.parametrize("sampler", [oversample, undersample, thin])
def test_equal_classes_come_back_unchanged(spark, sampler):
    table = classes(spark, 4, 4)
    assert_same_rows(sampler(table).drop("copy_no"), table)


@pytest.mark.parametrize("sampler", [oversample, undersample, thin])
@pytest.mark.parametrize("sizes", [(), (5,)])
def test_balancing_needs_two_classes(spark, sampler, sizes):
    with pytest.raises(ValueError, match="two classes"):
        sampler(classes(spark, *sizes))


def test_unknown_strategies_and_unlabelled_rows_are_rejected(spark):
    with pytest.raises(ValueError, match="strategy"):
        balance(classes(spark, 2, 3), "smote")
    with pytest.raises(ValueError, match="no label"):
        balance(
            create_small_df(
                spark, [(1, 0), (2, 1), (3, None)], "row_id bigint, fraud bigint"
            )
        )


@pytest.mark.parametrize(
    "draw", [oversample, undersample, thin, stratified_split, stable_split]
)
def test_draws_depend_on_the_seed_but_not_on_row_order(spark, draw):
    table = classes(spark, 200, 50)
    drawn = records(draw(table))
    assert (
        records(draw(table.repartition(5).sortWithinPartitions(F.desc("row_id"))))
        == drawn
    )
    assert records(draw(table, seed=43)) != drawn


@pytest.mark.parametrize("draw", [undersample, thin, stratified_split, stable_split])
def test_drawing_does_not_shuffle_the_rows(spark, draw):
    plan = get_physical_plan(
        draw(spark.range(1000).selectExpr("id AS row_id", "int(id % 9 = 0) AS fraud"))
    )
    assert " Exchange" not in plan and "Sort" not in plan


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(2, 60), min_size=1, max_size=6), st.floats(0.05, 0.95))
@example([7, 7], 0.2)
def test_split_gives_each_class_its_exact_share(spark, sizes, test_size):
    rows = records(stratified_split(classes(spark, *sizes), test_size, strict=False))
    assert [row_id for row_id, _, _ in rows] == list(range(sum(sizes)))
    places = allocate_train_counts(
        dict(enumerate(sizes)), sum(sizes) - math.ceil(test_size * sum(sizes))
    )
    assert Counter(label for _, label, split in rows if split == "train") == Counter(
        places
    )


def test_split_takes_a_row_count_and_draws_uniformly(spark, either_scale):
    test = (
        stratified_split(classes(spark, 50_000, 10_000), 6_000)
        .where("split = 'test'")
        .toPandas()
    )
    assert test["fraud"].value_counts().to_dict() == {0: 5_000, 1: 1_000}
    assert_uniformly_distributed(test["row_id"], 0, 60_000)


def test_shares_stay_exact_for_trillions_of_rows(spark):
    sizes = {0: 7_000_000_000_003, 1: 100_000_000_001, 2: 3}
    n_train = sum(sizes.values()) * 4 // 5
    quotas = ClassSizes.of(
        create_small_df(spark, sizes.items(), "_class bigint, n bigint")
    ).apportion(n_train)
    assert dict(quotas.rows.drop("n").collect()) == allocate_train_counts(
        sizes, n_train
    )


@pytest.mark.parametrize(
    "sizes, test_size, complaint",
    [
        ((9, 1), 0.2, "two rows"),
        ((2, 2), 0.2, "too small"),
        ((5, 5), 9, "too small"),
        ((5, 5), 1.0, "out of range"),
    ],
)
def test_impossible_splits_are_rejected(spark, sizes, test_size, complaint):
    with pytest.raises(ValueError, match=complaint):
        stratified_split(classes(spark, *sizes), test_size)


@pytest.mark.parametrize("test_size", [0, 10, -1, 0.0, 1.5, float("nan")])
def test_test_sizes_out_of_range_are_rejected(test_size):
    with pytest.raises(ValueError, match="out of range"):
        count_test_rows(10, test_size)


def test_stable_split_never_moves_a_payment(spark, any_dir):
    marked = sampling.approx_stable_split(spark, any_dir)
    sql = "SELECT row_id, row_id IN (SELECT row_id FROM payments) AS in_history"
    ids = "SELECT row_id FROM payments UNION SELECT row_id FROM payment_feed"
    assert_matches_sql(marked.drop("split"), any_dir, f"{sql} FROM ({ids})")
    sides = dict(records(marked.drop("in_history")))
    assert (
        dict(
            records(stable_split(marked.where("NOT in_history").select("row_id")))
        ).items()
        <= sides.items()
    )


def test_stable_split_holds_out_about_a_fifth(spark, data_dir):
    sizes = Counter(
        dict(
            sampling.approx_stable_split(spark, data_dir)
            .groupBy("split")
            .count()
            .collect()
        )
    )
    assert abs(sizes["test"] - sizes.total() / 5) <= 2 * math.sqrt(sizes.total())


def test_stable_split_varies_like_independent_draws(spark):
    marked = stable_split(spark.range(1_000_000).toDF("row_id"))
    held_out = marked.groupBy(F.expr("row_id div 100")).agg(
        F.count_if(F.col("split") == "test").alias("n")
    )
    mean, variance = held_out.agg(F.avg("n"), F.var_pop("n")).first()
    assert mean == pytest.approx(20, rel=0.01) and variance == pytest.approx(
        16, rel=0.07
    )


def test_sampled_payments_carry_their_own_values(spark, odd_dir):
    given = set(run_sql(odd_dir, LABELLED_FEATURES_SQL).fetchall())
    sizes = Counter(row[-1] for row in given)
    oversampled = sampling.oversample(spark, odd_dir)
    assert_same_rows(oversampled.where("NOT is_copy").drop("is_copy"), given)
    for sampled, size in [
        (oversampled.drop("is_copy"), max),
        (sampling.undersample(spark, odd_dir), min),
    ]:
        rows = records(sampled)
        assert set(rows) <= given
        assert Counter(row[-1] for row in rows) == dict.fromkeys(
            sizes, size(sizes.values())
        )
    assert set(records(sampling.approx_undersample(spark, odd_dir))) < given


def test_split_publishes_both_sets(spark, odd_dir, tmp_path):
    marked = sampling.stratified_split(spark, odd_dir, str(tmp_path))
    assert_matches_sql(marked.drop("split"), odd_dir, LABELLED_FEATURES_SQL)
    for name in ("train", "test"):
        stored = Versions.at(spark, str(tmp_path)).current().read(name)
        assert_same_rows(stored, marked.where(F.col("split") == name).drop("split"))


def test_oversampling_by_a_text_label(spark, odd_dir):
    sql = "SELECT category, count(*) FROM wide_payments WHERE category IS NOT NULL GROUP BY ALL"
    sizes = dict(run_sql(odd_dir, sql).fetchall())
    counts = sampling.oversample_by_category(spark, odd_dir).groupBy("category").count()
    assert dict(counts.collect()) == dict.fromkeys(sizes, max(sizes.values()))


def test_splitting_by_a_text_label_leaves_out_single_rows(spark, tmp_path):
    sizes = {text: 2 + place % 3 for place, text in enumerate(EDGE_CASE_TEXTS)} | {
        "food": 100
    }
    categories = [*Counter(sizes).elements(), "alone", None, None]
    write_table(
        tmp_path / "payments.parquet",
        [{"row_id": i, "category": text} for i, text in enumerate(categories)],
    )
    rows = records(sampling.split_by_category(spark, str(tmp_path)))
    assert Counter(category for _, category, _ in rows) == sizes
    trained = Counter(category for _, category, split in rows if split == "train")
    assert trained == allocate_train_counts(sizes, len(rows) * 4 // 5)


def test_resampling_keeps_the_mix_of_categories(spark, any_dir):
    report = sampling.resample_fidelity(spark, any_dir).toPandas()
    assert (
        abs(report["n_sampled"] - report["n_expected"])
        <= 5 * np.sqrt(report["n_expected"]) + 5
    ).all()
    totals = report.groupby(["dataset", "fraud"])[["n_original", "n_sampled"]].sum()
    assert set(totals.loc["Oversampled", "n_sampled"]) == {totals["n_original"].max()}
    assert set(totals.loc["Undersampled", "n_sampled"]) == {totals["n_original"].min()}


def test_only_balancing_first_leaks(spark, planted_dir, tmp_path):
    rows = records(sampling.split_leakage_audit(spark, planted_dir, str(tmp_path)))
    leaked = {
        (run_order, fraud): n_leaked / n_test
        for run_order, fraud, n_test, n_leaked in rows
    }
    enlarged = [("balance_first", 1), ("balance_first", 2)]
    assert min(map(leaked.pop, enlarged)) >= 0.99
    assert list(leaked.values()) == [0, 0, 0, 0]
    listed = Versions.at(spark, str(tmp_path)).current().read("leaked_rows")
    assert records(listed.drop("row_id").distinct()) == enlarged
