"""Tests for period-by-period backtesting and ROC and precision-recall curves."""

import random
import statistics

from paysieve.models.curves import compute_score_curves
from paysieve.sources.tables import read_table, create_small_df
from tests.support import assert_same_rows, roc_auc


def compute_reference_curve(rows: list[tuple[float, int]]) -> list[tuple]:
    scores, labels = zip(*rows)
    n_fraud = labels.count(1)
    n_legit = labels.count(0)
    points, average_precision, prev_tp = [], 0.0, 0
    for point_no, threshold in enumerate(sorted(set(scores), reverse=True), 1):
        flagged_labels = [label for score, label in rows if score >= threshold]
        tp = flagged_labels.count(1)
        fp = flagged_labels.count(0)
        points.append(
            (point_no, threshold, tp, fp, tp / (tp + fp), tp / n_fraud, fp / n_legit)
        )
        average_precision, prev_tp = (
            average_precision + tp / (tp + fp) * (tp - prev_tp) / n_fraud,
            tp,
        )
    return [(*point, roc_auc(labels, scores), average_precision) for point in points]


def test_score_curves_match_reference_at_every_threshold(spark, either_scale):
    rng = random.Random(9)
    noisy_rows = [
        (round(rng.gauss(label, 1), 2), label)
        for label in rng.choices([0, 0, 1], k=300)
    ] + [(-0.0, 1), (0.0, 0)]
    invalid_rows = [
        (None, 1),
        (float("nan"), 0),
        (float("inf"), 1),
        (0.3, None),
        (0.3, 2),
    ]
    rows = [("noisy", *row) for row in noisy_rows + invalid_rows] + [
        ("legit", 0.5, 0),
        ("fraud", 0.5, 1),
        (None, 0.5, 1),
    ]
    df = create_small_df(spark, rows, "`my.model` string, threshold double, tp int")
    curves_df = compute_score_curves(df, "my.model", score="threshold", label="tp")
    single_class_points = [
        ("legit", 1, 0.5, 0, 1, 0, None, 1, None, None),
        ("fraud", 1, 0.5, 1, 0, 1, 1, None, None, 1),
    ]
    assert_same_rows(
        curves_df,
        [("noisy", *point) for point in compute_reference_curve(noisy_rows)]
        + single_class_points,
    )
