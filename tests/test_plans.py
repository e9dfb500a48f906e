"""Test physical plan properties that small inputs would not otherwise reveal."""

import re

import pytest

from paysieve.queries import cleaning, deliveries, features, imbalance, sampling
from paysieve.sources.delivery import Delivery
from paysieve.sources.payment_csv import validate_lines, get_rejected_lines
from paysieve.sources.tables import read_table
from tests.support import get_physical_plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(imbalance.imbalance_by_segment(spark, odd_dir))
    assert (
        "ReadSchema: struct<age:string,gender:string,category:string,fraud:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(fraud)]" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.impute_mode,
        cleaning.impute_median,
        features.encode_and_scale,
        deliveries.csv_scan,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, odd_dir, query):
    assert not re.search(
        r" Exchange|Python|Arrow|Cartesian|NestedLoop",
        get_physical_plan(query(spark, odd_dir)),
    )


def test_oversampling_shuffles_only_rows_to_copy(spark, odd_dir):
    plan_tree = get_physical_plan(sampling.oversample(spark, odd_dir)).partition(
        "\n\n"
    )[0]
    originals_plan, copies_plan = plan_tree.split("Scan parquet")
    assert "Exchange" not in originals_plan and copies_plan.count("Exchange") == 1


def test_filtering_validated_lines_does_not_repeat_parsing(spark, odd_dir):
    plan = get_physical_plan(
        get_rejected_lines(
            validate_lines(Delivery.from_lines(read_table(spark, odd_dir, "csv_lines")))
        )
    )
    assert plan.count("regexp_extract_all") == 1
