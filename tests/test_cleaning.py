import pytest
from pyspark.errors import SparkRuntimeException

from paysieve.operators.classes import ClassSizes
from paysieve.operators.cleaning import (
    cast_label,
    clean_headers,
    clean_labels,
    drop_constant_columns,
)
from paysieve.operators.imbalance import (
    balance_comparison,
    class_distribution,
    imbalance_ratio,
)
from paysieve.operators.imputing import Imputer
from paysieve.operators.profiling import TableProfile
from paysieve.sources.folders import Folder
from paysieve.sources.tables import create_small_df
from tests.odd_tables import NAN
from tests.support import assert_same_rows, records


def test_headers_are_stripped_before_quotes_are_removed(spark):
    df = spark.range(1).selectExpr("id AS ` 'age' `", "id AS `' a.b'`")
    assert clean_headers(df).columns == ["age", " a.b"]


def test_headers_that_differ_only_in_case_are_rejected(spark):
    with pytest.raises(ValueError, match="more than case"):
        clean_headers(spark.range(1).selectExpr("id AS step", "id AS `'Step'`"))


@pytest.mark.parametrize(
    "kind, given, expected",
    [
        ("double", [1.9, 0.8, -0.4, -2.5, NAN, None], [1, 0, 0, -2]),
        ("string", ["1.0", "0", None], [1, 0]),
        ("boolean", [True, False, None], [1, 0]),
    ],
)
def test_clean_labels_truncates_values_and_drops_missing(spark, kind, given, expected):
    assert_same_rows(
        clean_labels(create_small_df(spark, zip(given), f"fraud {kind}")), zip(expected)
    )


@pytest.mark.parametrize(
    "kind, label", [("double", float("-inf")), ("double", 2.0**63), ("string", "yes")]
)
def test_cast_label_raises_on_non_numeric_or_out_of_range_value(spark, kind, label):
    with pytest.raises(SparkRuntimeException, match="not a number within 64 bits"):
        cast_label(create_small_df(spark, [(label,)], f"fraud {kind}")).collect()


def test_label_column_is_optional_for_casting_but_required_for_cleaning(spark):
    assert cast_label(spark.range(1)).columns == ["id"]
    with pytest.raises(ValueError, match="no label"):
        clean_labels(spark.range(1))


def test_only_constant_candidate_columns_are_dropped(spark):
    df = create_small_df(
        spark,
        [(1, None, 1.0, 1, 5), (None, None, NAN, 2, 5)],
        "a int, b int, c double, d int, e int",
    )
    assert drop_constant_columns(df, ["a", "b", "c", "d", "absent"]).columns == [
        "d",
        "e",
    ]


def test_missing_value_report_is_empty_for_complete_table(spark):
    assert TableProfile.of(spark.range(3)).gaps(spark).isEmpty()


def test_imputer_fills_by_type_and_round_trips_through_save_and_load(spark, tmp_path):
    df = create_small_df(
        spark,
        [
            ("M", 1, 2**60 + 1, 1.0, None, True),
            ("F", 2, 0, 2.0, None, True),
            (None, None, 0, NAN, None, None),
        ],
        "tied string, halves bigint, whole bigint, `with.nan` double, empty double, flag boolean",
    )
    imputer = Imputer.fit(df, df.columns)
    assert records(imputer.apply(df)) == [
        ("F", 1.5, 0, 1.5, None, True),
        ("F", 2.0, 0, 2.0, None, True),
        ("M", 1.0, 2**60 + 1, 1.0, None, True),
    ]
    folder = Folder(spark, str(tmp_path))
    imputer.save(folder)
    assert Imputer.load(folder) == imputer


def count_class_sizes(spark, labels):
    return ClassSizes.count(
        create_small_df(spark, zip(labels), "fraud bigint"), "fraud"
    )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([0] * 5, (5, 0, 5, "1:5")),
        ([0, 1, 1, 2], (1, 2, 0, "1:0")),
        ([], (0, 0, 0, "1:0")),
    ],
)
def test_imbalance_ratio_handles_missing_classes(spark, labels, expected):
    assert records(imbalance_ratio(count_class_sizes(spark, labels))) == [expected]


def test_class_reports_handle_empty_table(spark):
    sizes = count_class_sizes(spark, [])
    assert class_distribution(sizes).isEmpty()
    assert [row[1:] for row in records(balance_comparison(sizes))] == [
        (0, 0, None, 0, None)
    ] * 3
