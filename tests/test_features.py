import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from paysieve.operators.encoding import Vocabulary
from paysieve.operators.preprocessor import (
    Preprocessor,
    encode_and_scale,
    select_features,
)
from paysieve.operators.scaling import Scaler
from paysieve.roles import Roles
from paysieve.sources.folders import Folder
from paysieve.sources.tables import create_small_df
from tests.odd_tables import NAN, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, records


def test_vocabulary_encodes_in_code_point_order_and_round_trips(spark, either_scale):
    values = [*EDGE_CASE_TEXTS, *map(str, range(100))]
    rows = [(value, value) for value in [*values, *["7"] * 100, None]]
    df = create_small_df(spark, rows, "given string, `a.b` string")
    vocabulary = Vocabulary.fit(df, ["a.b"])
    encoded_df = vocabulary.encode(df)
    assert dict(records(encoded_df)) == {None: None} | {
        value: code for code, value in enumerate(sorted(values))
    }
    assert_same_rows(vocabulary.decode(encoded_df), rows)


def test_vocabulary_raises_on_unknown_values_and_codes(spark):
    vocabulary = Vocabulary.fit(
        create_small_df(spark, [("F",)], "gender string"), ["gender"]
    )
    with pytest.raises(SparkRuntimeException, match="gender has no value X"):
        vocabulary.encode(create_small_df(spark, [("X",)], "gender string")).collect()
    with pytest.raises(SparkRuntimeException, match="gender has no code 1"):
        vocabulary.decode(create_small_df(spark, [(1,)], "gender bigint")).collect()


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark):
    df = create_small_df(
        spark,
        [(x, 0.1, NAN) for x in (1.0, 2.0, 3.0, 10.0, None)],
        "x double, flat double, no double",
    )
    scaler = Scaler.fit(df, df.columns)
    expected = [
        ("flat", 5, 0.1, 0.0, 1.0),
        ("no", 0, None, None, None),
        ("x", 4, 4.0, 12.5, math.sqrt(12.5)),
    ]
    assert_same_rows(scaler.moments, expected, abs_tol=0)
    assert set(records(scaler.apply(df).drop("x"))) == {(0.0, None)}
    assert_same_rows(scaler.invert(scaler.apply(df)).drop("no"), df.drop("no"))


@pytest.mark.parametrize(
    "values", [[1.0, math.inf], [-math.inf], [math.inf, -math.inf]]
)
def test_scaler_rejects_infinite_values(spark, values):
    df = create_small_df(
        spark,
        [(date(2024, 7, 1), value) for value in values],
        "day date, amount double",
    )
    with pytest.raises(ValueError, match="infinite"):
        Scaler.fit(df, ["amount"])
    with pytest.raises(SparkRuntimeException, match="infinite"):
        Scaler.fit(df.limit(0), ["amount"]).daily_versions(df, "day").collect()


@pytest.mark.parametrize("history", [[], [0.1] * 3, [1e9, 1e9 + 1]])
def test_incremental_daily_scaler_matches_full_refit(spark, history):
    amounts_by_day = {
        date(2024, 7, day): amounts
        for day, amounts in [(1, [None]), (2, [0.1] * 7), (3, [NAN]), (9, [2.0, 5.0])]
    }

    def fit_scaler(amounts):
        return Scaler.fit(
            create_small_df(spark, zip(amounts), "amount double"), ["amount"]
        )

    new_df = create_small_df(
        spark,
        [(day, x) for day, amounts in amounts_by_day.items() for x in amounts],
        "day date, amount double",
    )
    accumulated_amounts, expected = list(history), []
    for day, amounts in amounts_by_day.items():
        accumulated_amounts += amounts
        expected.append((day, *fit_scaler(accumulated_amounts).moments[0][1:]))
    assert_same_rows(
        fit_scaler(history).daily_versions(new_df, "day").drop("column_name"),
        expected,
        abs_tol=0,
    )


def test_missing_role_columns_are_skipped_and_names_are_case_sensitive(spark):
    df = create_small_df(
        spark,
        [(1, 5, "C1", 0)],
        "row_id bigint, Step bigint, customer string, fraud bigint",
    )
    encoded_df, preprocessor = encode_and_scale(df)
    assert records(encoded_df) == [(1, 5, "C1", 0)]
    assert preprocessor.feature_names == ("Step",)
    assert select_features(encoded_df).columns == ["row_id", "Step", "fraud"]


def test_loaded_preprocessor_imputes_encodes_and_flags_unseen_values(spark, tmp_path):
    roles = Roles(key="id", categorical=("colour", "size"), numeric=("price",))
    schema = "id bigint, size bigint, price double, colour string"
    history_df = create_small_df(
        spark, [(1, 2, 1.0, "red"), (2, 10, 3.0, "red"), (3, 10, None, "blue")], schema
    )
    folder = Folder(spark, str(tmp_path))
    Preprocessor.fit(history_df, roles).save(folder)

    preprocessor = Preprocessor.load(folder)
    assert preprocessor.feature_names == ("size", "price", "colour")
    transformed_df = preprocessor.screen(
        create_small_df(spark, [(4, 2, NAN, None), (5, 10, 1.0, "Red")], schema)
    )
    assert transformed_df.orderBy("id").collect() == [
        (4, 1, 0.0, 1, {}, "ok"),
        (5, None, None, None, {"colour": "Red"}, "unseen"),
    ]
