"""End-to-end tests of the preparation pipeline, from source files to train and test sets."""

from collections import Counter

import pytest

from paysieve import Folder, Preprocessor, Versions, prepare, prepare_table
from paysieve.cli import available_queries, main
from paysieve.plans.prepare import clean_table
from paysieve.queries.features import FEATURE_MATRIX_SQL
from paysieve.queries.loading import load_and_clean, prepare_oversampled
from paysieve.queries.sampling import prepare_split_first, prepare_undersampled
from paysieve.sources.tables import create_small_df
from tests.odd_tables import write_files
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    records,
    run_sql,
    capture_scan_locations,
    stop,
)

# Synthetic payments, few enough to compute every expected result by hand.
TEN_PAYMENTS_CSV = """\
'step','customer', 'age' ,'gender','zipcodeOri','merchant','zipMerchant','category','amount','fraud'
0,'C1','2','F','70413','M1','70413','food',10.0,0
0,'C2','3','M','70413','M1','70413','food',20.0,0
0,'C3','U','E','70413','M2','70413','transport',10.0,0
1,'C1','2','F','70413','M2','70413','transport',,0
1,'C4','10','M','70413','M2','70413','transport',30.0,0
1,'C2','3',,'70413','M3','70414','travel',200.0,1
2,'C5','2','F','70413','M1','70413','food',40.0,0
2,'C4','10','M','70413','M3','70414','travel',300.0,1
2,'C3','U','E','70413','M2','70413',,NA,0
3,'C6','3','U','70413','M3','70414','travel',100.0,1
""".splitlines()


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("delivery"), {"ten.csv": TEN_PAYMENTS_CSV}
    )


@pytest.fixture(scope="module")
def prepared(spark, source):
    return prepare(spark, source)


def test_reports(prepared):
    reports = {name: records(report) for name, report in prepared.reports.items()}
    assert {row[3:] for row in reports["profile"]} == {(10, 9)}
    assert reports["missing_cells"] == [
        ("amount", 2, 4),
        ("category", 1, 4),
        ("gender", 1, 4),
    ]
    assert reports["class_counts"] == [
        (0, "Legitimate", 7, 70.0, 1),
        (1, "Fraud", 3, 30.0, 2),
    ]
    assert reports["imbalance_ratio"] == [(7, 3, 2, "1:2")]
    assert [row[1] for row in reports["balance_comparison"]] == [10, 14, 6]
    assert reports["split_sizes"] == [
        ("test", 0, 1),
        ("test", 1, 2),
        ("train", 0, 6),
        ("train", 1, 5),
    ]


def test_output_tables(prepared):
    assert (
        "zipcodeori" not in prepared.cleaned.columns
        and "zipmerchant" in prepared.encoded.columns
    )
    imputed_df = prepared.cleaned.where("row_id IN (7, 10)").select(
        "gender", "category", "amount"
    )
    assert records(imputed_df) == [("E", "food", 35.0), ("F", "travel", 200.0)]
    assert records(prepared.features)[0] == (2, 1, 1, 0, pytest.approx(-0.738825), 0)
    assert_same_rows(
        prepared.both_sets.where("copy_no = 0").drop("copy_no", "split"),
        prepared.features,
    )
    assert_same_rows(
        prepared.both_sets.drop("copy_no", "split").distinct(), prepared.features
    )


def test_saved_preprocessor_state(prepared):
    preprocessor = Preprocessor.load(prepared.folder / "fitted")
    assert preprocessor.feature_names == ("age", "gender", "category", "amount")
    assert records(preprocessor.vocabulary.columns["age"].rows) == [
        ("10", 0),
        ("2", 1),
        ("3", 2),
        ("U", 3),
    ]
    assert_same_rows(
        preprocessor.scaler.moments, [("amount", 10, 78.0, 8471.0, 8471.0**0.5)]
    )
    assert_same_rows(preprocessor.invert(prepared.encoded), prepared.cleaned)


def test_cli_produces_same_splits_from_single_file_without_schema(
    spark, source, prepared, tmp_path, capsys
):
    main(["prepare", f"{source}/ten.csv", str(tmp_path), "--format", "csv"])
    assert "features: age, gender, category, amount" in capsys.readouterr().out
    version = Versions.at(spark, str(tmp_path)).current()
    assert "zipcodeOri" not in version.read("cleaned").columns
    assert_same_rows(version.read("sets/split=train"), prepared.train)
    assert_same_rows(version.read("sets/split=test"), prepared.test)


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        available_queries()
    )
    main(["run", "imbalance_ratio", odd_dir, "--output", str(tmp_path)])
    assert "ratio_text" in capsys.readouterr().out
    assert (
        Versions.at(spark, str(tmp_path)).current().read("imbalance_ratio").count() == 1
    )


def test_undersampled_rows_are_subset_of_feature_table(spark, odd_dir):
    rows = records(prepare_undersampled(spark, odd_dir))
    features = {row[0]: row for row in run_sql(odd_dir, FEATURE_MATRIX_SQL).fetchall()}
    assert_same_rows(
        [(row[0], *row[2:]) for row in rows],
        [features[row_id] for row_id in {row[0] for row in rows}],
    )
    class_sizes = Counter(row[-1] for row in features.values())
    assert Counter(row[-1] for row in rows) == dict.fromkeys(
        class_sizes, min(class_sizes.values())
    )
    assert sum(row[1] == "train" for row in rows) == len(rows) * 4 // 5


def test_pipeline_scans_source_at_most_six_times(spark, small_dir):
    scans = capture_scan_locations(
        spark, lambda: prepare_undersampled(spark, small_dir)
    )
    assert 0 < sum(location.endswith("payments.parquet") for location in scans) <= 6
    assert 0 < sum(location.endswith("encoded") for location in scans) <= 3
    assert not any("/sets" in location for location in scans)


@pytest.mark.parametrize("query", [prepare_undersampled, prepare_split_first])
def test_reported_split_sizes_match_written_splits(spark, odd_dir, tmp_path, query):
    splits_df = query(spark, odd_dir, str(tmp_path))
    report_df = Versions.at(spark, str(tmp_path)).current().read("reports/split_sizes")
    assert_same_rows(report_df, splits_df.groupBy("split", "fraud").count())


def test_failed_job_reruns_from_staged_data_with_same_result(
    spark, source, tmp_path, monkeypatch
):
    real_touch = Folder.touch
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Folder,
            "touch",
            lambda folder, name: (
                real_touch(folder, name) if "/staged/" in folder.path else stop()
            ),
        )
        prepare_oversampled(spark, source, str(tmp_path))
    assert Versions.at(spark, str(tmp_path)).latest() is None
    assert_same_rows(
        prepare_oversampled(spark, "/no/such/folder", str(tmp_path)),
        prepare_oversampled(spark, source),
    )


def test_cleaning_reports_describe_table_before_imputation(spark, source, tmp_path):
    load_and_clean(spark, source, str(tmp_path))
    reports = Versions.at(spark, str(tmp_path)).current() / "reports"
    assert records(reports.read("missing_cells")) == [
        ("amount", 2, 4),
        ("category", 1, 4),
        ("gender", 1, 4),
    ]
    assert ("amount", 8, "double", 10, 9) in records(reports.read("profile"))


def test_split_first_excludes_test_set_from_fitting_and_balancing(spark, odd_dir):
    splits = prepare_split_first(spark, odd_dir).toPandas()
    originals = splits[~splits["is_copy"]].set_index("row_id").sort_index()
    labelled = (
        run_sql(odd_dir, "FROM payments WHERE fraud IS NOT NULL")
        .df()
        .set_index("row_id")
        .sort_index()
    )
    assert list(originals.index) == list(labelled.index)
    assert (splits.groupby("row_id")["split"].nunique() == 1).all()
    assert not splits.query("split == 'test'")["is_copy"].any()
    assert splits.query("split == 'train'")["fraud"].value_counts().nunique() == 1

    in_train = originals["split"] == "train"
    amounts = labelled["amount"].fillna(labelled["amount"][in_train].median())
    z_scores = (amounts - amounts[in_train].mean()) / amounts[in_train].std(ddof=0)
    assert list(originals["amount"]) == pytest.approx(list(z_scores))


def test_cleaning_detects_constant_columns_before_dropping_rows_and_imputes_after(
    spark,
):
    rows = [(7, 7, 1.0, 0.0), (None, 7, None, 1.9), (8, None, 99.0, None)]
    cleaned_df = clean_table(
        create_small_df(
            spark, rows, "zipcodeori int, zipmerchant int, amount double, fraud double"
        )
    )
    assert records(cleaned_df) == [(0, 7, 1.0, 0), (1, 7, 1.0, 1)]


def test_cleaning_preserves_types_of_identifiers_without_nulls(spark):
    df = create_small_df(
        spark, [(1, 1, 0), (2, 2, 1)], "row_id bigint, step bigint, fraud bigint"
    )
    assert clean_table(df).dtypes == df.dtypes


@pytest.mark.parametrize(
    "labels, strategy, complaint",
    [
        ([0, 0, 1, 1], "smote", "strategy"),
        ([0, 0, None], "oversample", "two classes"),
        ([0] * 9 + [1] * 2, "undersample", "too small"),
    ],
)
def test_failed_validation_publishes_nothing(
    spark, tmp_path, labels, strategy, complaint
):
    with pytest.raises(ValueError, match=complaint):
        prepare_table(
            create_small_df(spark, enumerate(labels), "row_id bigint, fraud bigint"),
            str(tmp_path),
            strategy,
        )
    assert Versions.at(spark, str(tmp_path)).latest() is None
