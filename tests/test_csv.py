"""Tests for reading CSV folders from disk. The data is synthetic, and some files are deliberately corrupt."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.csv_text import parse_fields
from paysieve.plans.any_csv import load_with_schema
from paysieve.queries.loading import load_multiline_csv, load_untyped_csv
from paysieve.session import default_settings
from paysieve.sources import many_tables, text_files
from paysieve.sources.delivery import Delivery, open_delivery
from paysieve.sources.dialect import Dialect
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.payment_csv import (
    validate_lines,
    get_rejected_lines,
    get_valid_rows,
)
from paysieve.sources.staging import stage_payments, stage_untyped
from paysieve.sources.tables import read_table, create_small_df
from tests.odd_tables import (
    EDGE_CASE_FILE_NAMES,
    HEADER,
    EDGE_CASE_FILES,
    EDGE_CASE_LINES,
    write_files,
)
from tests.support import SimulatedCrash, assert_same_rows, count_jobs, records, stop


def split_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == "'" and state != "plain":
            fields[-1] += "'" if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_parse_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product("', é", repeat=length)
    ]
    parsed_df = create_small_df(spark, zip(lines), "line string").select(
        "line", parse_fields(F.col("line"))
    )
    assert dict(parsed_df.collect()) == {line: split_csv_line(line) for line in lines}


def test_lines_are_cast_to_schema_or_rejected_with_first_error(spark):
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate([HEADER, *EDGE_CASE_LINES[:11]], 1)
    ]
    lines_df = create_small_df(
        spark, lines, "file_path string, line_no bigint, line_text string"
    )
    validated_df = validate_lines(Delivery.from_lines(lines_df))
    assert records(get_valid_rows(validated_df).drop("row_id", "file_path")) == [
        (1, "C1", "2", "F", 7, "M1", 7, "home, garden", 10.5, 0),
        (2, "C2", "3", "M", 7, "M2", 8, "kids' toys", -0.5, 1),
        (3, "C3", "U", "E", 7, "M2", 7, "kids'' toys", 1200.0, 0),
        (4, "C1", None, None, 7, "M1", None, '"quoted"', 5.0, 0),
        (5, "C4", *[None] * 8),
    ]
    assert records(
        get_rejected_lines(validated_df).select("line_no", "reason", "bad_column")
    ) == [
        (7, "quoting", None),
        (8, "quoting", None),
        (9, "too_many_fields", None),
        (10, "bad_number", "step"),
        (11, "bad_number", "step"),
        (12, "bad_number", "zipmerchant"),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, either_scale, ending
):
    files = {
        "deep/er/long.csv": [""] * 700 + [f"line {i}" for i in range(500)],
        "short.csv": ["only"],
    }
    folder = write_files(tmp_path / "in [box]", files, ending)
    small_partitions = default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "512"}
    )
    with small_partitions, open_delivery(spark, folder) as delivery:
        expected = [
            (name, line_no, text, None)
            for name, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]
        assert_same_rows(delivery.lines, expected)
        headers_df = delivery.files.rows.select(
            "header_no", "header_text", "n_data_lines"
        )
        assert records(headers_df) == [(1, "only", 0), (701, "line 0", 499)]


def test_staging_a_folder_matches_validating_its_lines_table(spark, odd_dir, tmp_path):
    staging_dir = str(tmp_path / "staged")
    staged_df = stage_payments(
        spark, write_files(tmp_path / "in", EDGE_CASE_FILES), staging_dir
    )
    expected_df = validate_lines(
        Delivery.from_lines(read_table(spark, odd_dir, "csv_lines"))
    )
    assert_same_rows(staged_df, get_valid_rows(expected_df))
    assert_same_rows(
        Versions.at(spark, staging_dir).current().read("rejected"),
        get_rejected_lines(expected_df),
    )
    assert staged_df.select("row_id").distinct().count() == staged_df.count()


def test_staging_reruns_after_crash_and_skips_completed_output(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "in", {"a.csv": [HEADER, *EDGE_CASE_LINES[:2]]})
    staging_dir = str(tmp_path / "staged")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "touch", stop)
        stage_payments(spark, source, staging_dir)
    assert Versions.at(spark, staging_dir).latest() is None

    staged_rows = records(stage_payments(spark, source, staging_dir))
    assert [row[:3] for row in staged_rows] == [(2, "a.csv", 1), (3, "a.csv", 2)]
    staged_paths = set((tmp_path / "staged").rglob("*"))
    write_files(tmp_path / "in", {"b.csv": [HEADER, EDGE_CASE_LINES[2]]})
    assert records(stage_payments(spark, source, staging_dir)) == staged_rows
    assert set((tmp_path / "staged").rglob("*")) == staged_paths


def test_files_with_edge_case_names_are_staged_with_correct_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 50)
    source = write_files(
        tmp_path / "in",
        dict.fromkeys(EDGE_CASE_FILE_NAMES, [HEADER, *EDGE_CASE_LINES[:7]]),
        "\r\n",
    )
    staged_df = stage_payments(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        staged_df["file_path", "step"],
        itertools.product(EDGE_CASE_FILE_NAMES, range(1, 6)),
    )
    rejected_df = Versions.at(spark, str(tmp_path / "out")).current().read("rejected")
    assert_same_rows(
        rejected_df["file_path", "line_no"],
        itertools.product(EDGE_CASE_FILE_NAMES, [7, 8]),
    )
    assert (
        records(stage_payments(spark, f"{source}/_c.csv")[["file_path"]])
        == [("_c.csv",)] * 5
    )


def test_unreadable_files_are_reported_by_name(spark, tmp_path, without_arrow_store):
    assert (
        stage_payments(
            spark, write_files(tmp_path, {"a.csv": [HEADER, EDGE_CASE_LINES[0]]})
        ).count()
        == 1
    )
    with pytest.raises(OSError, match="_late/b.csv"):
        stage_payments(spark, write_files(tmp_path, {"_late/b.csv": [HEADER]}))


def test_label_that_overflows_bigint_becomes_null(spark, tmp_path):
    labels = {
        "1e30": None,
        "-1e30": None,
        "9223372036854775808": None,
        "9223372036854775807": 2**63 - 1,
        "1e3": 1000,
    }
    source = write_files(
        tmp_path, {"a.csv": [HEADER, *[f",{label},,,,,,,,{label}" for label in labels]]}
    )
    assert dict(records(stage_payments(spark, source)["customer", "fraud"])) == labels


def test_bom_is_part_of_header_for_both_folder_and_table_sources(spark, tmp_path):
    bom_lines = ["\ufeff" + HEADER, EDGE_CASE_LINES[0]]
    files = {
        "a.csv": bom_lines,
        "_b.csv": bom_lines,
        "c.csv": ["\ufeff", HEADER, EDGE_CASE_LINES[0]],
        "d.csv": [HEADER, "1"],
    }
    lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]
    from_table = Delivery.from_lines(
        create_small_df(
            spark, lines, "file_path string, line_no bigint, line_text string"
        )
    )
    with open_delivery(spark, write_files(tmp_path, files)) as from_folder:
        assert_same_rows(
            from_folder.files.rows.drop("file_id"),
            from_table.files.rows.drop("file_id"),
        )
        assert_same_rows(validate_lines(from_folder), validate_lines(from_table))
        assert records(get_valid_rows(validate_lines(from_folder))[["file_path"]]) == [
            ("d.csv",)
        ]


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        stage_payments(
            spark, write_files(tmp_path, {"notes.txt": ["hello"], "A.CSV": [HEADER]})
        )


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    header = "i, 'a.b' ,flag,text,none"
    source = write_files(
        tmp_path,
        {
            "1.csv": [header, "1,2,True,3", "NA,' 4 '"],
            "x/2.csv": [header, "5,.5,FALSE,U,"],
        },
    )
    staged_df = stage_untyped(spark, source).drop("row_id", "file_path")
    assert (
        staged_df.schema.simpleString()
        == "struct<i:bigint,a.b:double,flag:boolean,text:string,none:double>"
    )
    assert records(staged_df) == [
        (1, 2.0, True, "3", None),
        (5, 0.5, False, "U", None),
        (None, 4.0, None, None, None),
    ]


def test_untyped_files_support_existing_key_and_unnamed_columns(spark, tmp_path):
    staged_df = stage_untyped(
        spark, write_files(tmp_path, {"1.csv": [",row_id", "a,70"], "blank.csv": [" "]})
    )
    assert [row.asDict() for row in staged_df.collect()] == [
        {"file_path": "1.csv", "column_1": "a", "row_id": 70}
    ]


def test_untyped_files_must_conform_to_a_single_header(spark, tmp_path):
    source = write_files(tmp_path, {"1.csv": ["a,b", "1,2,3"], "2.csv": ["b,a"]})
    with pytest.raises(ValueError, match="share one readable header"):
        stage_untyped(spark, source)
    with pytest.raises(Exception, match="Line 2 of 1.csv"):
        stage_untyped(spark, source, dialect=Dialect("1.*"))


def test_writes_one_cleaned_table_per_header_with_schema_inferred_across_files(
    spark, tmp_path
):
    header = "n, 'flag' ,zipcodeOri,zipMerchant,text,none,fraud"
    files = {
        "1.csv": [
            header,
            "1,True,7,1,b,,0.9",
            ",,07,1,a,,1",
            "9,x,8,1,a,,yes",
            "9,x,8,1,a,,1e30",
            "'",
            ",,,,,,,",
        ],
        "deep/2.csv": [
            header.replace(" ", ""),
            "2,FALSE,7,1,NA,,-1.5",
            "100,true,7,2,b",
        ],
        "other.csv": ["a,A,", "1.5,x"],
        "empty.csv": ["only,names"],
        "bad.csv": ["'a,b", "1,2"],
    }
    cells_df = load_untyped_csv(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert records(
        cells_df.where("file_path = '1.csv' AND line_no = 3").drop(
            "file_path", "line_no"
        )
    ) == [
        (1, "n", "bigint", None, 1.5),
        (2, "flag", "boolean", "false", None),
        (4, "zipMerchant", "bigint", None, 1.0),
        (5, "text", "string", "a", None),
        (6, "none", "double", None, None),
        (7, "fraud", "bigint", None, 1.0),
    ]
    version = Versions.at(spark, str(tmp_path / "out")).current()
    tables = {
        tuple(df.columns): records(df)
        for df in map(spark.read.parquet, version.glob("tables/*"))
    }
    assert tables == {
        ("n", "flag", "zipMerchant", "text", "none", "fraud"): [
            (1.0, True, 1, "b", None, 0),
            (1.5, False, 1, "a", None, 1),
            (2.0, False, 1, "a", None, -1),
        ],
        ("a#1", "A#2", "#3"): [(1.5, "x", None)],
        ("only", "names"): [],
    }
    reasons = {
        4: "bad_label",
        5: "bad_label",
        6: "quoting",
        7: "too_many_fields",
        2: "header",
    }
    assert dict(records(version.read("rejected")["line_no", "reason"])) == reasons
    assert records(version.read("rejected_files")) == [("bad.csv", "'a,b", "header")]
    report_df = (
        version.read("columns")
        .where("column_name IN ('zipcodeOri', 'fraud')")
        .drop("header_id")
    )
    assert records(report_df) == [
        (3, "zipcodeOri", "bigint", True, 4, 0),
        (7, "fraud", "bigint", False, 4, 1),
    ]


def test_multiline_records_are_reassembled_across_blocks_and_chunks(
    spark, tmp_path, either_scale
):
    rng = random.Random(8)
    fragments = [
        "\n",
        "\r\n",
        "\r",
        "'",
        ",",
        "x",
        " ",
        "\nid,memo,note\n",
        '"',
        "\\",
        "\n\n",
        ",'",
        "',",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 7))) for _ in range(300)
    ] + ["long\n" * 130] * 2
    rows = list(zip(range(151), texts[::2], texts[1::2]))
    csv_records = [
        ",".join([str(i), *["'" + text.replace("'", "''") + "'" for text in fields]])
        for i, *fields in rows
    ]
    files = {
        "a.csv": ["id,memo,note", *csv_records],
        "reordered.csv": [
            "'no\nte',memo,id",
            "x,it's,-1",
            "",
            "x,NA,-2",
            "x,y,three",
            "x,'a\nb'c,4",
        ],
        "cut.csv": ["id,memo,note", "-3,whole,", "-4,'never", "closed"],
    }
    source = write_files(tmp_path / "in", files, "\r\n")
    output = str(tmp_path / "out")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        loaded_df = load_multiline_csv(
            spark, source, output, "id bigint, memo string, note string"
        )
    assert_same_rows(loaded_df, [*rows, (-1, "it's", None), (-2, None, None)])
    version = Versions.at(spark, output).current()
    assert records(version.read("rejected_files")["file_path", "reason"]) == [
        ("cut.csv", "unclosed_quote")
    ]
    reasons = {
        2: "unclosed_quote",
        3: "unclosed_quote",
        4: "unclosed_quote",
        6: "bad_value",
        7: "quoting",
    }
    assert dict(records(version.read("rejected")["line_no", "reason"])) == reasons


def test_file_with_unclosed_quote_is_rejected_line_by_line(
    spark, tmp_path, either_scale
):
    truncated_lines = [
        "id,memo",
        "1,'two",
        "lines'",
        "2,'stray",
        *[f"{i},plain" for i in range(3, 400)],
    ]
    source = write_files(
        tmp_path / "in",
        {
            "cut.csv": truncated_lines,
            "sound.csv": truncated_lines[:3],
            "no header.csv": ["'id", "1"],
        },
    )
    with open_delivery(spark, source, Dialect(multiline=True)) as delivery:
        raw_lines_df = delivery.lines.where("file_path = 'cut.csv'")[
            "line_no", "line_text"
        ]
        assert records(raw_lines_df) == list(enumerate(truncated_lines, 1))
        loaded_df = load_with_schema(
            delivery,
            StructType.fromDDL("id bigint, memo string"),
            str(tmp_path / "out"),
        )
    assert records(loaded_df) == [(1, "two\nlines")]

    version = Versions.at(spark, str(tmp_path / "out")).current()
    assert records(version.read("broken_records")) == [
        (
            "cut.csv",
            4,
            len(truncated_lines),
            len("\n".join(truncated_lines[3:])),
            "unclosed_quote",
        ),
        ("no header.csv", 1, 2, 5, "unclosed_quote"),
    ]
    rejected_df = version.read("rejected").where("file_path = 'cut.csv'")[
        "line_no", "reason", "line_text"
    ]
    assert records(rejected_df) == [
        (line_no, "unclosed_quote", text)
        for line_no, text in enumerate(truncated_lines[1:], 2)
    ]


def test_max_record_bytes_rejects_oversized_record_between_stray_quotes(
    spark, tmp_path, either_scale
):
    lines_at_limit = ["1,'" + "x" * 94, "y'"]
    lines_over_limit = ["2,'stray", *[f"{i},plain" for i in range(3, 90)], "90,stray'"]
    source = write_files(
        tmp_path / "in",
        {"a.csv": ["id,memo", *lines_at_limit, *lines_over_limit, "91,last"]},
    )
    staged_df = stage_untyped(
        spark,
        source,
        str(tmp_path / "out"),
        Dialect(multiline=True, max_record_bytes=100),
    )
    assert records(staged_df["id", "memo"]) == [(1, "x" * 94 + "\ny"), (91, "last")]
    malformed_df = (
        Versions.at(spark, str(tmp_path / "out")).current().read("broken_records")
    )
    assert records(malformed_df) == [
        ("a.csv", 4, 92, len("\n".join(lines_over_limit)), "record_too_long")
    ]


def make_files_with_distinct_headers(n_headers: int) -> dict[str, list[str]]:
    """Build one file per header, varying the column names, count and type order, with one missing value per column."""
    samples_by_type = [("7", "9"), ("0.5", "1"), ("True", "true"), ("b", "a")]
    files = {}
    for file_no in range(n_headers):
        columns = [
            (f"c{file_no}_{i}", *samples_by_type[(file_no + i) % 4], "NA")
            for i in range(1 + file_no % 5)
        ]
        files[f"{file_no}.csv"] = list(map(",".join, zip(*columns)))
    return files


def assert_has_cleaned_tables(output, n_headers: int) -> None:
    cleaned_columns = [
        ("int64", [7, 8, 9]),
        ("double", [0.5, 0.75, 1]),
        ("bool", [True] * 3),
        ("string", ["a", "a", "b"]),
    ]
    tables = [pq.read_table(path) for path in output.glob("v*/tables/*")]
    actual = [
        [(c.name, str(c.type), sorted(table[c.name].to_pylist())) for c in table.schema]
        for table in tables
    ]
    expected = [
        [(f"c{n}_{i}", *cleaned_columns[(n + i) % 4]) for i in range(1 + n % 5)]
        for n in range(n_headers)
    ]
    assert sorted(actual) == sorted(expected)


def test_job_count_does_not_scale_with_header_count(spark, tmp_path):
    n_jobs = {}
    for n_headers in (5, 205):
        source, output = (
            write_files(
                tmp_path / f"in{n_headers}", make_files_with_distinct_headers(n_headers)
            ),
            tmp_path / "out",
        )
        n_jobs[n_headers] = count_jobs(
            spark, lambda: load_untyped_csv(spark, source, str(output / str(n_headers)))
        )
        assert_has_cleaned_tables(output / str(n_headers), n_headers)
    assert n_jobs[205] <= n_jobs[5] + 3


def test_writes_same_tables_without_arrow_filesystem(
    spark, tmp_path, without_arrow_store
):
    load_untyped_csv(
        spark,
        write_files(tmp_path / "in", make_files_with_distinct_headers(5)),
        str(tmp_path / "out"),
    )
    assert_has_cleaned_tables(tmp_path / "out", 5)


def test_skewed_header_is_written_by_multiple_tasks(
    spark, tmp_path, at_scale, monkeypatch
):
    monkeypatch.setattr(many_tables, "FILE_BYTES", 2_000)
    numbers = [2**63 - 1 - i for i in range(300)]
    source = write_files(
        tmp_path / "in",
        {"large.csv": ["n", *map(str, numbers)], "small.csv": ["m", "1"]},
    )
    load_untyped_csv(spark, source, str(tmp_path / "out"))
    small_dir, large_dir = sorted(
        (tmp_path / "out").glob("v*/tables/*"),
        key=lambda path: len(list(path.iterdir())),
    )
    assert pq.read_table(small_dir).to_pydict() == {"m": [1]}
    assert sorted(pq.read_table(large_dir)["n"].to_pylist(), reverse=True) == numbers
    assert max(pq.read_metadata(file).num_rows for file in large_dir.iterdir()) < 60
