"""Tests for loading compressed and BOM-prefixed files. The data is synthetic, and some files are deliberately corrupt."""

import bz2
import codecs
import gzip
import io
import lzma
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from paysieve import EXPORTED, Dialect, Folder, Versions, prepare
from paysieve.plans.exports import load_export
from paysieve.sources.staging import stage_payments, stage_untyped
from paysieve.sources.unpacking import StorageReadError, unpacked
from paysieve.streaming.ingest import CsvIngest
from tests.odd_tables import HEADER, EDGE_CASE_LINES
from tests.support import assert_same_rows, records


def zipped(*contents: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("folder/", b"")
        for index, content in enumerate(contents):
            archive.writestr(f"folder/{index}.csv", content)
    return buffer.getvalue()


COMPRESSORS = {
    ".csv": bytes,
    ".csv.gz": gzip.compress,
    ".csv.bz2": bz2.compress,
    ".csv.xz": lzma.compress,
    ".zip": zipped,
}


def write_bytes(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_all_codecs_load_with_or_without_bom_and_corrupt_files_are_rejected(
    spark, tmp_path, either_scale
):
    files, expected = {}, []
    for suffix, compress in COMPRESSORS.items():
        for name, bom in {
            "a": b"",
            "deep/b": codecs.BOM_UTF8,
            "_hidden": codecs.BOM_UTF8,
        }.items():
            files[name + suffix] = compress(
                bom + f"'n',memo\r\n{len(files)},'é,\r\n\nn,memo'\r\n0,'it''s'".encode()
            )
            expected += [
                (name + suffix, len(files) - 1, "é,\r\n\nn,memo"),
                (name + suffix, 0, "it's"),
            ]
    # If any of these lines reached schema inference, n would be a string.
    # The first megabyte decompresses before the corruption is detected.
    text_csv = b"n,memo\n" + (b"word," + b"x" * 5_000 + b"\n") * 300
    corrupt_files = {
        "cut.csv.gz": gzip.compress(text_csv)[:-12],
        "cut.csv.bz2": bz2.compress(text_csv)[:-12],
        "cut.csv.zip": zipped(text_csv)[:-12],
        "wrong sum.csv.gz": gzip.compress(text_csv)[:-8] + bytes(8),
        "not packed.csv.xz": text_csv,
        "two members.zip": zipped(text_csv, text_csv),
        "empty.zip": b"",
    }
    other_files = {
        "open.csv.gz": gzip.compress(b"other\nword\n'never closed\n"),
        "notes.txt.gz": gzip.compress(text_csv),
    }

    staged_df = stage_untyped(
        spark,
        write_bytes(tmp_path / "in", files | corrupt_files | other_files),
        str(tmp_path),
        EXPORTED,
    )
    assert staged_df.dtypes[2:] == [("n", "bigint"), ("memo", "string")]
    assert_same_rows(staged_df.drop("row_id"), expected)
    rejected_df = (
        Versions.at(spark, str(tmp_path))
        .current()
        .read("rejected_files")["file_path", "reason"]
    )
    assert dict(records(rejected_df)) == dict.fromkeys(corrupt_files, "damaged") | {
        "open.csv.gz": "unclosed_quote"
    }


def test_storage_error_is_not_treated_as_file_corruption():
    class FailingReader(pa.BufferReader):
        def readinto(self, buffer):
            raise OSError("The connection was reset.")

    with pytest.raises(StorageReadError), unpacked(
        FailingReader(bz2.compress(b"a")), "a.csv.bz2"
    ) as stream:
        stream.read()


def test_load_export_infers_schema_cleans_data_and_writes_reports(spark, tmp_path):
    header = b"row_id,n,flag,zipcodeori,memo,none,fraud\n"
    files = {
        "a.csv.gz": gzip.compress(
            codecs.BOM_UTF8 + header + b"1,1,True,7,'b\nb',,0.9\n2,,,7,'a',,1.5\n"
        ),
        "b.zip": zipped(
            header
            + b"3,2,FALSE,,NA,,-1.0\n4,100,true,7,'b\nb',,\n5,100,true,7,'b\nb',,1e30\n"
        ),
    }
    loaded = load_export(
        spark, write_bytes(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert records(loaded.cleaned.drop("file_path")) == [
        (1, 1.0, True, "b\nb", None, 0),
        (2, 1.5, False, "a", None, 1),
        (3, 2.0, False, "a", None, -1),
    ]
    assert records(loaded.cells().where("row_id = 2").drop("row_id")) == [
        ("flag", "boolean", "false", None),
        ("fraud", "bigint", None, 1.0),
        ("memo", "string", "a", None),
        ("n", "bigint", None, 1.5),
        ("none", "double", None, None),
    ]
    reports = Versions.at(spark, str(tmp_path / "out")).current() / "reports"
    assert set(records(reports.read("profile")["n_rows", "n_columns"])) == {(5, 5)}
    missing_counts = {"n": 1, "flag": 1, "memo": 1, "none": 5, "fraud": 2}
    assert (
        dict(records(reports.read("missing_cells")["column_name", "n_missing"]))
        == missing_counts
    )


def test_bom_and_decompression_options_apply_independently_to_payment_files(
    spark, tmp_path
):
    content = f"{HEADER}\n{EDGE_CASE_LINES[0]}\n".encode()
    files = {
        "plain.csv": content,
        "marked.csv": codecs.BOM_UTF8 + content,
        "packed.csv.gz": gzip.compress(content),
    }
    source = write_bytes(
        tmp_path / "in", files | {"cut.csv.gz": gzip.compress(content * 20_000)[:-9]}
    )
    for dialect, extra_file in {
        Dialect(skip_marks=True): "marked.csv",
        Dialect(unpack=True): "packed.csv.gz",
    }.items():
        assert records(
            stage_payments(spark, source, dialect=dialect)[["file_path"]]
        ) == [(extra_file,), ("plain.csv",)]
    assert (
        stage_payments(
            spark, f"{source}/packed.csv.gz", dialect=Dialect("*", unpack=True)
        ).count()
        == 1
    )

    job = CsvIngest(source, Folder(spark, str(tmp_path / "out")), EXPORTED)
    job.catch_up()
    assert records(job.payments()[["file_path"]]) == sorted(zip(files))


def test_prepare_runs_end_to_end_on_exported_files(spark, tmp_path):
    lines = [
        "category,amount,fraud",
        *[f"'kind\n{i % 2}',{i}.5,{int(i < 5)}" for i in range(20)],
    ]
    source = write_bytes(
        tmp_path / "in",
        {"all.zip": zipped(codecs.BOM_UTF8 + "\n".join(lines).encode())},
    )
    prepared = prepare(
        spark, source, str(tmp_path / "out"), source_format="exported-csv"
    )
    assert prepared.fitted.feature_names == ("category", "amount")
    assert set(records(prepared.cleaned[["category"]])) == {("kind\n0",), ("kind\n1",)}
    assert (prepared.train.count(), prepared.test.count()) == (24, 6)
