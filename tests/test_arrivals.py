"""Tests for new file discovery: file listing, the manifest and the ingest job that uses both."""

import time

import pytest

from paysieve.sources import listing
from paysieve.sources.folders import Folder, ScratchFolder, Versions, scratch_scope
from paysieve.sources.manifest import Manifest
from paysieve.sources.tables import create_small_df
from paysieve.streaming import ingest
from tests.odd_tables import EDGE_CASE_FILE_NAMES, HEADER, write_files
from tests.support import count_jobs, records


def test_listing_finds_all_files_and_uses_more_jobs_for_large_trees(
    spark, tmp_path, monkeypatch
):
    names = [
        *EDGE_CASE_FILE_NAMES,
        *[f"{i % 7}/{i % 5}/{i % 3}/{i}.csv" for i in range(60)],
        "a/b/c/d/e/f/g/h/deep.csv",
    ]
    source = write_files(tmp_path, dict.fromkeys([*names, "0/notes.txt"], ["four"]))

    def check_listing():
        listed_files = listing.list_files(
            spark, source, lambda path: path.endswith(".csv")
        )
        assert records(listed_files.rows) == [
            (name, 5) for name in sorted(names)
        ] and listed_files.n_rows == len(names)

    n_jobs = count_jobs(spark, check_listing)
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 2)
    assert count_jobs(spark, check_listing) > n_jobs
    with pytest.raises(FileNotFoundError):
        listing.list_files(spark, f"{source}/absent", bool)


def test_manifest_compacts_parts_and_stores_each_path_once(spark, tmp_path):
    versions, manifest = Versions.at(spark, str(tmp_path)), Manifest({})
    paths_df = create_small_df(
        spark, [(f"{number:02}",) for number in range(1, 14)], "file_path string"
    )
    for number in range(1, 12):
        with versions.publish(number) as version:
            manifest = manifest.with_batch(
                paths_df.where(f"file_path = '{number:02}'"), version
            )
    assert sorted(manifest.parts) == [8, 10, 11] and Manifest.of(versions) == manifest
    assert [
        manifest.parts[number].read("manifest").count() for number in (8, 10, 11)
    ] == [8, 2, 1]
    assert records(manifest.newcomers(paths_df)) == [("12",), ("13",)]


def test_driver_collects_only_new_files_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    batches, open_files = [], ingest.open_files

    def spy(spark, folder, sizes, dialect):
        batches.append(sorted(sizes))
        return open_files(spark, folder, sizes, dialect)

    monkeypatch.setattr(ingest, "open_files", spy)
    monkeypatch.setattr(ingest, "BATCH_FILES", 20)
    initial_files = sorted(f"{'_' * (i % 2)}day/{i}.csv" for i in range(30))
    source = write_files(tmp_path / "in", dict.fromkeys(initial_files, [HEADER, "1"]))
    ingest.CsvIngest(source, Folder(spark, str(tmp_path / "out"))).catch_up()
    write_files(tmp_path / "in", {"day/new.csv": [HEADER, "2"], "empty.csv": []})
    job = ingest.CsvIngest(source, Folder(spark, str(tmp_path / "out")))
    job.catch_up()
    job.catch_up()
    assert batches == [
        initial_files[:20],
        initial_files[20:],
        ["day/new.csv", "empty.csv"],
    ]
    assert list(job.versions.published()) == [1, 2, 3]
    assert records(job.payments()[["row_id"]]) == list(zip(range(2, 64, 2)))


def test_running_job_discovers_new_hidden_file(spark, tmp_path):
    source = write_files(tmp_path / "in", {"upload": [HEADER, "1"]})
    job = ingest.CsvIngest(source, Folder(spark, str(tmp_path / "out")))
    query = job.start(processingTime="200 milliseconds")
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        (tmp_path / "in/upload").rename(tmp_path / "in/_late.csv")
        deadline = time.monotonic() + 120
        while (
            query.isActive and not job.versions.latest() and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    assert records(job.result()) == [("_late.csv", 1, 0, 0, 1)]


def test_ingest_works_without_arrow_filesystem(spark, tmp_path, without_arrow_store):
    source = write_files(tmp_path / "in", {"a b/[1].csv": [HEADER, "1"]})
    job = ingest.CsvIngest(source, Folder(spark, str(tmp_path / "out")))
    assert records(job.catch_up()) == [("a b/[1].csv", 1, 0, 0, 1)]


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_scratch_folder() -> ScratchFolder:
        folder = ScratchFolder.create(spark)
        folder.touch("file")
        return folder

    preexisting = create_scratch_folder()
    with scratch_scope():
        with scratch_scope() as retain:
            intermediate = create_scratch_folder()
            result = create_scratch_folder()
            retain(result)
        assert [
            bool(folder.glob("file")) for folder in (preexisting, intermediate, result)
        ] == [True, False, True]
    assert preexisting.glob("file") and not result.glob("file")
