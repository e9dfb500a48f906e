"""Streaming jobs must match a single uninterrupted run despite out-of-order input, batching and crashes."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paysieve.cli import main
from paysieve.queries import streams
from paysieve.sources.daily import DailyTable
from paysieve.sources.delivery import Delivery
from paysieve.sources.folders import Folder
from paysieve.sources.payment_csv import (
    validate_lines,
    get_rejected_lines,
    get_valid_rows,
)
from paysieve.sources.tables import read_table, stream_feed, stream_verdicts
from paysieve.streaming.balance import ClassBalance
from paysieve.streaming.current import CurrentPayments
from paysieve.streaming.ingest import CsvIngest
from paysieve.streaming.labelling import LabelledPaymentStream
from tests.odd_tables import (
    EDGE_CASE_FILE_NAMES,
    HEADER,
    EDGE_CASE_FILES,
    EDGE_CASE_LINES,
    START,
    write_files,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    capture_scan_locations,
    stop,
)

EQUIVALENT_SQL = {
    streams.stream_stage_feed: streams.CURRENT_PAYMENTS_SQL,
    streams.stream_class_balance: streams.DAILY_CLASS_BALANCE_SQL,
    streams.stream_null_counts: streams.DAILY_MISSING_CELLS_SQL,
    streams.stream_amount_drift: streams.AMOUNT_DRIFT_SQL,
    streams.stream_unseen_values: streams.UNSEEN_VALUES_SQL,
    streams.stream_transform: streams.MESSAGE_FEATURES_SQL,
    streams.stream_label_join: streams.LABELLED_MESSAGES_SQL,
}


def write_input_chunk(
    source_dir: str, input_dir: Path, chunk_index: int, n_chunks: int
) -> str:
    """Append one chunk of the randomly ordered feed and verdict rows to the tables in `input_dir`."""
    for name in ("payment_feed.parquet", "fraud_verdicts.parquet"):
        table = pq.read_table(Path(source_dir, name))
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table[chunk_index::n_chunks], input_dir / name / f"{chunk_index}.parquet"
        )
    (input_dir / "payments.parquet").write_bytes(
        Path(source_dir, "payments.parquet").read_bytes()
    )
    return str(input_dir)


def run_with_simulated_crash(run, monkeypatch, after_publishing: bool) -> None:
    """Fail the next micro-batch just before or just after it is published, forcing Spark to replay it."""
    original_touch = Folder.touch
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(
            Folder,
            "touch",
            lambda *args: stop(after_publishing and original_touch(*args)),
        )
        run()


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_batching_and_crashes_do_not_change_result(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    def run():
        return query(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))

    write_input_chunk(odd_dir, tmp_path / "inbox", 0, 3)
    run()
    write_input_chunk(odd_dir, tmp_path / "inbox", 1, 3)
    run_with_simulated_crash(run, monkeypatch, after_publishing=False)
    run_with_simulated_crash(run, monkeypatch, after_publishing=True)
    write_input_chunk(odd_dir, tmp_path / "inbox", 2, 3)
    assert_matches_sql(run(), odd_dir, EQUIVALENT_SQL[query])


def test_corrections_update_class_balance_without_scanning_stored_payments(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "output")
    streams.stream_class_balance(
        spark, write_input_chunk(odd_dir, tmp_path / "inbox", 0, 2), output_dir
    )
    input_dir = write_input_chunk(odd_dir, tmp_path / "inbox", 1, 2)
    scan_locations = capture_scan_locations(
        spark, lambda: streams.stream_class_balance(spark, input_dir, output_dir)
    )
    assert {location.rpartition("/")[2] for location in scan_locations} == {
        "1.parquet",
        "report",
    }


def test_label_join_files_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    original_read, files_read = DailyTable.read, []

    def counting_read(table, days):
        files_read[-1] += len(original_read(table, days).inputFiles())
        return original_read(table, days)

    monkeypatch.setattr(DailyTable, "read", counting_read)
    for batch in range(7):
        # Each batch has one row for a new day and one late-arriving row for the first day.
        event_times = {
            2 * batch: START + timedelta(days=3 * batch + 3),
            2 * batch + 1: START,
        }
        messages = [
            {"message_id": i, "row_id": i % 2, "sent_at": event_times[i]}
            for i in event_times
        ]
        verdicts = [
            {"verdict_id": i, "row_id": i % 2, "fraud": 1, "decided_at": event_times[i]}
            for i in event_times
        ]
        write_table(tmp_path / "payment_feed.parquet" / f"{batch}.parquet", messages)
        write_table(tmp_path / "fraud_verdicts.parquet" / f"{batch}.parquet", verdicts)
        sources = stream_feed(spark, str(tmp_path)), stream_verdicts(
            spark, str(tmp_path)
        )
        files_read.append(0)
        joined_df = LabelledPaymentStream(
            *sources, Folder(spark, str(tmp_path / "output")), days=2, max_pieces=2
        ).catch_up()
    assert joined_df.distinct().count() == joined_df.count() == 7 + 7 * 7
    assert 0 < max(files_read[3:]) <= max(files_read[:3])


def test_changes_are_compacted_into_snapshots(spark, odd_dir, tmp_path):
    for chunk_index in range(4):
        feed = stream_feed(
            spark, write_input_chunk(odd_dir, tmp_path / "inbox", chunk_index, 4)
        )
        job = CurrentPayments(
            feed, Folder(spark, str(tmp_path / "output")), compact_after=2
        )
        current_df = job.catch_up()
    assert [
        number
        for number, version in job.versions.published().items()
        if version.glob("snapshot")
    ] == [1, 3]
    assert_matches_sql(current_df, odd_dir, streams.CURRENT_PAYMENTS_SQL)


def test_job_refuses_to_resume_without_checkpoint(spark, odd_dir, tmp_path):
    job = CurrentPayments(stream_feed(spark, odd_dir), Folder(spark, str(tmp_path)))
    with job.versions.publish(1):
        pass
    with pytest.raises(RuntimeError, match="is lost"):
        job.catch_up()


def test_each_new_file_is_staged_exactly_once(spark, odd_dir, tmp_path, monkeypatch):
    files = list(EDGE_CASE_FILES.items())
    input_dir = write_files(tmp_path / "inbox", {"notes.txt": ["nothing yet"]})
    output_dir = str(tmp_path / "output")
    job = CsvIngest(input_dir, Folder(spark, output_dir))
    assert job.catch_up().isEmpty()
    write_files(tmp_path / "inbox", dict(files[:1]))
    main(["ingest", input_dir, output_dir])
    write_files(tmp_path / "inbox", dict(files[1:4]))
    run_with_simulated_crash(job.catch_up, monkeypatch, after_publishing=False)
    run_with_simulated_crash(job.catch_up, monkeypatch, after_publishing=True)
    write_files(tmp_path / "inbox", dict(files[4:]))

    assert records(job.catch_up()) == [
        ("a b/c+d%20/[1].csv", 5, 0, 1, 1),
        ("other/bad header.csv", 0, 1, 0, 0),
        ("other/kinds.csv", 0, 5, 0, 0),
        ("other/lower.csv", 0, 1, 0, 0),
        ("other/one field.csv", 0, 1, 0, 0),
        ("top.csv", 9, 15, 4, 2),
    ]
    expected = validate_lines(
        Delivery.from_lines(read_table(spark, odd_dir, "csv_lines"))
    )
    assert_same_rows(
        job.payments().drop("row_id"), get_valid_rows(expected).drop("row_id")
    )
    assert_same_rows(job.appended("rejected"), get_rejected_lines(expected))
    assert job.payments().select("row_id").distinct().count() == 14


def test_edge_case_file_names_and_labels_do_not_block_staging(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"_first.csv": [HEADER, "1"]})
    job = CsvIngest(input_dir, Folder(spark, str(tmp_path / "output")))
    assert records(job.catch_up()) == [("_first.csv", 1, 0, 0, 1)]
    write_files(tmp_path / "inbox", {"huge.csv": [HEADER, ",,,,,,,,,1e30"]})
    job.catch_up()
    write_files(
        tmp_path / "inbox",
        dict.fromkeys(EDGE_CASE_FILE_NAMES, [HEADER, *EDGE_CASE_LINES[:7]]),
    )
    expected = [
        ("_first.csv", 1, 0, 0, 1),
        ("huge.csv", 1, 0, 0, 1),
        *[(name, 5, 2, 1, 1) for name in EDGE_CASE_FILE_NAMES],
    ]
    assert_same_rows(job.catch_up(), expected)
    assert_same_rows(job.catch_up(), expected)


def test_class_balance_state_row_count_is_bounded_for_sparse_ids(spark, tmp_path):
    def write_labelled_messages(
        file_name: str, first_id: int, labels: list[int | None]
    ) -> None:
        messages = [
            {
                "message_id": first_id + i,
                "row_id": (i - 99) << 40,
                "sent_at": START,
                "step": 2**62 + 1,
                "fraud": label,
            }
            for i, label in enumerate(labels)
        ]
        write_table(tmp_path / "payment_feed.parquet" / file_name, messages)

    (tmp_path / "payment_feed.parquet").mkdir()
    output_folder = Folder(spark, str(tmp_path / "output"))
    write_labelled_messages("first.parquet", 0, [None] * 3_000)
    query = ClassBalance(
        stream_feed(spark, str(tmp_path)), output_folder, n_blocks=16
    ).start(availableNow=True)
    query.awaitTermination()
    assert query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"] == 16

    write_labelled_messages("second.parquet", 3_000, [0] * 90 + [1] * 10 + [7])
    resumed_job = ClassBalance(
        stream_feed(spark, str(tmp_path)), output_folder, n_blocks=999
    )
    assert records(resumed_job.catch_up()) == [(2**62 + 1, 90, 10, 2_899, 9)]
