"""Test that recurring jobs are idempotent and safe to interrupt."""

import pytest
from pyspark.sql import functions as F

from paysieve import Folder, Preprocessor, Versions
from paysieve.graph.network import NODE_TYPES
from paysieve.graph.refresh import refresh_graph
from paysieve.plans.refresh import merge_verdicts, refresh_features, upsert
from paysieve.queries import updates
from paysieve.queries.graph import edges_sql
from paysieve.roles import PAYMENT_COLUMNS
from paysieve.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    records,
    stop,
)


@pytest.fixture
def tables(spark, odd_dir):
    return [
        read_table(spark, odd_dir, name)
        for name in ("payments", "payment_feed", "fraud_verdicts")
    ]


def test_only_committed_versions_are_visible(spark, tmp_path):
    versions = Versions.at(spark, str(tmp_path / "{odd} name"))
    with pytest.raises(FileNotFoundError):
        versions.current()
    for n_rows in (1, 2):
        with versions.publish() as version:
            version.write("rows", spark.range(n_rows))
    with pytest.raises(SimulatedCrash), versions.publish() as version:
        version.write("rows", spark.range(3))
        stop()
    assert list(versions.published()) == [0, 1]
    assert versions.current().read("rows").count() == 2


def test_upsert_is_incremental_and_idempotent(
    spark, either_scale, odd_dir, tables, tmp_path
):
    history_df, feed_df, _ = tables
    for batch_df in (
        feed_df.where("message_id >= 75"),
        feed_df.where("message_id < 100"),
        feed_df,
    ):
        merged_df = upsert(history_df, batch_df, str(tmp_path))
    result_df = merged_df.select("row_id", "action", "message_id", *PAYMENT_COLUMNS)
    assert_matches_sql(result_df, odd_dir, updates.MERGED_PAYMENTS_SQL)
    first_version, second_version = (
        Versions.at(spark, str(tmp_path)).published().values()
    )
    assert (
        second_version.read("changes").count()
        < 75
        < first_version.read("snapshot").count()
    )


def test_failed_refresh_leaves_features_and_fitted_state_consistent(
    spark, tables, tmp_path, monkeypatch
):
    history_df, feed_df, verdicts_df = tables
    initial_df = refresh_features(
        history_df, feed_df.limit(0), verdicts_df, str(tmp_path)
    )
    monkeypatch.setattr(Folder, "touch", stop)
    with pytest.raises(SimulatedCrash):
        refresh_features(history_df, feed_df, verdicts_df, str(tmp_path))

    version = Versions.at(spark, str(tmp_path)).current()
    assert_same_rows(version.read("features"), initial_df)
    assert (
        Preprocessor.load(version / "fitted").scaler.moments[0].n == initial_df.count()
    )
    assert (version / "reports").read("class_counts").agg(F.sum("n")).first()[
        0
    ] == initial_df.count()


def test_unmatched_verdicts_are_written_separately(
    spark, either_scale, odd_dir, tmp_path
):
    updates.merge_late_labels(spark, odd_dir, str(tmp_path))
    unmatched_df = (
        Versions.at(spark, str(tmp_path)).current().read("unmatched_verdicts")
    )
    assert_matches_sql(
        unmatched_df,
        odd_dir,
        "SELECT DISTINCT * FROM fraud_verdicts ANTI JOIN payments USING (row_id)",
    )


def test_merge_verdicts_publishes_new_version_only_on_change(spark, tables, tmp_path):
    history_df, _, verdicts_df = tables
    versions = Versions.at(spark, str(tmp_path))
    for batch_df, n_versions in [
        (verdicts_df.where("verdict_id < 40"), 1),
        (verdicts_df, 2),
        (verdicts_df.union(verdicts_df), 2),
    ]:
        relabelled_df = merge_verdicts(history_df, batch_df, str(tmp_path))
        assert len(versions.published()) == n_versions
    assert_same_rows(
        relabelled_df["row_id", "fraud"],
        versions.current().read("payments")["row_id", "fraud"],
    )


def test_retried_vocabulary_refit_returns_same_code_mapping(spark, odd_dir, tmp_path):
    mapping_df = updates.refit_vocabulary(spark, odd_dir, str(tmp_path))
    assert not mapping_df.where("old_code IS NULL").isEmpty()
    assert_same_rows(
        updates.refit_vocabulary(spark, odd_dir, str(tmp_path)), mapping_df
    )
    assert len(Versions.at(spark, str(tmp_path)).published()) == 2


def test_graph_refresh_is_incremental_atomic_and_idempotent(
    spark, odd_dir, tables, tmp_path, monkeypatch
):
    history_df, feed_df, verdicts_df = tables
    versions = Versions.at(spark, str(tmp_path))
    refresh_graph(
        history_df,
        feed_df.where("message_id < 75"),
        verdicts_df.limit(0),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "touch", stop)
        refresh_graph(*tables, str(tmp_path))
    changes = records(refresh_graph(*tables, str(tmp_path)))
    assert records(refresh_graph(*tables, str(tmp_path))) == changes

    _, old, new = versions.published().values()
    assert_matches_sql(
        new.read("edges"), odd_dir, edges_sql(updates.UP_TO_DATE_PAYMENTS_SQL)
    )
    merged_edges = {row[:2]: row[2:] for row in records(old.read("edges"))} | {
        row[:2]: row[3:] for row in changes
    }
    assert_same_rows(
        new.read("edges"),
        [(*edge, *values) for edge, values in merged_edges.items() if values[0]],
    )

    old_nodes, new_nodes = (
        {
            node
            for row in records(version.read("edges"))
            for node in zip(NODE_TYPES, row)
        }
        for version in (old, new)
    )
    expected = [
        (*node, "inserted" if node in new_nodes else "deleted")
        for node in old_nodes ^ new_nodes
    ]
    assert {row[:2] for row in records(new.read("nodes"))} == new_nodes
    assert_same_rows(new.read("node_changes"), expected)


def test_quarantine_lists_unseen_values(spark, small_dir, tmp_path):
    unseen_df = updates.transform_new_payments(spark, small_dir, str(tmp_path)).where(
        "status = 'unseen'"
    )
    quarantine_df = (
        Versions.at(spark, str(tmp_path))
        .current()
        .read("quarantine")
        .where("size(unseen) > 0")
    )
    assert (
        records(quarantine_df.select("row_id"))
        == records(unseen_df.select("row_id"))
        != []
    )
