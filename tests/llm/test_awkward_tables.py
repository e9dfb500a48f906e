"""Contract tests for edge-case inputs, shared by all operators that annotate or rewrite documents."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from paysieve.llm.exact_dedup import mark_exact_copies
from paysieve.llm.jaccard_join import cluster_similar
from paysieve.llm.line_dedup import remove_repeated_lines
from paysieve.llm.lm_scoring import score_documents
from paysieve.llm.mixing import assign_cyclic_weights, mix_sources
from paysieve.llm.pii import pseudonymize
from paysieve.llm.quality import judge_quality
from paysieve.llm.sharding import shuffle_into_shards
from paysieve.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_text, table
from tests.support import assert_same_rows, records

A, B, C = (generate_text(random.Random(seed), 60) for seed in range(3))

# A duplicate row, the same text with a null id, two texts that share an id, and an all-null row.
ROWS = [
    (1, A, "en", "x"),
    (1, A, "en", "x"),
    (None, A, None, "x"),
    (2, B, "en", None),
    (2, C, "en", None),
    (None,) * 4,
]

# Each entry is (operator, output column to check, expected value for each row in ROWS).
OPERATORS = {
    "exact": (mark_exact_copies, "kept", [True, False, False, True, True, True]),
    "similar": (cluster_similar, "kept", [True, False, False, True, True, True]),
    "lines": (remove_repeated_lines, "text", [A, "", "", B, C, None]),
    "passages": (remove_repeated_passages, "text", ["", "", "", B, C, None]),
    "quality": (judge_quality, "kept", [True] * 5 + [False]),
    "pii": (lambda docs: pseudonymize(docs, "made up"), "text", [A, A, A, B, C, None]),
    "shards": (lambda docs: shuffle_into_shards(docs, 6), "slot", [0] * 6),
    "mix": (
        lambda docs: mix_sources(docs, assign_cyclic_weights(docs, [3, 2]), budget=2),
        "copies",
        [2] * 6,
    ),
    "scores": (lambda docs: score_documents(docs, 1), "n_known", [61] * 5 + [1]),
}

# Expected output ids for ROWS, for the pipeline stages whose ids do not depend on random sampling.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, None, 2, 2],
    "line_dedup": [1, 2, 2],
    "near_duplicates": [1, 2, 2, None],
    "sentencepiece": [1, 1, None, 2, 2] * 2 + [None],
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_null_ids_duplicate_ids_and_column_name_conflicts(spark, name):
    operator, column, expected_values = OPERATORS[name]
    result = operator(
        table(spark, ROWS).withColumns(
            {col_name: F.lit("mine") for col_name in CONFLICTING_COLUMN_NAMES}
        )
    )
    result_rows = result.toArrow().to_pylist()
    assert_same_rows(
        [(row["doc_id"], row[column]) for row in result_rows],
        [(row[0], x) for row, x in zip(ROWS, expected_values)],
    )

    assert len({col_name.lower() for col_name in result.columns}) == len(result.columns)
    passthrough_columns = [
        col_name
        for col_name in CONFLICTING_COLUMN_NAMES
        if col_name not in ("kept", "size", "N_WORDS")
    ]
    assert {
        row[col_name] for row in result_rows for col_name in passthrough_columns
    } == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    operator, column, _ = OPERATORS[name]
    assert operator(table(spark, [])).select(column).collect() == []


@pytest.mark.parametrize("name, stage", STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    extra_columns = {
        "n_chars": F.lit(None).cast("bigint"),
        **{
            col_name: F.lit("mine")
            for col_name in [*CONFLICTING_COLUMN_NAMES, "copies"]
        },
    }
    result = stage(spark, table(spark, ROWS).withColumns(extra_columns), "unused")
    assert (result.columns == DOCUMENT_COLUMNS) == (name != STAGES[-1][0])
    if name in EXPECTED_IDS_BY_STAGE:
        assert_same_rows(result.select("doc_id"), zip(EXPECTED_IDS_BY_STAGE[name]))
    else:
        # Source x should contribute a third of the 300 words.
        counts_by_source = dict(
            records(result.dropna(subset="text").groupBy("source").count())
        )
        assert counts_by_source["x"] in (1, 2) and counts_by_source[None] in (3, 4)
    assert stage(spark, table(spark, []).withColumns(extra_columns), "unused").isEmpty()
