import pytest
from pyspark.sql import functions as F

from paysieve.llm.exact_dedup import mark_exact_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    uses_python_udf,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "ab",
    "ba",
    "ab",
    "cd",
    "cd",
    "ab ",
    "é",
    "e\u0301",
    *EDGE_CASE_TEXTS[-3:],
    *["hot"] * 90,
]


def compute_expected_rows(select_id):
    groups = [
        [i for i, other in enumerate(TEXTS) if (other or "") == (text or "")]
        for text in TEXTS
    ]
    return [
        (select_id(group), len(group), select_id(group) == i)
        for i, group in enumerate(groups)
    ]


def test_keeps_smallest_id_per_text(spark, either_scale):
    marked = mark_exact_copies(documents(spark, TEXTS))
    assert collect_by_doc_id(
        marked, "keep_id", "group_size", "kept"
    ) == compute_expected_rows(min)
    assert not uses_python_udf(marked)


def test_hash_collisions_do_not_merge_distinct_texts(spark, either_scale):
    marked = mark_exact_copies(documents(spark, TEXTS), keep="largest", digest=F.length)
    assert collect_by_doc_id(
        marked, "keep_id", "group_size", "kept"
    ) == compute_expected_rows(max)


def test_supports_string_ids_and_custom_column_names(spark):
    docs = spark.createDataFrame(
        [("b", "same"), ("a", "same"), ("c", "other")], "name string, body string"
    )
    marked = mark_exact_copies(docs, id_column="name", text_column="body")
    assert dict(marked.select("name", "keep_id").collect()) == {
        "a": "a",
        "b": "a",
        "c": "c",
    }


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep must be"):
        mark_exact_copies(documents(spark, []), keep="newest")
