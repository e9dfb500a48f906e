import random
import re

import pytest

from paysieve.llm.corpus import Corpus
from paysieve.llm.jaccard_join import cluster_similar
from paysieve.llm.line_dedup import remove_repeated_lines
from paysieve.llm.substring_dedup import remove_repeated_passages
from paysieve.operators.measured import materialize_as_parquet
from paysieve.session import BROADCAST_BYTES_KEY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import get_physical_plan, records


def marks(spark):
    return materialize_as_parquet(
        spark.range(0, len(EDGE_CASE_TEXTS), 2).selectExpr("id AS doc", "-id AS mark")
    )


def test_bucketed_texts_are_not_shuffled_or_sorted_again(spark, at_scale):
    # The marks table is too large to broadcast, and fits a hash join only when split across all 11 buckets.
    spark.conf.set(BROADCAST_BYTES_KEY, marks(spark).n_bytes // 10)
    docs = documents(spark, EDGE_CASE_TEXTS)
    corpus = Corpus.of(
        docs.repartitionById(11, docs["doc_id"].cast("int")), "doc_id", "text"
    )
    assert (
        corpus.join(marks(spark), "left_anti", again=True).count()
        == len(EDGE_CASE_TEXTS) // 2
    )

    joined = corpus.join(marks(spark)).select("doc", corpus.column("text"), "mark")
    plan = get_physical_plan(joined)
    assert (
        "Bucketed: true" in plan
        and plan.count("Arguments: hashpartitioning") == 1
        and "Sort" not in plan
    )
    assert records(joined) == [
        (i, text, None if i % 2 else -i) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_broadcast_join_does_not_bucket_or_shuffle_texts(spark):
    corpus = Corpus.of(documents(spark, EDGE_CASE_TEXTS), "doc_id", "text")
    plan = get_physical_plan(corpus.join(marks(spark), again=True))
    assert "Bucketed" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "operator, stays, expected",
    [
        (cluster_similar, "kept", [0, 2]),
        (remove_repeated_lines, "n_exact_removed + n_near_removed = 0", [0, 2]),
        (remove_repeated_passages, "n_removed = 0", [2]),
    ],
)
def test_filtering_operator_output_does_not_shuffle_bucketed_texts(
    spark, at_scale, operator, stays, expected
):
    original, other = (generate_text(random.Random(seed), 60) for seed in (1, 2))
    texts = [original, original, other, original + "s"]
    filtered = operator(documents(spark, texts)).where(stays)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", get_physical_plan(filtered))
    assert exchange_inputs and not any(
        "_column" in columns for columns in exchange_inputs
    )
    assert collect_by_doc_id(filtered, "text") == [texts[i] for i in expected]
