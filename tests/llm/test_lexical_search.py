import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm import lexical_search, postings
from paysieve.llm.lexical_search import LexicalIndex
from paysieve.sources.folders import Folder
from tests.llm.brute_force import find_top_k_matches
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, records


def test_top_k_results_match_brute_force(spark, tmp_path, either_scale, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 16_000)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 10)
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 50, vocabulary=200)
    texts = [*EDGE_CASE_TEXTS, "it's 2-WAY_radio; É!", *[duplicate_text] * 150]
    texts += [
        generate_text(
            rng, int(rng.lognormvariate(3, 1)), vocabulary=rng.choice([20, 200])
        )
        for _ in range(300)
    ]
    texts = rng.sample(texts, len(texts))
    queries = [
        *EDGE_CASE_TEXTS,
        "Way 2 É",
        "unknown",
        duplicate_text,
        *[generate_text(rng, n, vocabulary=200) for n in range(1, 20)],
    ]

    LexicalIndex.build(documents(spark, texts), Folder(spark, str(tmp_path)))
    index = LexicalIndex.load(Folder(spark, str(tmp_path)))
    assert_same_rows(
        index.search(documents(spark, queries), 7, id_column="doc_id"),
        find_top_k_matches(texts, queries, 7),
    )

    duplicate_ids = [i for i, text in enumerate(texts) if text == duplicate_text]
    shard_assignments = (
        index.postings.select("shard", F.explode("docs").alias("doc"))
        .where(F.col("doc").isin(duplicate_ids))
        .distinct()
    )
    assert (
        max(n for _, n in shard_assignments.groupBy("shard").count().collect())
        < len(duplicate_ids) / 3
    )


def test_duplicate_and_null_rows_are_separate_documents_and_queries(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "c"), (None, None)]
    docs = table(spark, rows).withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "score", "length"]}
    )
    result = LexicalIndex.build(docs).search(docs, id_column="doc_id")
    ids, texts = zip(*rows)
    expected = [
        (ids[query], rank, ids[doc], score)
        for query, rank, doc, score in find_top_k_matches(texts, texts, 10)
    ]
    assert_same_rows(result, expected)


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = table(spark, [])
    non_empty_df = documents(spark, ["word"])
    assert (
        LexicalIndex.build(empty_df).search(non_empty_df, id_column="doc_id").isEmpty()
    )
    index = LexicalIndex.build(non_empty_df)
    assert records(index.search(empty_df, id_column="doc_id")) == []
    with pytest.raises(ValueError, match="at least 1"):
        index.search(non_empty_df, 0)


def test_postings_are_sorted_by_stratum_and_tf_and_low_scoring_strata_are_pruned():
    texts = ["a", "a a a", "a", "a a", "a b", "a b", "a b"]
    shard_data = {
        "shard": [0] * 7,
        "stratum": [20, 20, 20, 90, 300, 400, 500],
        "doc": range(7),
        "text": texts,
    }
    (posting_lists,) = postings.invert(pa.record_batch(shard_data))
    runs = posting_lists.to_pylist()[0]
    assert list(zip(runs["strata"], runs["tfs"], runs["counts"]))[:3] == [
        (20, 3, 1),
        (20, 1, 2),
        (90, 2, 1),
    ]
    assert runs["docs"] == [1, 0, 2, 3, 4, 5, 6]

    weighted_shard = postings.Shard(
        posting_lists.append_column("weight", pa.array([1, 1]))
    )
    assert weighted_shard.best(np.array([0]), 2)[0].tolist() == [1, 0]
    assert weighted_shard.n_visits == 1
