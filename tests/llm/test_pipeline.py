"""Integration tests for the corpus pipeline stages."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import (
    STAGES,
    drop_near_duplicates,
    drop_repeated_lines,
    encode_documents,
)
from paysieve.llm.line_dedup import find_original_documents
from paysieve.llm.mixing import add_copy_number
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    replace_random_words,
)
from tests.support import assert_same_rows, records


def test_drops_near_duplicates_reduced_to_fragments_by_line_dedup(spark, tmp_path):
    rng = random.Random(1)
    originals = [[generate_text(rng, 40) for _ in range(8)] for _ in range(20)]
    near_duplicates = [
        [
            replace_random_words(rng, line, 1) if i % 4 == 1 else line
            for i, line in enumerate(o)
        ]
        for o in originals
    ]
    # These two become near-duplicates only after line dedup removes the lines copied from other documents.
    shared_line = generate_text(rng, 200)
    post_dedup_duplicates = [
        [shared_line, *originals[0]],
        [replace_random_words(rng, shared_line, 1), *originals[1]],
    ]
    texts = [
        "\n".join(lines)
        for lines in [*originals, *post_dedup_duplicates, *near_duplicates]
    ]
    documents(spark, texts).withColumn("n_chars", F.length("text")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    line_deduped = drop_repeated_lines(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    assert line_deduped.count() == len(texts)
    result = drop_near_duplicates(spark, line_deduped, str(tmp_path))
    assert collect_by_doc_id(result, "text") == [*texts[: len(originals)], shared_line]


def test_keeps_smallest_id_across_full_int64_range(spark, tmp_path):
    rng = random.Random(4)
    shared = generate_text(rng, 200)
    other = generate_text(rng, 200)
    ids = [-(2**63), -5, 2**62, 2**63 - 1]
    originals = [f"{shared}\nfirst ending", other, other, f"{shared}\nlast words"]
    table(spark, list(zip(ids, originals))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    line_deduped = table(spark, list(zip(ids, [*originals[:3], "last words"])))
    line_deduped = line_deduped.withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text")}
    )
    result = drop_near_duplicates(spark, line_deduped, str(tmp_path))
    assert_same_rows(result["doc_id", "text"], list(zip(ids[:2], originals)))


def test_original_document_must_contain_first_remaining_line(spark):
    originals = documents(
        spark, ["gone\n\n stays\r\nlast", "another text", None, "dropped", "blank"]
    )
    line_deduped = table(
        spark,
        [
            (0, "\n stays\r\nlast"),
            (1, "another"),
            (2, "x"),
            (4, None),
            (None, "dropped"),
        ],
    )
    assert records(find_original_documents(line_deduped, originals)) == [
        (0, "gone\n\n stays\r\nlast")
    ]


def test_duplicate_rows_get_distinct_tokenization_samples(spark):
    samples = encode_documents(
        spark, table(spark, [(7, generate_text(random.Random(2), 100))] * 3), "unused"
    )
    assert records(samples["copy_no", "sample_no"]) == [
        (copy, sample) for copy in range(3) for sample in range(2)
    ]
    assert samples.select("token_ids").distinct().count() == 6


def test_add_copy_number_handles_large_duplicate_groups(spark, at_scale):
    numbered = add_copy_number(
        table(spark, [(None, None)] * 100 + [(1, "a"), (1, "b"), (2, "a"), (2, "a")])
    )
    expected = [(None, None, i) for i in range(100)] + [
        (1, "a", 0),
        (1, "b", 0),
        (2, "a", 0),
        (2, "a", 1),
    ]
    assert_same_rows(numbered["doc_id", "text", "copy_no"], expected)


@pytest.mark.parametrize("name, stage", STAGES, ids=dict(STAGES))
def test_stage_preserves_very_long_text_and_handles_empty_text(spark, name, stage):
    long_text = generate_text(random.Random(3), 60_000)
    result = stage(
        spark,
        documents(spark, [long_text, ""]).withColumn("n_chars", F.length("text")),
        "unused",
    )
    if name == "sentencepiece":
        assert collect_by_doc_id(result, "round_trips") == [True] * 3
    else:
        assert collect_by_doc_id(result, "text") == (
            [long_text] if name in ("quality_rules", "line_dedup") else [long_text, ""]
        )
