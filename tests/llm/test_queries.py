"""Test the queries and the pipeline on the standard tables against pure Python references and the labels."""

import hashlib
import re
import zlib
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paysieve.llm import queries
from paysieve.llm.pii import pseudonymize
from paysieve.sources.folders import Versions
from tests.llm import brute_force
from tests.llm.support import collect_by_doc_id, split_words
from tests.support import SimulatedCrash, assert_matches_sql, assert_same_rows, stop


def read(data_dir: str, table_name: str) -> list[dict]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read(data_dir, "documents")}


def test_url_verdicts(spark, data_dir):
    actual = {
        row["page_id"]: row for row in queries.url_verdicts(spark, data_dir).collect()
    }
    pages = read(data_dir, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        row, (_, host, path, *_) = actual[page["page_id"]], urlsplit(page["url"])
        rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        rules = [rule for rule in rules if path.startswith(rule.path)]
        rule = max(rules, key=lambda rule: len(rule.name), default=None)
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.name,
        )
        assert row["verdict"] == (
            rule.verdict
            if rule
            else "block" if row["bad_rate_bound"] > 0.4 else "allow"
        )


def test_similar_documents(spark, data_dir, texts):
    doc_ids = list(texts)
    expected = [
        (n_shingles, doc_ids[root])
        for n_shingles, _, root in brute_force.cluster_by_jaccard(
            texts.values(), 3, "0.9"
        )
    ]
    assert (
        collect_by_doc_id(
            queries.similar_documents(spark, data_dir), "n_shingles", "component_id"
        )
        == expected
    )


def test_repeated_passages(spark, data_dir, texts):
    word_counts = [len(split_words(text)) for text in texts.values()]
    kept_words = brute_force.remove_repeated_spans(texts.values(), 35)
    expected = [
        (n_words, n_words - len(words), sha256(" ".join(words)))
        for n_words, words in zip(word_counts, kept_words)
    ]
    assert (
        collect_by_doc_id(
            queries.repeated_passages(spark, data_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


def test_pseudonymized_documents(spark, data_dir, texts):
    pseudonymized_df = queries.pseudonymized_documents(spark, data_dir)
    actual = collect_by_doc_id(pseudonymized_df, "text", "n_replaced")
    assert [new != old for (new, _), old in zip(actual, texts.values())] == [
        n > 0 for _, n in actual
    ]
    emails = {
        word for text in texts.values() for word in split_words(text) if "@" in word
    }
    assert emails and not emails & {
        word for text, _ in actual for word in split_words(text)
    }
    phone_pattern = re.compile(r"\+1 \(\d{3}\) \d{3}-\d{4}")
    phones = {
        number for text in texts.values() for number in phone_pattern.findall(text)
    }
    assert phones and not phones & {
        number for text, _ in actual for number in phone_pattern.findall(text)
    }
    assert collect_by_doc_id(
        pseudonymize(pseudonymized_df, queries.DEMO_SECRET, restore=True), "text"
    ) == list(texts.values())


def test_sampled_segmentations(spark, data_dir, texts):
    samples_df = queries.sampled_segmentations(spark, data_dir).select(
        "doc_id", "sample_no", "round_trips"
    )
    assert_same_rows(
        samples_df,
        [(doc_id, sample_no, True) for doc_id in texts for sample_no in range(2)],
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, data_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert collect_by_doc_id(verdicts_df, *verdicts_df.columns[1:6]) == [
        brute_force.compute_quality_counts(text) for text in texts.values()
    ]
    verdicts = dict(
        verdicts_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labelled = [row for row in read(data_dir, "labels") if row["doc_id"] in verdicts]
    for quality, min_recall in [(1, 0.99), (0, 0.9)]:
        matches = [
            verdicts[row["doc_id"]] == quality
            for row in labelled
            if row["quality"] == quality
        ]
        assert sum(matches) >= min_recall * len(matches)


def test_exact_copies(spark, data_dir, texts):
    ids_by_text = {}
    for doc_id, text in texts.items():
        ids_by_text.setdefault(text, []).append(doc_id)
    expected = [
        (i, ids[-1], len(ids), i == ids[-1], sha256(text))
        for text, ids in ids_by_text.items()
        for i in ids
    ]
    assert_same_rows(queries.exact_copies(spark, data_dir), expected)


def test_source_mix(spark, data_dir):
    docs_pdf = pq.read_table(Path(data_dir, "documents.parquet")).to_pandas()
    mixed_pdf = queries.source_mix(spark, data_dir).toPandas().merge(docs_pdf)
    assert mixed_pdf["size"].tolist() == [
        len(split_words(text)) for text in mixed_pdf["text"]
    ]
    sizes = mixed_pdf.groupby("source")["size"].sum().to_dict()
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    targets = brute_force.compute_capped_targets(sizes, weights, sum(sizes.values()), 3)
    for source, group in mixed_pdf.groupby("source"):
        assert group["target"].tolist() == pytest.approx([targets[source]] * len(group))
        assert abs(group["taken"].sum() - targets[source]) < group["size"].max()


def test_shuffled_shards(spark, data_dir, texts):
    shards_df = queries.shuffled_shards(spark, data_dir)
    expected = [
        (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for text in texts.values()
    ]
    assert (
        collect_by_doc_id(shards_df, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert sorted(collect_by_doc_id(shards_df, "slot", "shard")) == [
        divmod(position, 8) for position in range(len(texts))
    ]


def test_deduplicated_lines(spark, small_dir):
    texts = [row["text"] for row in read(small_dir, "documents")]
    assert collect_by_doc_id(
        queries.deduplicated_lines(spark, small_dir), "text"
    ) == brute_force.remove_duplicate_lines(texts, 1)


def test_benchmark_matches(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_matches(spark, data_dir), data_dir, queries.BEST_MATCHES_SQL
    )


def test_language_model_scores(spark, small_dir):
    docs = read(small_dir, "documents")
    texts = [row["text"] for row in docs]
    held_out = [zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0 for row in docs]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    ppm_model = brute_force.PpmModel(train_texts, 5)
    token_scores = brute_force.compute_token_scores(texts, train_texts)
    expected = [
        (row["doc_id"], held_out[i], *token_scores[i], ppm_model.score(texts[i]))
        for i, row in enumerate(docs)
    ]
    assert_same_rows(
        queries.language_model_scores(spark, small_dir).drop("bits_per_byte"), expected
    )


def test_pipeline_applies_every_stage_and_resumes_after_crash(
    spark, small_dir, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], stop)])
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, stop) for name, _ in stages[:2]], *stages[2:]],
    )
    encoded_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))

    filtered, line_deduped, doc_deduped, mixed = (
        Versions.at(spark, str(tmp_path / name))
        .current()
        .read("rows")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
        for name, _ in stages[:4]
    )
    docs = read(small_dir, "documents")
    assert len(docs) / 2 < len(filtered) < len(docs) and all(
        row in docs for row in filtered
    )
    expected_texts = [
        text
        for text in brute_force.remove_duplicate_lines(
            [row["text"] for row in filtered], 1
        )
        if split_words(text)
    ]
    assert [(row["text"], row["n_chars"]) for row in line_deduped] == [
        (text, len(text)) for text in expected_texts
    ]
    original_texts = {row["doc_id"]: row["text"] for row in docs}
    clusters_after, clusters_before = (
        brute_force.cluster_by_jaccard(t, 5, "0.8")
        for t in (
            expected_texts,
            [original_texts[row["doc_id"]] for row in line_deduped],
        )
    )
    assert doc_deduped == [
        row
        for i, row in enumerate(line_deduped)
        if clusters_after[i][2] == clusters_before[i][2] == i
    ]
    assert all(row in doc_deduped for row in mixed) and len(
        {row["doc_id"] for row in mixed}
    ) < len(mixed)
    assert_same_rows(
        encoded_df.select("doc_id", "round_trips"),
        [(row["doc_id"], True) for row in mixed] * 2,
    )
