"""Queries that run the corpus operators with production settings on `documents`, `pages`, `labels` and `benchmark`."""

from __future__ import annotations

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.exact_dedup import mark_exact_copies
from paysieve.llm.expressions import words
from paysieve.llm.jaccard_join import cluster_similar
from paysieve.llm.lexical_search import LexicalIndex
from paysieve.llm.line_dedup import remove_repeated_lines
from paysieve.llm.lm_scoring import score_documents
from paysieve.llm.mixing import assign_cyclic_weights, mix_sources
from paysieve.llm.pieces import Vocabulary
from paysieve.llm.pii import pseudonymize
from paysieve.llm.postings import TERM_PATTERN
from paysieve.llm.quality import judge_quality
from paysieve.llm.segmentation import sample_segmentations
from paysieve.llm.sharding import shuffle_into_shards, write_shards
from paysieve.llm.substring_dedup import remove_repeated_passages
from paysieve.llm.url_filter import filter_urls
from paysieve.llm.urls import ALLOW, BLOCK, UrlRule, url_path
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table

log = logging.getLogger(__name__)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8

PSEUDONYM_SECRET_CONF = "spark.paysieve.pseudonymSecret"
DEMO_SECRET = "public, and so only for trials"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static URL rules, falling back to host reputation.

    A page's path ends in its document id. The page is bad if that document is labelled toxic or low quality.
    """
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = materialize(
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(?:\.html|/)?$", 1
    ).try_cast("bigint")
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    verdicts_df = filter_urls(
        lookup_join(pages_df, labels, ["doc_id"]), rules=URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    clusters_df = cluster_similar(
        _read_document_texts(spark, data_dir), n=3, threshold=0.9
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate passages of 35 or more words."""
    deduplicated_df = remove_repeated_passages(
        _read_document_texts(spark, data_dir), window=35
    )
    kept_sha256 = F.sha2(F.concat_ws(" ", words(_text())), 256)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256.alias("kept_sha256"),
        "removed_spans",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with pseudonyms keyed by the secret in `spark.paysieve.pseudonymSecret`."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anybody can reverse these pseudonyms.",
            PSEUDONYM_SECRET_CONF,
        )
    pseudonymized_df = pseudonymize(_read_document_texts(spark, data_dir), secret)
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_replaced"),
        "pii_kinds",
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations per document and check that both decode to the original text."""
    return sample_segmentations(
        _read_document_texts(spark, data_dir), Vocabulary.load(model_path)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality thresholds for its language and source."""
    evaluated_df = judge_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicate documents, keeping the one with the largest id in each group."""
    flagged_df = mark_exact_copies(
        _read_document_texts(spark, data_dir).withColumn(
            "text_sha256", F.sha2(_text(), 256)
        ),
        keep="largest",
    )
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = F.col("size") * F.col("copies")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle the documents into eight shards balanced by row count, write them, and return each one's shard and slot."""
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return write_shards(sharded_df, Versions.at(spark, output, "shards")).select(
        "doc_id",
        (F.octet_length(_text()).cast("bigint") + 1).alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return remove_repeated_lines(_read_document_texts(spark, data_dir), max_edits=1)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents per benchmark item, to detect possible benchmark contamination."""
    index = LexicalIndex.build(_read_document_texts(spark, data_dir))
    matches_df = index.search(
        read_table(spark, data_dir, "benchmark"), k=10, id_column="item_id"
    )
    return matches_df.select(
        F.col("query_id").alias("item_id"),
        "rank",
        F.col("doc_id").cast("bigint"),
        "score",
    )


_TERMS_SQL = f"unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{TERM_PATTERN}'))"
BEST_MATCHES_SQL = f"""
WITH frequencies AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM frequencies), gains AS (
    SELECT doc_id, term, 10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS m,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * m)) AS gain
    FROM frequencies, corpus
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN gains USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with models trained on 90% of the corpus. The held-out 10% is a baseline for unseen text."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = _read_document_texts(spark, data_dir).withColumn("held_out", is_held_out)
    return score_documents(docs, held_out_column="held_out").drop("text")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
