"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents. Part of `paysieve.llm`.

Each stage consumes the output of the previous one. All but the last return only the columns of `documents` and drop
any extra input columns. Every row is treated as a separate document, even with a null or duplicate id. A null language
or source is treated as a regular value, very long texts are always processed in full, and empty input produces empty
output.

On a cluster: spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paysieve.llm.expressions import has_word
from paysieve.llm.jaccard_join import cluster_similar
from paysieve.llm.line_dedup import find_original_documents, remove_repeated_lines
from paysieve.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    add_copy_number,
    explode_copies,
)
from paysieve.llm.pieces import Vocabulary
from paysieve.llm.quality import judge_quality
from paysieve.llm.queries import SOURCE_WEIGHTS
from paysieve.llm.segmentation import sample_segmentations
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize_as_parquet
from paysieve.session import eager_shuffle_cleanup, session_builder
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.tables import has_table, read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return judge_quality(docs).where("kept").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, then drop documents with no words left.

    Documents with null or empty text are dropped too.
    """
    deduplicated = remove_repeated_lines(docs, max_edits=1).where(
        has_word(F.col("text"))
    )
    return deduplicated.withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    ).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% or higher Jaccard similarity of 5-word shingles and keep each cluster's smallest id.

    Line deduplication reduces a near duplicate to the lines that differ, which no longer match anything. Documents
    are therefore compared on both their current text and, if available in `sf_dir`, their original text. Null and
    empty texts never match and are kept.
    """
    with eager_shuffle_cleanup(spark):
        versions = docs.select(*DOCUMENT_COLUMNS, F.lit(False).alias("is_former"))
        if has_table(spark, sf_dir, "documents"):
            originals = materialize_as_parquet(
                find_original_documents(docs, read_table(spark, sf_dir, "documents"))
            ).rows
            versions = versions.unionByName(
                originals.withColumn("is_former", F.lit(True)), allowMissingColumns=True
            )
        versions = versions.withColumn("version_id", _version_id(docs))
        clustered = cluster_similar(
            versions,
            n=5,
            threshold=0.8,
            within_column="is_former",
            id_column="version_id",
        )
        duplicate_ids = materialize_as_parquet(
            clustered.where("is_former AND component_id != version_id").select("doc_id")
        )
    deduplicated = clustered.where("kept AND NOT is_former").select(DOCUMENT_COLUMNS)
    return lookup_join(
        deduplicated, duplicate_ids, ["doc_id"], "left_anti", keys_from=docs
    )


def _version_id(docs: DataFrame) -> Column:
    """Return an id ordered like `doc_id`. If it fits in a bigint, it also encodes the version, which avoids a sort."""
    doc_id = F.col("doc_id")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        doubled = F.try_multiply(doc_id.cast("bigint"), F.lit(2))
        if docs.agg(F.count(doubled) == F.count(doc_id)).first()[0]:
            return doubled + F.col("is_former").cast("bigint")
    return doc_id


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Copies keep their original id.

    Null and empty texts have zero weight and are sampled like any other document from their source.
    """
    return explode_copies(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    ).select(DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two segmentations per row and verify that they decode to the original text.

    Each copy of a document, numbered by `copy_no`, is sampled independently. A null or empty text produces a single
    segmentation with no tokens.
    """
    return sample_segmentations(
        add_copy_number(docs.select("doc_id", "text")),
        Vocabulary.load(),
        copy_column="copy_no",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet under `output`.

    Rerunning with the same `output` resumes an interrupted run after its last completed stage.
    """
    folder = Folder.at(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        published = Versions(folder / name).publish_once(
            lambda version: version.write("rows", stage(spark, docs, sf_dir))
        )
        docs = published.read("rows")
    return docs


if __name__ == "__main__":
    run(session_builder("corpus-pipeline").getOrCreate(), *sys.argv[1:])
