"""BM25 ranked search over an inverted index whose documents are grouped by length.

A document's length affects its scores only through an integer length norm m. Documents with the same m form a stratum,
within which a term's impact depends only on its term frequency tf. Postings are therefore stored in runs of equal m and
tf, the impact is computed once per run, and a term's first run in a stratum is an upper bound on its contribution there.
A query scans strata in order of their bounds and terminates early once no remaining stratum can hold a top-k document.

All arithmetic after the logarithm uses integers, so scores do not depend on summation order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paysieve.functions.columns import integer_divide
from paysieve.llm import postings
from paysieve.llm.batches import map_groups, map_text_batches
from paysieve.llm.corpus import Corpus
from paysieve.operators.joins import lookup_join, many_to_many_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.operators.running import add_running_total
from paysieve.session import compute_task_count
from paysieve.sources.folders import Folder, ScratchFolder, scratch_scope

# Bytes of text that a task indexes at a time. Each shard combines slices from across the document length distribution.
SHARD_BYTES = 8 << 20
_PIECES_PER_SHARD = 8
# Approximate number of queries that share one read of a term's posting list.
QUERIES_PER_BLOCK = 2_048

# BM25's b parameter as a percentage: the strength of document length normalization.
_LENGTH_PERCENT = 90


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index of all terms in all documents, reusable across searches.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Attributes:
        documents: the internal `doc` number and the caller's `doc_id` for each document with at least one term.
        postings: one row per `shard` and `term`, with the runs' `strata`, `tfs` and `counts`, and all their `docs`.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: Folder | None = None,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LexicalIndex:
        """Build the index in `folder`, or by default in a scratch folder that lasts for the application's lifetime.

        Texts are never truncated. Null or empty texts have no terms and are excluded from all statistics. Every other
        row is a separate document, even with a null or duplicate ID, and extra columns are ignored. Empty input produces
        an index that returns no results.
        """
        corpus = Corpus.of(docs, id_column, text_column)
        folder = folder or ScratchFolder.create(docs.sparkSession)
        rows = corpus.rows.select(
            "doc", corpus.id.alias("doc_id"), corpus.text.alias("text")
        )
        sized_df = map_text_batches(
            rows,
            postings.with_length,
            StructType([*rows.schema, StructField("length", LongType())]),
        )
        sized_df = sized_df.where("length > 0").withColumn(
            "n_bytes", F.octet_length("text")
        )
        documents = folder.write("documents", sized_df.drop("text"))

        with scratch_scope():
            length_strata, n_shards = _stratify_by_length(documents)
            byte_offset = F.col("end") - 1 - F.pmod(F.xxhash64("doc"), F.col("span"))
            shard = (
                integer_divide(byte_offset, F.lit(SHARD_BYTES // _PIECES_PER_SHARD))
                % n_shards
            )
            texts = lookup_join(
                sized_df, length_strata, ["length"], keys_from=documents
            )
            texts = texts.select(shard.alias("shard"), "stratum", "doc", "text")
            posting_lists = map_groups(
                texts,
                ["shard"],
                postings.invert,
                postings.POSTINGS_SCHEMA,
                ["stratum", "doc"],
                n_shards,
            )
            return cls(documents, folder.write("postings", posting_lists))

    @classmethod
    def load(cls, folder: Folder) -> LexicalIndex:
        return cls(folder.read("documents"), folder.read("postings"))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        id_column: str = "query_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the exact top `k` documents per query: `query_id`, 1-based `rank`, `doc_id` and a positive `score`.

        Given N documents with L terms in total, a document of n terms has m = 10 + 90nN div L. A term with document
        frequency df has weight w = floor(1000 ln((2N + 2) / (2df + 1))) and adds w times 10^9 tf div (1000 tf + 8m),
        regardless of how often it appears in the query. Ties are broken by ID, nulls last.

        Queries that are null, empty or have no indexed term return no rows. Duplicate queries each get their own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        query_corpus = Corpus.of(queries, id_column, text_column)
        with scratch_scope() as retain:
            rank = F.row_number().over(
                Window.partitionBy("query").orderBy(F.desc("score"), "doc")
            )
            hits = (
                self._best_of_each_shard(query_corpus, k)
                .withColumn("rank", rank)
                .where(F.col("rank") <= k)
            )
            hits = materialize(hits).rows
            hit_docs = lookup_join(
                self.documents,
                materialize(hits[["doc"]].distinct()),
                ["doc"],
                "left_semi",
                unique=True,
            )
            hits = lookup_join(
                query_corpus.with_ids(hits, "query", "query_id"),
                materialize(hit_docs["doc", "doc_id"]),
                ["doc"],
            )
            result = materialize_as_parquet(
                hits.select("query_id", "rank", "doc_id", "score")
            )
            retain(result.files)
        return result.rows

    def _best_of_each_shard(self, queries: Corpus, k: int) -> DataFrame:
        """Return each query's top `k` hits per shard. Each step holds only one query block and one shard in memory."""
        n_blocks = max(1, math.ceil(queries.n_rows / QUERIES_PER_BLOCK))
        terms = map_text_batches(
            queries.texts, postings.distinct_terms, postings.TERM_SCHEMA
        )
        terms = terms.groupBy(
            "term", F.pmod(F.xxhash64("doc"), F.lit(n_blocks)).alias("block")
        )
        terms = materialize_as_parquet(
            terms.agg(F.collect_list("doc").alias("queries"))
        )

        block_counts = materialize(
            terms.rows.groupBy("term").agg(F.count("*").alias("n_blocks"))
        )
        matches = lookup_join(self.postings, block_counts, ["term"], "inner")
        matches = materialize_as_parquet(
            matches, n_read=F.sum(F.size("docs") * F.col("n_blocks"))
        )
        weights = matches.rows.groupBy("term").agg(
            _idf_weight(F.sum(F.size("docs")), self.documents.count()).alias("weight")
        )
        weighted_terms = materialize(
            lookup_join(terms.rows, materialize(weights), ["term"], "inner").where(
                "weight > 0"
            )
        )

        joined_df = many_to_many_join(matches.rows, weighted_terms, ["term"]).drop(
            "term", "n_blocks"
        )
        n_tasks = compute_task_count(
            joined_df.sparkSession, matches.totals["n_read"] or 0
        )
        return map_groups(
            joined_df,
            ["block", "shard"],
            partial(postings.top_k, k=k),
            postings.HIT_SCHEMA,
            n_tasks=n_tasks,
        )


def _stratify_by_length(documents: DataFrame) -> tuple[SizedTable, int]:
    """Return each `length` with its `stratum`, total bytes (`span`) and cumulative bytes (`end`), and the shard count.

    Each document is hashed to an offset within its span, so a large stratum is distributed across many shards.
    """
    length_stats = materialize(
        documents.groupBy("length").agg(
            F.count("*").alias("n_docs"), F.sum("n_bytes").alias("span")
        ),
        n_docs=F.zeroifnull(F.sum("n_docs")),
        n_terms=F.zeroifnull(F.sum(F.col("length") * F.col("n_docs"))),
        n_bytes=F.zeroifnull(F.sum("span")),
    )
    scaled_length = F.col("length").cast("decimal(10)") * (
        _LENGTH_PERCENT * length_stats.totals["n_docs"]
    )
    stratum = (
        100
        - _LENGTH_PERCENT
        + integer_divide(scaled_length, F.lit(length_stats.totals["n_terms"]))
    )
    offsets_df = add_running_total(
        length_stats.rows,
        "end",
        F.col("span"),
        by=[],
        order=["length"],
        n_rows=length_stats.n_rows,
    )
    length_strata = materialize(
        offsets_df.select("length", stratum.alias("stratum"), "span", "end")
    )
    return length_strata, max(
        1, math.ceil(length_stats.totals["n_bytes"] / SHARD_BYTES)
    )


def _idf_weight(doc_freq: Column, n_docs: int) -> Column:
    return F.floor(1000 * F.log(float(2 * n_docs + 2) / (2 * doc_freq + 1)))
