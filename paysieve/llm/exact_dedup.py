"""Exact deduplication: find candidate duplicates by hash, then verify them by comparing bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import Corpus
from paysieve.llm.expressions import content_hash
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def mark_exact_copies(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    digest: Callable[[Column], Column] = content_hash,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `keep_id` (the id of the row retained for this text), `group_size` and `kept` to every row.

    Rows are grouped by a hash of their text, and texts are compared only in groups with more than one row. Duplicates
    are combined map-side, so even a text that makes up a third of the table is shuffled only once per task.

    Null text is treated as empty, and very long texts are compared in full. Exactly one row is kept per text, even
    among fully duplicated rows; null ids sort last. Empty input returns no rows, and input columns with the same
    names as the added ones are overwritten.

    Args:
        keep: whether to retain the `smallest` or the `largest` id.
        digest: the hash function used for grouping. It affects performance but not the result.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}."
        )
    corpus = Corpus.of(docs, id_column, text_column)
    digests = materialize_as_parquet(
        corpus.rows.select("doc", digest(corpus.text).alias("digest"))
    )
    duplicate_digests = materialize(
        digests.rows.groupBy("digest").count().where("count > 1").drop("count")
    )
    candidates = materialize_as_parquet(
        lookup_join(digests.rows, duplicate_digests, ["digest"], "left_semi")
    )
    digests.release()

    marked = corpus.join(
        _verify_duplicates(candidates, corpus, _KEEP_AGGREGATES[keep]("doc"))
    )
    return corpus.restore(
        marked,
        {
            "keep_id": F.when(F.col("kept").isNull(), corpus.id).otherwise(
                F.col("keep_id")
            ),
            "group_size": F.coalesce("size", F.lit(1)),
            "kept": F.coalesce("kept", F.lit(True)),
        },
    )


def _verify_duplicates(
    candidates: SizedTable, corpus: Corpus, keep_agg: Column
) -> SizedTable:
    """Return each candidate's `keep_id`, group `size` and `kept`. Bytes are a join key only for hash collisions."""
    text_bytes = corpus.text.cast("binary").alias("bytes")
    texts = corpus.join(candidates, "inner").select("doc", "digest", text_bytes)
    groups = texts.groupBy("digest", "bytes").agg(
        keep_agg.alias("keeper"), F.count("*").alias("size")
    )
    groups = materialize_as_parquet(groups)
    collisions = materialize(
        groups.rows.groupBy("digest").count().where("count > 1").drop("count")
    )

    def join_to_groups(df: DataFrame, how: str, *keys: str) -> DataFrame:
        selected_groups = lookup_join(
            groups.rows.select(*keys, "keeper", "size"), collisions, ["digest"], how
        )
        joined = lookup_join(
            df,
            materialize_as_parquet(
                corpus.with_ids(selected_groups, "keeper", "keep_id")
            ),
            keys,
            "inner",
        )
        return joined.select(
            "doc", "keep_id", "size", (F.col("keeper") == F.col("doc")).alias("kept")
        )

    verified = join_to_groups(candidates.rows, "left_anti", "digest")
    if collisions.n_rows:
        verified = verified.unionAll(
            join_to_groups(texts, "left_semi", "digest", "bytes")
        )
    result = materialize_as_parquet(verified)
    groups.release()
    return result
