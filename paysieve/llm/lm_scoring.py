"""Score documents with language models trained on the corpus. Junk and foreign-language texts score low."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import ppm
from paysieve.llm.corpus import Corpus
from paysieve.llm.events import count_events, sum_over_documents
from paysieve.llm.words import TokenizedTexts
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.sources.folders import scratch_scope

# Additive smoothing for the unigram model, applied to each known token and to one out-of-vocabulary bucket.
_SMOOTHING = 0.1
_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    order: int = 5,
    *,
    held_out_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train two language models on the rows that are not held out, and add their scores to every row.

    Both models treat a text as its words, with A-Z lowercased, followed by an end-of-text token.

    - `score` is the log10 probability under prediction by partial matching (PPM) with contexts of up to `order` bytes.
      `bits_per_byte` is the corresponding code length per encoded byte, which is comparable across text lengths.
    - `base_score` is the log10 probability under a smoothed unigram model. `n_tokens` counts the words and the end
      token, `n_known` counts those seen in training, and `train_tokens` is the total number of training tokens. Words
      are identified by a 64-bit hash.

    Texts are never truncated for training or scoring, and counts are not pruned. A null or empty text contains only the
    end token. Duplicate rows are each counted and get the same scores, regardless of their IDs. If all rows are held
    out, each byte costs 8 bits. Empty input returns no rows. Existing columns with the same names as the added columns
    are overwritten.

    Args:
        held_out_column: true for rows that are scored but excluded from training; null is treated as false. To score a
            crawl against a trusted corpus, union the two and hold out the crawl.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {ppm.MAX_ORDER}.")
    corpus = Corpus.of(docs, id_column, text_column)
    is_held_out = (
        corpus.column(held_out_column).cast("boolean").eqNullSafe(True)
        if held_out_column
        else F.lit(False)
    )
    texts = corpus.rows.select(
        "doc", (~is_held_out).alias("learns"), corpus.text.alias("text")
    )
    with scratch_scope() as retain:
        word_scores = _score_words(texts)
        byte_scores = _score_bytes(texts, order)
        scores = materialize_as_parquet(
            lookup_join(
                word_scores.rows, byte_scores, ["doc"], unique=True, may_broadcast=False
            )
        )
        retain(scores.files)
    return corpus.restore(
        corpus.join(scores),
        {name: F.col(name) for name in scores.rows.drop("doc").columns},
    )


def _score_bytes(texts: DataFrame, order: int) -> SizedTable:
    extract_ngrams = partial(ppm.byte_grams, order=order)
    model = ppm.compute_log_probabilities(
        count_events(texts, extract_ngrams).rows, order
    )
    doc_scores = sum_over_documents(
        texts, extract_ngrams, model.rows, {"score": F.col("log_prob")}
    )
    return doc_scores.select(
        "doc",
        "score",
        (-math.log2(10) * F.col("score") / F.col("n_events")).alias("bits_per_byte"),
    )


def _score_words(texts: DataFrame) -> SizedTable:
    token_counts = count_events(texts, _tokenize).rows
    count = F.col("count")
    n_train_tokens, vocab_size = token_counts.agg(
        F.zeroifnull(F.sum(count)), F.count_if(count > 0)
    ).first()
    log_prob = F.log10(
        (count + _SMOOTHING) / (n_train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    return sum_over_documents(
        texts, _tokenize, token_counts, {"n_known": count > 0, "base_score": log_prob}
    ).select(
        "doc",
        F.col("n_events").alias("n_tokens"),
        F.col("n_known").cast("bigint"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts, lower_case=True)
    token_hashes = np.insert(
        words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN
    )
    return words.offsets + np.arange(len(words.offsets)), token_hashes
