"""SentencePiece encoding and decoding, with segmentations sampled without replacement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.columns import named
from paysieve.functions.randomness import seeded_hash
from paysieve.llm.batches import (
    to_list_array,
    from_list_array,
    map_text_batches,
    lengths_to_offsets,
    ranges,
)
from paysieve.llm.gumbel_search import log_inclusion, sample_paths
from paysieve.llm.lattice import Lattice
from paysieve.llm.pieces import PieceTrie, Vocabulary
from paysieve.roles import SEED

_SAMPLE_SCHEMA = "sample_no int, token_ids array<int>, log_prob double, log_inclusion double, round_trips boolean"
# The lattice and its paths use about 100 bytes of memory per byte of text, more than the arrays of any other step.
_TEXT_BATCH_BYTES = 1 << 19


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int = 2,
    *,
    alpha: float = 0.5,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    copy_column: str | None = None,
) -> DataFrame:
    """Sample `n_samples` distinct segmentations of each full text, for training with subword regularization.

    A segmentation's probability is the normalized product of its piece probabilities raised to the power `alpha`.
    The output has one row per sample, with the id, `sample_no` (0-based, in sampling order), `token_ids`, `log_prob`,
    `log_inclusion` and `round_trips` (whether the ids decode to the original text). Weighting the samples by
    exp(`log_prob` - `log_inclusion`) gives unbiased estimates over all segmentations.

    Sampling is deterministic given the seed, row id and text, so task retries and duplicate rows produce the same
    samples. Null is a valid id. Texts are not normalized or truncated; long ones are processed one lattice window at
    a time. A text with fewer than `n_samples` segmentations yields fewer rows, and null or empty text yields one row
    with no tokens. Other input columns are dropped.

    Args:
        copy_column: distinguishes duplicate rows so that they are sampled independently. It is returned after the id.
    """
    if n_samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("n_samples must be at least 1, and alpha between 0 and 1.")
    trie = PieceTrie.of(vocabulary)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield encode_batch(batch, vocabulary, trie, n_samples, alpha)

    key_columns = [named(name) for name in (id_column, copy_column) if name]
    input_df = docs.select(
        F.struct(*key_columns).alias("key"),
        seeded_hash(seed, "segmentation", *key_columns).alias("seed"),
        F.coalesce(named(text_column).cast("string"), F.lit("")).alias("text"),
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)])
    return map_text_batches(input_df, encode, schema, _TEXT_BATCH_BYTES).select(
        "key.*", *schema.names[1:]
    )


def encode_batch(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    trie: PieceTrie,
    n_samples: int,
    alpha: float,
) -> pa.RecordBatch:
    """Sample segmentations for a record batch with the columns `key`, `seed` and `text`."""
    lattice = Lattice(*vocabulary.prepared(batch["text"]), vocabulary, trie, alpha)
    samples, thresholds = zip(
        *sample_paths(lattice, batch["seed"].to_numpy().view(np.uint64), n_samples)
    )
    sample_counts = np.array([len(row_samples) for row_samples in samples])
    paths, log_probs = zip(
        *[sample for row_samples in samples for sample in row_samples]
    )
    row_indices = np.repeat(np.arange(len(sample_counts)), sample_counts)
    offsets = lengths_to_offsets(np.array([len(path) for path in paths]))
    token_ids = np.concatenate(paths)
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "sample_no": ranges(np.zeros_like(sample_counts), sample_counts).astype(
                np.int32
            ),
            "token_ids": to_list_array(offsets, token_ids),
            "log_prob": np.array(log_probs),
            "log_inclusion": log_inclusion(
                np.array(log_probs), np.array(thresholds)[row_indices]
            ),
            "round_trips": pc.equal(
                vocabulary.spell(offsets, token_ids),
                batch["text"].take(row_indices).cast(pa.large_binary()),
            ),
        }
    )


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    A null array returns null. Null ids and control pieces are skipped, and invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id fails the job, since it means the ids were produced by a different model.
    """

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(*from_list_array(id_lists)).cast(pa.binary())

    return F.when(
        token_ids.isNotNull(),
        F.make_valid_utf8(decode_to_bytes(F.array_compact(token_ids)).cast("string")),
    )
