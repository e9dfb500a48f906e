"""Executor-side steps of lexical search: building a shard's inverted index and ranking documents within a shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from paysieve.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_bounds,
)
from paysieve.llm.words import TokenizedTexts

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

POSTINGS_SCHEMA = "shard bigint, term binary, strata array<bigint>, tfs array<int>, counts array<int>, docs array<bigint>"
TERM_SCHEMA = "doc bigint, term binary"
HIT_SCHEMA = "query bigint, doc bigint, score bigint"

# Maps delimiter bytes to spaces so that whitespace tokenization yields the terms.
_TERM_BYTE_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def bm25_impact(tf: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
    """Compute BM25's saturated term frequency with k1 = 0.8, in millionths. `length_norm` is a percentage."""
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1_000 * tf + 8 * length_norm)


def with_length(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield texts.append_column("length", pa.array(_extract_terms(texts["text"]).counts))


def distinct_terms(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    vocabulary, term_ids, row_ids, _ = _term_frequencies(texts["text"])
    yield pa.record_batch(
        {"doc": texts["doc"].take(row_ids), "term": vocabulary.take(term_ids)}
    )


def invert(shards: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Build the posting lists of complete shards. Each term's runs are ordered by stratum, then by descending tf."""
    for shard in _split_by_key(shards, "shard"):
        vocabulary, term_ids, row_ids, tf = _term_frequencies(shard["text"])
        strata = shard["stratum"].to_numpy()[row_ids]
        order = np.argsort(
            (offsets_to_segment_ids(run_bounds(term_ids, strata)) << 32) - tf,
            kind="stable",
        )
        row_ids, tf = row_ids[order], tf[order]
        run_offsets = run_bounds(term_ids, strata, tf)
        term_offsets = run_bounds(term_ids[run_offsets[:-1]])
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard["shard"][0], len(vocabulary)),
                "term": vocabulary,
                "strata": to_list_array(term_offsets, strata[run_offsets[:-1]]),
                "tfs": to_list_array(term_offsets, tf[run_offsets[:-1]]),
                "counts": to_list_array(
                    term_offsets, np.diff(run_offsets).astype(np.int32)
                ),
                "docs": to_list_array(
                    run_offsets[term_offsets], shard["doc"].take(row_ids)
                ),
            }
        )


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    offsets, data = from_binary_array(texts)
    return TokenizedTexts.of(
        to_binary_array(offsets, _TERM_BYTE_TABLE[data]), lower_case=True
    )


def _term_frequencies(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of term id, row index and tf, sorted by term id and then by row."""
    tokens = _extract_terms(texts)
    terms = tokens.as_array().dictionary_encode()
    pairs, tf = np.unique(
        terms.indices.to_numpy().astype(np.int64) << 32
        | offsets_to_segment_ids(tokens.offsets),
        return_counts=True,
    )
    term_ids, row_ids, tf = (
        values.astype(np.int32) for values in (pairs >> 32, pairs & 0xFFFFFFFF, tf)
    )
    return terms.dictionary.cast(pa.binary()), term_ids, row_ids, tf


def top_k(work: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` documents per shard. An input row holds a term's postings, `weight` and `queries`."""
    for posting_lists in _split_by_key(work, "block", "shard"):
        shard, (offsets, queries) = Shard(posting_lists), from_list_array(
            posting_lists["queries"]
        )
        order = np.argsort(queries, kind="stable")
        bounds = run_bounds(queries[order])
        docs, scores = zip(
            *[
                shard.best(term_ids, k)
                for term_ids in np.split(
                    offsets_to_segment_ids(offsets)[order], bounds[1:-1]
                )
            ]
        )
        query_ids = np.repeat(queries[order[bounds[:-1]]], list(map(len, docs)))
        yield pa.record_batch(
            {
                "query": query_ids,
                "doc": np.concatenate(docs),
                "score": np.concatenate(scores),
            }
        )


def _split_by_key(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    bounds = run_bounds(*[batch[key].to_numpy() for key in keys])
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


class Shard:
    """Weighted posting lists for a set of terms in one shard.

    Attributes:
        n_visits: the total number of strata scored across all queries so far.
    """

    def __init__(self, posting_lists: pa.RecordBatch):
        self._first_runs, length_norms = from_list_array(posting_lists["strata"])
        tfs, self._counts, docs = (
            from_list_array(posting_lists[name])[1]
            for name in ("tfs", "counts", "docs")
        )
        term_ids = offsets_to_segment_ids(self._first_runs)
        self._gains = posting_lists["weight"].to_numpy()[term_ids] * bm25_impact(
            tfs, length_norms
        )
        max_tf_runs = run_bounds(term_ids, length_norms)[:-1]
        self._highest_gains = np.zeros_like(self._gains)
        self._highest_gains[max_tf_runs] = self._gains[max_tf_runs]
        self._starts = lengths_to_offsets(self._counts)[:-1]

        # Documents are renumbered in stratum order, and each posting stores its document's offset within the stratum.
        unique_norms, run_strata = np.unique(length_norms, return_inverse=True)
        self._stratum = run_strata.astype(np.min_scalar_type(len(unique_norms)))
        doc_ids, doc_indices = np.unique(docs, return_inverse=True)
        doc_strata = np.empty(len(doc_ids), np.int64)
        doc_strata[doc_indices] = np.repeat(run_strata, self._counts)
        stratum_order = np.argsort(doc_strata, kind="stable")
        self._ids = doc_ids[stratum_order]
        self._first_docs = run_bounds(doc_strata[stratum_order])
        self._places = (np.argsort(stratum_order) - self._first_docs[doc_strata])[
            doc_indices
        ]
        self.n_visits = 0

    def best(self, term_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents and their scores for the query made up of `term_ids`."""
        runs = ranges(
            self._first_runs[term_ids],
            self._first_runs[term_ids + 1] - self._first_runs[term_ids],
        )
        runs = runs[np.argsort(self._stratum[runs], kind="stable")]
        stratum_offsets = run_bounds(self._stratum[runs])
        upper_bounds = np.add.reduceat(self._highest_gains[runs], stratum_offsets[:-1])

        docs = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        threshold = 1
        for i in np.argsort(-upper_bounds):
            # A stratum whose upper bound equals the threshold is still scored, since a smaller id would win the tie.
            if upper_bounds[i] < threshold:
                break
            doc_ids, stratum_scores = self._score_stratum(
                runs[stratum_offsets[i] : stratum_offsets[i + 1]]
            )
            if (meets_threshold := stratum_scores >= threshold).any():
                docs = np.append(docs, doc_ids[meets_threshold])
                scores = np.append(scores, stratum_scores[meets_threshold])
                top_indices = np.lexsort([docs, -scores])[:k]
                docs = docs[top_indices]
                scores = scores[top_indices]
                threshold = scores[-1] if len(scores) == k else threshold
        return docs, scores

    def _score_stratum(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.n_visits += 1
        stratum = int(self._stratum[runs[0]])
        counts = self._counts[runs]
        doc_ids = self._ids[self._first_docs[stratum] : self._first_docs[stratum + 1]]
        scores = np.zeros(len(doc_ids), np.int64)
        np.add.at(
            scores,
            self._places[ranges(self._starts[runs], counts)],
            self._gains[runs].repeat(counts),
        )
        return doc_ids, scores
