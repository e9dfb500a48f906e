"""Task-side steps of substring deduplication: sampling suffixes and building a suffix subtree.

The suffix tree is sparse. Each window's anchor is its minimizer (the n-gram with the lowest hash), and only suffixes
that start at an anchor become leaves. Identical windows have their anchor at the same offset, so every repeat appears
as an internal node at least one anchor deep, and the leaves' left context determines how far left it extends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paysieve.llm.batches import (
    from_list_array,
    offsets_to_segment_ids,
    ranges,
    run_bounds,
)
from paysieve.llm.words import TokenizedTexts, ngram_hashes

ANCHOR_SCHEMA = "doc bigint, anchor_no int, anchor bigint"
LEAF_SCHEMA = "doc bigint, position int, before int, after int, context string"
REPEAT_SCHEMA = "doc bigint, start int, end int"

_POSITION_BITS = np.uint64(32)


@dataclass(frozen=True)
class _Anchors:
    """The anchors (minimizers) of a batch, in text order.

    Attributes:
        places, firsts, ends: word indices of each anchor, and of the start and end of the range its windows cover.
        offsets: the index of each text's first anchor, followed by the total anchor count.
    """

    hashes: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, window: int, anchor_words: int) -> _Anchors:
        starts = ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
        hashes = ngram_hashes(words.hashes(), anchor_words)
        # Pack the position into the low bits so that a plain minimum breaks hash ties by leftmost position.
        packed = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = (
            _sliding_minimum(packed, window - anchor_words + 1)[starts]
            .astype(np.uint32)
            .astype(np.int64)
        )
        bounds = run_bounds(minimizers)
        positions = minimizers[bounds[:-1]]
        first_starts = starts[bounds[:-1]]
        last_starts = starts[bounds[1:] - 1]
        return cls(
            hashes[positions],
            positions,
            first_starts,
            last_starts + window,
            np.searchsorted(positions, words.offsets),
        )


def find_anchors(
    texts: pa.RecordBatch, window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's index within its text and its hash."""
    anchors = _Anchors.of(TokenizedTexts.of(texts["text"]), window, anchor_words)
    row_ids = offsets_to_segment_ids(anchors.offsets)
    anchor_indices = (np.arange(len(row_ids)) - anchors.offsets[row_ids]).astype(
        np.int32
    )
    hashes = anchors.hashes.view(np.int64)
    yield pa.record_batch(
        {
            "doc": texts["doc"].take(row_ids),
            "anchor_no": anchor_indices,
            "anchor": hashes,
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def cut_leaves(
    texts: pa.RecordBatch, window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a leaf for each anchor in `spans`, a flat list of (start, end) anchor indices.

    A leaf's `context` holds the words covered by its windows, joined by single spaces. `before` counts the words that
    precede its `position`, and `after` counts the rest.
    """
    words = TokenizedTexts.of(texts["text"]).tidied()
    anchors = _Anchors.of(words, window, anchor_words)
    offsets, span_bounds = from_list_array(texts["spans"])
    span_starts, span_ends = (
        anchors.offsets[offsets_to_segment_ids(offsets // 2)]
        + span_bounds.reshape(-1, 2).T
    )
    selected = ranges(span_starts, span_ends - span_starts)
    row_ids = offsets_to_segment_ids(anchors.offsets)[selected]
    positions = anchors.places[selected]
    starts = anchors.firsts[selected]
    ends = anchors.ends[selected]
    yield pa.record_batch(
        {
            "doc": texts["doc"].take(row_ids),
            "position": (positions - words.offsets[row_ids]).astype(np.int32),
            "before": (positions - starts).astype(np.int32),
            "after": (ends - positions).astype(np.int32),
            "context": words.passages(starts, ends).cast(pa.string()),
        }
    )


def maximal_repeats(leaves: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the word span around each leaf that lies in a repeat of at least `window` words.

    `leaves` must contain complete subtrees. A repeat is an internal node plus those of its leaves that also share
    enough left context. Words are compared by exact dictionary encoding, so hash collisions cannot cause false matches.
    """
    words = TokenizedTexts.of(leaves["context"])
    symbols = words.as_array().dictionary_encode().indices.to_numpy()
    position, before, after = (
        leaves[name].to_numpy() for name in ("position", "before", "after")
    )
    anchors = words.offsets[:-1] + before
    forward_trie = _Subtree(symbols, anchors, after, step=1)
    backward_trie = _Subtree(symbols, anchors - 1, before, step=-1)

    left = np.zeros(len(anchors), np.int32)
    right = np.zeros(len(anchors), np.int32)
    for n_left in range(before.max() + 1):
        repeat_keys = forward_trie.nodes(window - n_left) * len(
            anchors
        ) + backward_trie.nodes(n_left)
        _, group_ids, n_leaves = np.unique(
            repeat_keys, return_inverse=True, return_counts=True
        )
        is_repeated = n_leaves[group_ids] > 1
        left[is_repeated] = n_left
        right[is_repeated & (right == 0)] = window - n_left
    matches = np.flatnonzero(right)
    yield pa.record_batch(
        {
            "doc": leaves["doc"].take(matches),
            "start": (position - left)[matches],
            "end": (position + right)[matches],
        }
    )


class _Subtree:
    """A compacted trie of word sequences, stored as its sorted leaf order and longest common prefix (LCP) array."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        depths = np.arange(lengths.max() + 1)
        paths = symbols.take(starts[:, None] + step * depths, mode="clip")
        # Terminate each sequence with a unique sentinel so that it ends in a leaf.
        paths = np.where(
            depths < lengths[:, None],
            paths,
            ~np.arange(len(starts), dtype=np.int32)[:, None],
        )
        self._leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        paths = paths[self._leaves]
        self._fork_depths = (paths[1:] != paths[:-1]).argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the ID of its highest ancestor that is at least `depth` words deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._fork_depths < depth)
        return node_ids


def cut_spans(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Remove `spans`, a flat list of (start, end) word indices, from each `text`.

    Each span's trailing whitespace is removed with it; all other whitespace is preserved. The original word count is
    added as `n_words`.
    """
    words = TokenizedTexts.of(texts["text"])
    offsets, span_bounds = from_list_array(texts["spans"])
    row_ids = offsets_to_segment_ids(offsets // 2)
    span_starts, span_ends = words.offsets[row_ids] + span_bounds.reshape(-1, 2).T
    cleaned = texts.set_column(
        texts.schema.get_field_index("text"),
        "text",
        words.without(row_ids, span_starts, span_ends),
    )
    yield cleaned.append_column("n_words", pa.array(words.counts))
