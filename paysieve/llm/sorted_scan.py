"""Finds word pairs at edit distance 1 in sorted lists, reusing dynamic programming rows across shared prefixes.

Each word acts as a probe and scans the candidates after it. Row d of the edit distance matrix depends only on the
candidate's first d characters, so each candidate resumes from the row at its longest common prefix (LCP) with the
previous one. Once a row exceeds one edit, all candidates with that prefix are pruned. Only the three cells around the
diagonal can be within one edit, so only that band is stored. The scan is vectorized: all probes advance one row per
iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from paysieve.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_bounds,
)

PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"

# The band extends this far past a probe's end, so words are padded with a sentinel that is not a valid code point.
_MARGIN, _NO_LETTER = 3, -1
_DISTANCE_CAP = 2


def near_pairs(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the pairs at edit distance 1 within complete blocks of sorted words, with the smaller word first."""
    left_indices, right_indices = SortedWords(
        blocks["word"].to_pylist(), run_bounds(blocks["block"].to_numpy())
    ).scan()
    columns = [
        blocks[name].take(indices)
        for indices in (left_indices, right_indices)
        for name in ("word", "n")
    ]
    yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


class SortedWords:
    """Concatenated sorted lists of non-empty words, delimited by the offsets in `bounds`.

    Attributes:
        n_rows: the number of edit distance matrix rows computed so far.
    """

    def __init__(self, words: Sequence[str], bounds: np.ndarray):
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = lengths_to_offsets(self._lengths + _MARGIN)
        self._list_ends = np.repeat(bounds[1:], np.diff(bounds))
        positions = ranges(self._starts[:-1], self._lengths)
        self._letters = np.full(self._starts[-1], _NO_LETTER, np.int32)
        self._letters[positions] = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.int32
        )

        word_ids = offsets_to_segment_ids(lengths_to_offsets(self._lengths))
        depth = positions - self._starts[word_ids]
        prev_word_ids = np.maximum(word_ids - 1, 0)
        prev_positions = self._starts[prev_word_ids] + np.minimum(
            depth, self._lengths[prev_word_ids]
        )
        is_mismatch = self._letters[positions] != self._letters[prev_positions]
        self._lcp = np.append(self._lengths - 1, 0)
        np.minimum.at(self._lcp, word_ids[is_mismatch], depth[is_mismatch])
        self._lcp[bounds] = 0

        # Skip pointers: for each character, the next word that does not share the prefix ending at that character.
        depth_order = np.argsort(depth, kind="stable")
        run_ends = np.flatnonzero((self._lcp[word_ids + 1] <= depth)[depth_order])
        self._skips = np.zeros(len(self._letters), np.int64)
        self._skips[positions[depth_order]] = np.repeat(
            word_ids[depth_order[run_ends]] + 1, np.diff(run_ends, prepend=-1)
        )
        self.n_rows = 0

    def scan(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the earlier and the later word of every pair at edit distance exactly 1."""
        chars = self._letters
        starts = self._starts
        lengths = self._lengths
        # A probe's row d is stored at the offset of its character d, with cells for prefix lengths d - 1, d and d + 1.
        band = np.empty((3, len(chars)), np.int8)
        band[:, starts[:-1]] = [[_DISTANCE_CAP], [0], [1]]
        lower_diag, main_diag, upper_diag = band

        probe = np.arange(len(lengths))
        candidate = probe + 1
        depth = np.zeros_like(probe)
        pairs = [np.zeros((2, 0), np.int64)]
        while len(active := np.flatnonzero(candidate < self._list_ends[probe])):
            probe = probe[active]
            candidate = candidate[active]
            depth = depth[active]
            row = starts[probe] + depth
            position = starts[candidate] + depth
            char = chars[position]
            above = main_diag[row]
            above_right = upper_diag[row]
            left = np.minimum(lower_diag[row] + (char != chars[row - 1]), above + 1)
            middle = np.minimum(
                above + (char != chars[row]), np.minimum(above_right, left) + 1
            )
            right = np.minimum(above_right + (char != chars[row + 1]), middle + 1)
            row += 1
            lower_diag[row], main_diag[row], upper_diag[row] = left, middle, right
            self.n_rows += len(row)

            depth += 1
            is_pruned = np.minimum(np.minimum(left, middle), right) >= _DISTANCE_CAP
            completed = np.flatnonzero((depth == lengths[candidate]) & ~is_pruned)
            if len(
                in_band := completed[
                    np.abs(lengths[probe[completed]] - depth[completed]) <= 1
                ]
            ):
                matches = in_band[
                    band[lengths[probe[in_band]] - depth[in_band] + 1, row[in_band]]
                    == 1
                ]
                pairs.append(np.array([probe[matches], candidate[matches]]))

            next_candidate = np.where(is_pruned, self._skips[position], candidate)
            next_candidate[completed] += 1
            candidate, depth = next_candidate, np.where(
                next_candidate != candidate, self._lcp[next_candidate], depth
            )
        return tuple(np.concatenate(pairs, axis=1))
