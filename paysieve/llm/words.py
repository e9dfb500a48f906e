"""Vectorized tokenization and n-gram hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch. Words are split on ASCII whitespace.

    Attributes:
        starts, ends: each word's byte offsets in `data`, the buffer holding all texts.
        offsets: the index of each text's first word, followed by the total word count.
        separators: the byte offsets of the spaces inserted before each text and after the last.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    separators: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> TokenizedTexts:
        """Tokenize `texts`, converting A-Z to a-z if `lower_case` is set."""
        bounds, data = from_binary_array(texts)
        # Pad the end with spaces so that an 8-byte read from any word stays in bounds.
        data = np.insert(data, np.append(bounds, [bounds[-1]] * 8), ord(" "))
        if lower_case:
            data |= ((data - np.uint8(ord("A"))) < 26).view(np.uint8) << 5
        is_space = (data == ord(" ")) | ((data - np.uint8(9)) < 5)
        word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = word_bounds[::2].copy()
        ends = word_bounds[1::2].copy()
        separators = bounds + np.arange(len(bounds))
        return cls(data, starts, ends, np.searchsorted(starts, separators), separators)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._eight_bytes(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            chunk_offsets = 8 * ranges(np.ones_like(long_words), n_extra_chunks)
            word_ids = np.repeat(long_words, n_extra_chunks)
            chunk_hashes = mix64(
                self._eight_bytes(
                    self.starts[word_ids] + chunk_offsets,
                    lengths[word_ids] - chunk_offsets,
                )
            )
            hashes[long_words] += np.add.reduceat(
                mix64(chunk_hashes + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
                lengths_to_offsets(n_extra_chunks)[:-1],
            )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] << (8 * (8 - np.minimum(lengths, 8))).astype(
            np.uint64
        )

    def passages(
        self, start_words: np.ndarray, end_words: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the text of each word range, from its start word (inclusive) to its end word (exclusive)."""
        starts = self.starts[start_words]
        lengths = self.ends[end_words - 1] - starts
        return to_binary_array(
            lengths_to_offsets(lengths), self.data[ranges(starts, lengths)]
        )

    def as_array(self) -> pa.LargeBinaryArray:
        """Return the words as a flat Arrow array."""
        with_gaps = to_binary_array(
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
            self.data,
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def tidied(self) -> TokenizedTexts:
        """Return a copy with whitespace normalized to single spaces between words."""
        space = pa.scalar(b" ", pa.large_binary())
        return TokenizedTexts.of(
            pc.binary_join(to_list_array(self.offsets, self.as_array()), space)
        )

    def without(
        self, row_ids: np.ndarray, start_words: np.ndarray, end_words: np.ndarray
    ) -> pa.StringArray:
        """Return the texts with the given word ranges and their trailing whitespace removed.

        The ranges must be sorted, and `row_ids` identifies the text that each one belongs to.
        """
        starts = self.starts[start_words]
        lengths = (
            np.minimum(
                np.append(self.starts, len(self.data))[end_words],
                self.separators[row_ids + 1],
            )
            - starts
        )
        keep_mask = np.ones(self.separators[-1] + 1, bool)
        keep_mask[self.separators] = keep_mask[ranges(starts, lengths)] = False
        n_removed = np.bincount(row_ids, lengths, len(self.counts)).astype(np.int64)
        cleaned = to_binary_array(
            lengths_to_offsets(np.diff(self.separators) - 1 - n_removed),
            self.data[: len(keep_mask)][keep_mask],
        )
        return cleaned.cast(pa.string())


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. The caller must skip n-grams that run past the end of their text."""
    padded = np.append(word_hashes, np.zeros(n, np.uint64))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return mix64(hashes)
