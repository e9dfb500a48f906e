"""Executor-side steps of the Jaccard join, which operate on blocks of the document-by-n-gram incidence matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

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
from paysieve.llm.words import GOLDEN_GAMMA, TokenizedTexts, ngram_hashes, mix64

SUMMARY_SCHEMA = "doc bigint, size bigint, set_hash bigint, set_check bigint"
COLUMN_BLOCK_SCHEMA = (
    "column_block bigint, columns binary, docs binary, shared_columns binary"
)
COUNTS_SCHEMA = "row_block bigint, gaps binary, counts binary"
UNIQUE_COUNT_SCHEMA = "doc bigint, n_private bigint"
ROW_SCHEMA = "doc bigint, columns array<bigint>"
LINK_SCHEMA = "doc bigint, n_links bigint, root bigint"

# Documents whose `doc` values differ only in this many low bits go to the same row block.
_NEIGHBOUR_BITS = 6
_PANEL_CELLS = 1 << 21
# Approximate cost of adding one sparse entry to the product, measured in dense multiplications.
_SPARSE_COST = 500


@dataclass(frozen=True)
class Shingler:
    """Converts texts to matrix rows. Each column is the 64-bit hash of an `n`-word shingle, with A-Z lowercased.

    Each `text` has a `shift` that is added to its hashes, so rows with different shifts have no columns in common.
    """

    n: int

    def sets(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row offsets and each row's distinct columns. A text shorter than `n` words forms one shingle."""
        words = TokenizedTexts.of(texts["text"], lower_case=True)
        # Pad each text with zeros so that short texts still form a complete n-gram.
        hashes = ngram_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], self.n - 1), 0),
            self.n,
        )
        counts = np.maximum(words.counts - self.n + 1, np.minimum(words.counts, 1))
        columns = hashes[
            ranges(words.offsets[:-1] + (self.n - 1) * np.arange(len(counts)), counts)
        ]
        columns += np.repeat(texts["shift"].to_numpy().view(np.uint64), counts)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            columns[start:end].sort()
        is_run_start = np.ones(len(columns) + 1, bool)
        is_run_start[1:-1] = columns[1:] != columns[:-1]
        is_run_start[offsets] = True
        return lengths_to_offsets(is_run_start)[offsets], columns[is_run_start[:-1]]

    def summaries(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the size and a 128-bit fingerprint of each row's shingle set."""
        offsets, columns = self.sets(texts)

        def sum_per_row(terms: np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(terms.view(np.int64))[offsets])

        fingerprint = {
            "set_hash": sum_per_row(columns),
            "set_check": sum_per_row(mix64(columns + GOLDEN_GAMMA)),
        }
        yield pa.record_batch(
            {"doc": texts["doc"], "size": np.diff(offsets), **fingerprint}
        )

    def rows(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets, columns = self.sets(texts)
        yield pa.record_batch(
            {
                "doc": texts["doc"],
                "columns": to_list_array(offsets, columns.view(np.int64)),
            }
        )

    def column_blocks(
        self, texts: pa.RecordBatch, n_blocks: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack the batch's matrix entries into one record per column block.

        A column found in several rows of the batch is emitted once, as shared, so frequent n-grams do not cause skew.
        Hashes are truncated to 32 bits within a block. A collision only makes a unique column appear shared, so no
        similar pair is missed.
        """
        offsets, columns = self.sets(texts)
        order = np.argsort(columns)
        bounds = run_bounds(columns[order])
        first_entries = order[bounds[:-1]]
        is_unique = np.diff(bounds) == 1
        unique_entries = np.sort(first_entries[is_unique])
        shared_entries = first_entries[~is_unique]
        block_ids = _hash_to_block(columns, n_blocks)
        truncated_hashes = columns.astype(np.uint32)
        docs = np.repeat(texts["doc"].to_numpy(), np.diff(offsets))
        nonempty_blocks = np.unique(block_ids[first_entries])

        def pack_by_block(entries: np.ndarray, *fields: np.ndarray) -> list[pa.Array]:
            entries = entries[np.argsort(block_ids[entries], kind="stable")]
            block_bounds = np.append(
                np.searchsorted(block_ids[entries], nonempty_blocks), len(entries)
            )
            return [
                _pack_binary_records(block_bounds, field[entries]) for field in fields
            ]

        fields = [
            nonempty_blocks.astype(np.int64),
            *pack_by_block(unique_entries, truncated_hashes, docs),
            *pack_by_block(shared_entries, truncated_hashes),
        ]
        yield pa.record_batch(
            fields, ["column_block", "columns", "docs", "shared_columns"]
        )


def tally_private_columns(
    blocks: pa.RecordBatch, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Count the columns unique to each document in each complete column block, and pack the counts by row block."""
    bounds = run_bounds(blocks["column_block"].to_numpy())
    for start, end in zip(bounds, bounds[1:]):
        block = blocks.slice(start, end - start)
        docs = from_binary_array(block["docs"])[1].view(np.int64)
        columns = np.concatenate(
            [
                from_binary_array(block[name])[1]
                for name in ("columns", "shared_columns")
            ]
        )
        entries = columns.view(np.uint32).astype(np.uint64) << np.uint64(32)
        entries |= np.arange(len(entries), dtype=np.uint32)
        entries.sort()
        entry_indices, sorted_columns = entries.view("<u4").reshape(-1, 2).T
        is_boundary = np.concatenate(
            [[True], sorted_columns[1:] != sorted_columns[:-1], [True]]
        )
        unique_entries = entry_indices[is_boundary[1:] & is_boundary[:-1]]
        distinct_docs, counts = np.unique(
            docs[unique_entries[unique_entries < len(docs)]], return_counts=True
        )
        yield _pack_counts(distinct_docs, counts, n_blocks)


def _pack_counts(docs: np.ndarray, counts: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """Pack counts by row block. The ascending `docs` are delta-encoded, so each compresses to a byte or two."""
    block_ids = _hash_to_block(
        mix64((docs >> _NEIGHBOUR_BITS).view(np.uint64)), n_blocks
    )
    order = np.argsort(block_ids, kind="stable")
    docs = docs[order]
    bounds = run_bounds(block_ids[order])
    deltas = np.diff(docs, prepend=0)
    deltas[bounds[:-1]] = docs[bounds[:-1]]
    return pa.record_batch(
        {
            "row_block": block_ids[order[bounds[:-1]]].astype(np.int64),
            "gaps": _pack_binary_records(bounds, deltas),
            "counts": _pack_binary_records(bounds, counts[order].astype(np.uint32)),
        }
    )


def add_up_tallies(tallies: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sum the partial unique-column counts for each document, given complete row blocks."""
    offsets, deltas = from_binary_array(tallies["gaps"])
    prefix_sums = lengths_to_offsets(deltas.view(np.int64))
    bounds = offsets // 8
    docs, doc_indices = np.unique(
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        return_inverse=True,
    )
    unique_counts = np.bincount(
        doc_indices, from_binary_array(tallies["counts"])[1].view(np.uint32)
    )
    yield pa.record_batch({"doc": docs, "n_private": unique_counts.astype(np.int64)})


def _hash_to_block(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Map the high 32 bits of each hash to a block id, using the narrowest dtype because it sorts fastest."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(
        np.min_scalar_type(n_blocks)
    )


def _pack_binary_records(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(bounds * values.itemsize, values).cast(pa.binary())


def link_tiles(tiles: pa.RecordBatch, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Multiply each tile's two row blocks, and aggregate the pairs that meet `threshold` into one row per document.

    Each row holds the document's link count within the tile, including duplicates, and the smallest reachable `doc`.
    """
    docs, sizes, copy_counts, low_blocks, high_blocks, block_ids = (
        tiles[name].to_numpy()
        for name in ("doc", "size", "copies", "low_block", "high_block", "block")
    )
    offsets, columns = from_list_array(tiles["columns"])
    n_links = np.zeros(len(docs), np.int64)
    roots = docs.copy()
    bounds = run_bounds(low_blocks, high_blocks).tolist()
    for start, end in zip(bounds, bounds[1:]):
        split = start + np.searchsorted(
            block_ids[start:end], low_blocks[start], "right"
        )
        is_diagonal = low_blocks[start] == high_blocks[start]
        left, right = slice(start, split), slice(start if is_diagonal else split, end)
        overlap = compute_overlaps(
            *[
                SparseBlock.of(offsets[rows.start : rows.stop + 1], columns)
                for rows in (left, right)
            ]
        )
        union = sizes[left, None] + sizes[right] - overlap
        adjacency = threshold.denominator * overlap >= threshold.numerator * union
        if is_diagonal:
            np.fill_diagonal(adjacency, False)
        if adjacency.any():
            n_links[left], n_links[right] = (
                adjacency @ copy_counts[right],
                copy_counts[left] @ adjacency,
            )
            _propagate_min_labels(roots[left], roots[right], adjacency)
    has_links = n_links > 0
    yield pa.record_batch(
        {
            "doc": docs[has_links],
            "n_links": n_links[has_links],
            "root": roots[has_links],
        }
    )


def _propagate_min_labels(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Update each label in place to the minimum label in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0), out=right
        )
        neighbour_min = np.where(adjacency, right, sentinel).min(axis=1)
        if (left <= neighbour_min).all():
            return
        np.minimum(left, neighbour_min, out=left)


@dataclass(frozen=True)
class SparseBlock:
    """A block of matrix rows in compressed sparse column (CSC) format."""

    n_rows: int
    columns: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, all_columns: np.ndarray) -> SparseBlock:
        entries = all_columns[offsets[0] : offsets[-1]]
        order = np.argsort(entries)
        bounds = run_bounds(entries[order])
        return cls(
            len(offsets) - 1,
            entries[order[bounds[:-1]]],
            bounds[:-1],
            np.diff(bounds),
            offsets_to_segment_ids(offsets)[order],
        )

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the nonzero entries at the given column indices."""
        return self.rows[ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.n_rows, len(columns)), np.float32)
        panel[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return panel


def compute_overlaps(left: SparseBlock, right: SparseBlock) -> np.ndarray:
    """Multiply `left` by the transpose of `right`, accumulating over panels of their common columns.

    Columns are sorted by the number of row pairs they contribute to. Sparse panels are accumulated entry by entry,
    while dense ones, such as those from a cluster of near-duplicates, use dense matrix multiplication.
    """
    _, left_columns, right_columns = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    n_pairs = left.counts[left_columns] * right.counts[right_columns]
    order = np.argsort(n_pairs)
    product = np.zeros((left.n_rows, right.n_rows), np.int64)
    panel_width = max(1, _PANEL_CELLS // (left.n_rows + right.n_rows))
    for start in range(0, len(order), panel_width):
        panel = order[start : start + panel_width]
        if n_pairs[panel].sum() * _SPARSE_COST > product.size * len(panel):
            product += (
                left.dense(left_columns[panel]) @ right.dense(right_columns[panel]).T
            ).astype(np.int64)
        else:
            matching_columns = np.repeat(
                right_columns[panel], left.counts[left_columns[panel]]
            )
            left_rows = np.repeat(
                left.rows_in(left_columns[panel]), right.counts[matching_columns]
            )
            flat_indices = left_rows * right.n_rows + right.rows_in(matching_columns)
            product += np.bincount(flat_indices, minlength=product.size).reshape(
                product.shape
            )
    return product
