"""Build the segmentation lattice for a batch of texts and sample random paths from it.

Edges use tens of bytes of memory per byte of prose, and about a thousand per byte in a run of dashes, so only one window
of the lattice is held in memory at a time. A backward pass over the windows checkpoints the few backward sums that cross
each boundary. Any window can be rebuilt from these checkpoints with exactly the values it would have in the full lattice.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

from paysieve.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
    run_bounds,
)
from paysieve.llm.pieces import PieceTrie, Vocabulary
from paysieve.llm.words import GOLDEN_GAMMA, mix64

# An edge holds a piece ID, the piece's length in bytes, and the log transition probability from its start node.
EDGE_DTYPE = np.dtype(
    [("piece", np.int32), ("length", np.int32), ("log_chance", np.float64)]
)

# Window size in bytes of prose. Only chunks longer than a word can have many pieces starting at every byte, so their
# bytes are weighted more heavily.
WINDOW_BYTES = 3 << 19
_LONGEST_WORD, _DENSE_WEIGHT = 64, 16
# Processing is vectorized across chunks, one byte or piece per step. Too few chunks exceed this length to benefit.
_LONG_CHUNK = 1_024


class Lattice:
    """Lattice over concatenated texts, split into chunks that no piece spans and, independently, into windows."""

    def __init__(
        self,
        offsets: np.ndarray,
        data: np.ndarray,
        vocabulary: Vocabulary,
        trie: PieceTrie,
        alpha: float,
    ):
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~trie.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_cut[offsets] = True
        self._text_offsets = offsets
        self._data = data
        self._cuts = np.flatnonzero(is_cut)
        self._vocabulary = vocabulary
        self._trie = trie
        self._log_weights = alpha * vocabulary.log_weights

        lengths = np.diff(self._cuts)
        cum_weights = lengths_to_offsets(
            np.where(lengths > _LONGEST_WORD, _DENSE_WEIGHT * lengths, lengths)
        )
        split_points = np.interp(
            np.arange(WINDOW_BYTES, cum_weights[-1], WINDOW_BYTES),
            cum_weights,
            self._cuts,
        )
        self._borders = [0, *split_points.astype(np.int64).tolist(), len(data)]

        max_piece_length = np.diff(from_binary_array(vocabulary.spellings)[0]).max()
        self._built: dict[int, _Window] = {}
        self._sums_ahead = [np.zeros(0)] * (len(split_points) + 1)
        for window_idx in range(len(split_points), 0, -1):
            boundary = self._borders[window_idx]
            if n_lookahead := min(
                max_piece_length,
                self._cuts[self._cuts.searchsorted(boundary)] - boundary,
            ):
                self._sums_ahead[window_idx - 1] = (
                    self._window(window_idx).log_sums[:n_lookahead].copy()
                )

    def _window(self, window_idx: int) -> _Window:
        if window_idx not in self._built:
            self._built.clear()
            (start, end), lookahead = (
                self._borders[window_idx : window_idx + 2],
                self._sums_ahead[window_idx],
            )
            inner_cuts = self._cuts[
                self._cuts.searchsorted(start, "right") : self._cuts.searchsorted(end)
            ]
            cuts = np.insert(np.unique([start, end]), 1, inner_cuts)
            data = self._data[start : end + len(lookahead)]
            self._built[window_idx] = _Window(
                cuts, data, lookahead, self._vocabulary, self._trie, self._log_weights
            )
        return self._built[window_idx]

    def edges_at(self, text: int, offset: int) -> np.ndarray:
        """Return the edges that start at the given byte offset in a text."""
        position = self._text_offsets[text] + offset
        return self._window(bisect_right(self._borders, position) - 1).edges_at(
            position
        )

    def descend(self, offsets: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample a path for each text, from the given byte offset to the end, and return its edges.

        Each random draw is a hash of the text's seed and the offset, so results do not depend on batching or windowing.
        """
        starts = self._text_offsets[:-1] + offsets
        streams = seeds - self._text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        window_edges, split_indices, resume_at = [], 0, 0
        for window_idx in range(len(self._sums_ahead)):
            positions, edges = self._window(window_idx).descend(
                self._text_offsets, np.maximum(starts, resume_at), streams
            )
            window_edges.append(edges)
            split_indices += np.searchsorted(positions, self._text_offsets[1:-1])
            resume_at = (
                positions[-1] + edges["length"][-1] if len(positions) else resume_at
            )
        return np.split(np.concatenate(window_edges, dtype=EDGE_DTYPE), split_indices)


class _Window:
    """The part of the lattice between the first and last position in `cuts`. Each distinct chunk has one node per byte.

    If the last chunk extends past the window, `data` includes one piece length of lookahead and `lookahead_sums` holds
    the backward sums for those bytes. The edges of node i range from `first_edge[i]` up to `first_edge[i + 1]`.

    Attributes:
        piece, length, log_chance: the `EDGE_DTYPE` fields of each edge.
        log_sums: for each node, the log total weight of all paths to the end of its chunk. The first chunk's nodes
            come first.
    """

    def __init__(
        self,
        cuts: np.ndarray,
        data: np.ndarray,
        lookahead_sums: np.ndarray,
        vocabulary: Vocabulary,
        trie: PieceTrie,
        log_weights: np.ndarray,
    ):
        complete_offsets = (cuts[:-1] if len(lookahead_sums) else cuts) - cuts[0]
        chunks = to_binary_array(complete_offsets, data).dictionary_encode()
        node_offsets, node_bytes = from_binary_array(chunks.dictionary)
        # A chunk that extends past the window is not deduplicated, since its nodes depend on the bytes that follow.
        node_bytes = np.append(node_bytes, data[complete_offsets[-1] :])
        self._cuts = cuts
        self._chunk_nodes = node_offsets.take(np.append(chunks.indices.to_numpy(), -1))[
            : len(cuts) - 1
        ]
        node_offsets = np.append(node_offsets, len(node_bytes))
        self._room = np.repeat(node_offsets[1:], np.diff(node_offsets)) - np.arange(
            len(node_bytes)
        )
        self._add_edges(node_bytes, vocabulary, trie)
        self._weigh_edges(log_weights, lookahead_sums)

    def _add_edges(
        self, node_bytes: np.ndarray, vocabulary: Vocabulary, trie: PieceTrie
    ) -> None:
        """Add an edge per matching piece. Nodes with no match get a byte fallback edge, so every node can reach the end."""
        matches = trie.matches(node_bytes, self._room)
        n_edges = np.zeros(len(node_bytes), np.int16)
        for nodes, _ in matches:
            n_edges[nodes] += 1
        self.first_edge = lengths_to_offsets(np.maximum(n_edges, 1))
        self.piece, self.length = np.empty(self.first_edge[-1], np.int32), np.ones(
            self.first_edge[-1], np.int16
        )
        next_slot = self.first_edge[:-1].copy()
        self.piece[next_slot] = vocabulary.byte_ids.take(node_bytes)
        for length, (nodes, pieces) in reversed(list(enumerate(matches, 1))):
            edges = next_slot.take(nodes)
            self.piece[edges], self.length[edges], next_slot[nodes] = (
                pieces,
                length,
                edges + 1,
            )

    def _weigh_edges(self, log_weights: np.ndarray, lookahead_sums: np.ndarray) -> None:
        """Run the backward pass, vectorized over nodes at the same distance from the end of their chunk."""
        distances = self._room[: len(self._room) - len(lookahead_sums)]
        self.log_sums = log_sums = np.concatenate(
            [np.zeros(len(distances)), lookahead_sums, [0.0]]
        )
        self.log_chance = np.zeros(len(self.piece))
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        order = order[: np.count_nonzero(distances <= _LONG_CHUNK)]
        bounds = run_bounds(distances.take(order))
        n_edges = np.diff(self.first_edge)
        for start, end in zip(bounds, bounds[1:]):
            nodes = order[start:end]
            distance = distances[order[start]]
            counts = n_edges.take(nodes)
            edges = ranges(self.first_edge.take(nodes), counts)
            edge_offsets = lengths_to_offsets(counts)[:-1]
            sources = np.repeat(np.arange(len(nodes)), counts)
            lengths = self.length.take(edges)
            next_nodes = np.where(
                lengths == distance, -1, nodes.take(sources) + lengths
            )
            edge_scores = log_weights.take(self.piece.take(edges)) + log_sums.take(
                next_nodes
            )
            shift = edge_scores.take(edge_offsets)
            sums = shift + np.log(
                np.bincount(sources, np.exp(edge_scores - shift.take(sources)))
            )
            log_sums[nodes], self.log_chance[edges] = sums, edge_scores - sums.take(
                sources
            )
        self._weigh_far_edges(
            np.flatnonzero(distances > _LONG_CHUNK)[::-1], log_weights, n_edges
        )
        self._chance = np.exp(self.log_chance)
        # Each node's last edge absorbs any probability mass left over by rounding.
        self._chance[self.first_edge[1:] - 1] = np.inf

    def _weigh_far_edges(
        self, nodes: np.ndarray, log_weights: np.ndarray, n_edges: np.ndarray
    ) -> None:
        """Finish the backward pass for long chunks, one node at a time."""
        counts = n_edges.take(nodes)
        log_sums = self.log_sums
        edges = ranges(self.first_edge.take(nodes), counts)
        sources = np.repeat(nodes, counts)
        weights = log_weights.take(self.piece.take(edges))
        lengths = self.length.take(edges)
        next_nodes = np.where(
            lengths == self._room.take(sources), -1, sources + lengths
        )
        sums = memoryview(log_sums)
        transitions = zip(memoryview(weights), memoryview(next_nodes))
        for node, count in zip(memoryview(nodes), memoryview(counts)):
            edge_scores = [
                weight + sums[next_node]
                for weight, next_node in islice(transitions, count)
            ]
            shift = max(edge_scores)
            sums[node] = shift + math.log(
                sum([math.exp(score - shift) for score in edge_scores])
            )
        self.log_chance[edges] = (
            weights + log_sums.take(next_nodes) - log_sums.take(sources)
        )

    def edges_at(self, position: int) -> np.ndarray:
        chunk = self._cuts.searchsorted(position, "right") - 1
        node = self._chunk_nodes[chunk] + position - self._cuts[chunk]
        return self._described(np.arange(*self.first_edge[node : node + 2]))

    def descend(
        self, text_offsets: np.ndarray, starts: np.ndarray, streams: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sample each text's path from its position in `starts` using its random stream. Return positions and edges.

        Sampling is vectorized across chunks. The last edge may extend past the window.
        """
        start = self._cuts[0]
        n_chunks = np.diff(np.searchsorted(self._cuts[:-1], text_offsets))
        positions, streams = np.maximum(
            self._cuts[:-1], np.repeat(starts, n_chunks)
        ), np.repeat(streams, n_chunks)
        nodes, remaining = (
            self._chunk_nodes + positions - self._cuts[:-1],
            self._cuts[1:] - positions,
        )
        path_edges = np.full(self._cuts[-1] - start, -1, np.int32)
        for chunk in np.flatnonzero(remaining > _LONG_CHUNK):
            # For a long chunk, sample an edge at every node at once, then follow the sampled edges to get the path.
            offsets = np.arange(remaining[chunk])
            edges = self._choose(
                nodes[chunk] + offsets,
                _uniform_draws(streams[chunk], positions[chunk] + offsets),
            )
            visited = np.fromiter(
                _walk_offsets(memoryview(self.length.take(edges))), np.int64
            )
            path_edges[positions[chunk] - start + visited], remaining[chunk] = (
                edges.take(visited),
                0,
            )
        while len(active := np.flatnonzero(remaining > 0)):
            positions, nodes, remaining, streams = (
                array.take(active) for array in (positions, nodes, remaining, streams)
            )
            path_edges[positions - start] = edges = self._choose(
                nodes, _uniform_draws(streams, positions)
            )
            lengths = self.length.take(edges)
            positions, nodes, remaining = (
                positions + lengths,
                nodes + lengths,
                remaining - lengths,
            )
        path_offsets = np.flatnonzero(path_edges >= 0)
        return start + path_offsets, self._described(path_edges.take(path_offsets))

    def _described(self, edges: np.ndarray) -> np.ndarray:
        records = np.empty(len(edges), EDGE_DTYPE)
        for name, values in zip(
            EDGE_DTYPE.names, (self.piece, self.length, self.log_chance)
        ):
            records[name] = values.take(edges)
        return records

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        chosen = edges = self.first_edge.take(nodes)
        pending = np.arange(len(nodes))
        while len(pending):
            draws = draws - self._chance.take(edges)
            rejected = np.flatnonzero(draws >= 0)
            pending = pending.take(rejected)
            draws = draws.take(rejected)
            edges = edges.take(rejected) + 1
            chosen[pending] = edges
        return chosen


def _uniform_draws(streams: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each random stream and byte offset."""
    return (
        mix64(streams + places.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(11)
    ).view(np.int64) * 2.0**-53


def _walk_offsets(lengths: Sequence[int]) -> Iterator[int]:
    """Yield the offsets visited by starting at 0 and repeatedly advancing by `lengths[offset]`."""
    offset = 0
    while offset < len(lengths):
        yield offset
        offset += lengths[offset]
