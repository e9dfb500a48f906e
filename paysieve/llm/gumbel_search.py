"""Sample segmentations from a lattice without replacement.

Adding independent Gumbel noise to every segmentation's log probability and taking the top k gives a sample without
replacement. A* search finds those k without enumerating the rest (Maddison, Tarlow and Minka, 2014; Kool, van Hoof
and Welling, 2019). The priority of a set of segmentations is its maximum perturbed value, which is itself a Gumbel
variable located at the set's log probability mass. The lattice's backward sums give that mass exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

from paysieve.llm.lattice import EDGE_DTYPE, Lattice
from paysieve.llm.words import mix64

_NO_EDGES = np.zeros(0, EDGE_DTYPE)


@dataclass(frozen=True, order=True)
class _Branch:
    """The set of segmentations that start with the edges in `prefix` and whose next piece is not in `barred`."""

    priority: float
    prefix: np.ndarray = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _BestFirstSearch:
    """Search state and priority queue (`agenda`) for a single text.

    The best branch always has a child with the same priority, so the search reaches a complete segmentation without
    backtracking. That descent is plain ancestral sampling, which is batched across all texts between `pop` and `push`.
    """

    def __init__(self, lattice: Lattice, text: int, seed: int):
        self._lattice = lattice
        self._text = text
        self._random = np.random.default_rng(seed)
        self._branch = _Branch(self._random.gumbel(), _NO_EDGES, ())
        self._start, self._log_rest = _NO_EDGES, 0.0
        self.agenda = [self._branch]
        self.samples: list[tuple[np.ndarray, float]] = []

    def pop(self) -> int:
        """Pop the highest-priority branch and return the byte offset where unconstrained sampling starts."""
        self._branch = self.agenda.pop(0)
        self._start = self._branch.prefix
        if self._branch.barred:
            edges = self._lattice.edges_at(self._text, self._start["length"].sum())
            allowed = [
                index
                for index, piece in enumerate(edges["piece"].tolist())
                if piece not in self._branch.barred
            ]
            sampled = allowed.pop(
                np.argmax(
                    edges["log_chance"][allowed]
                    + self._random.gumbel(size=len(allowed))
                )
            )
            self._log_rest = np.logaddexp.reduce(edges["log_chance"][allowed])
            self._start = np.concatenate(
                [self._start, edges[sampled : sampled + 1]], dtype=EDGE_DTYPE
            )
        return self._start["length"].sum()

    def push(self, suffix: np.ndarray, max_branches: int) -> None:
        """Record the sampled path and enqueue the branches that diverge from it. Only the top `max_branches` matter."""
        branch = self._branch
        depth = len(self._branch.prefix)
        path = (
            np.concatenate([self._start, suffix], dtype=EDGE_DTYPE)
            if len(self._start)
            else suffix
        )
        log_probs = path["log_chance"]
        self.samples.append((path["piece"].copy(), log_probs.sum()))

        with np.errstate(divide="ignore"):
            perturbed = np.log(np.maximum(-np.expm1(log_probs[depth:]), 0))
        if branch.barred:
            perturbed[0] = self._log_rest
        perturbed += (log_probs.cumsum() - log_probs)[depth:]
        perturbed -= np.log(self._random.standard_exponential(len(perturbed)))
        top_steps = (
            np.argpartition(perturbed, -max_branches)[-max_branches:]
            if len(perturbed) > max_branches
            else range(len(perturbed))
        )
        for step in top_steps:
            if perturbed[step] > -np.inf:
                # A child branch cannot exceed its parent's priority, so truncate its Gumbel variable at that value.
                priority = -np.logaddexp(-branch.priority, -perturbed[step])
                excluded = (
                    *(branch.barred if step == 0 else ()),
                    int(path["piece"][depth + step]),
                )
                self.agenda.append(_Branch(priority, path[: depth + step], excluded))
        self.agenda = heapq.nlargest(max_branches, self.agenda)


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> list[tuple[list[tuple[np.ndarray, float]], float]]:
    """For each text, return up to `k` distinct paths as (pieces, log probability), and the top remaining priority."""
    searches = [
        _BestFirstSearch(lattice, text, seed)
        for text, seed in enumerate(seeds.tolist())
    ]
    sentinel_offset = np.iinfo(np.int32).max
    for n_sampled in range(k):
        active_mask = [bool(search.agenda) for search in searches]
        offsets = np.array(
            [
                search.pop() if is_active else sentinel_offset
                for search, is_active in zip(searches, active_mask)
            ],
            np.int64,
        )
        suffixes = lattice.descend(offsets, mix64(seeds + np.uint64(n_sampled)))
        for search, is_active, suffix in zip(searches, active_mask, suffixes):
            if is_active:
                search.push(suffix, k - n_sampled)
    return [
        (search.samples, search.agenda[0].priority if search.agenda else -np.inf)
        for search in searches
    ]


def log_inclusion(log_probabilities: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the log probability that a perturbed value exceeds its threshold: log(1 - exp(-p / e^threshold))."""
    margin = log_probabilities - thresholds
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )
