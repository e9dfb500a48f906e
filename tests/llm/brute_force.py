"""Brute-force reference implementations that define the operators' expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import floor, inf, log, log10

import numpy as np

from tests.llm.support import split_words


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def cluster_by_jaccard(texts, n: int, threshold: str) -> list[tuple[int, int, int]]:
    """Return (n_shingles, n_links, smallest index in the connected component) for each text."""
    shingle_sets = []
    for text in texts:
        words = split_words(lower_ascii(text))
        shingle_sets.append(
            {hash(window) for window in windows(words, min(n, len(words)))}
            if words
            else set()
        )
    n_links, component, min_similarity = (
        Counter(),
        list(range(len(shingle_sets))),
        Fraction(threshold),
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = (
            len(a & b)
            if min(len(a), len(b)) >= 0.99 * float(threshold) * max(len(a), len(b))
            else 0
        )
        if overlap and overlap >= min_similarity * (len(a) + len(b) - overlap):
            n_links.update([i, j])
            low, high = sorted([component[i], component[j]])
            component = (
                [low if label == high else label for label in component]
                if low != high
                else component
            )
    return [
        (len(shingles), n_links[i], component[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def remove_repeated_spans(texts, window: int) -> list[list[str]]:
    documents = [split_words(text) for text in texts]
    counts = Counter(
        hash(ngram) for words in documents for ngram in windows(words, window)
    )
    results = []
    for words in documents:
        starts = [
            start
            for start, ngram in enumerate(windows(words, window))
            if counts[hash(ngram)] > 1
        ]
        repeated_indices = {start + step for start in starts for step in range(window)}
        results.append(
            [word for index, word in enumerate(words) if index not in repeated_indices]
        )
    return results


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(words) - len(remove_repeated_spans([text], 3)[0])
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def is_within(a: str, b: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most `max_edits`, using banded dynamic programming."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    prev_row = {j: j for j in range(min(len(b), max_edits) + 1)}
    for i, character in enumerate(a, 1):
        row = {}
        for j in range(max(0, i - max_edits), min(len(b), i + max_edits) + 1):
            substitution_cost = prev_row.get(j - 1, inf) + (character != b[j - 1 : j])
            if (
                distance := min(
                    substitution_cost, prev_row.get(j, inf) + 1, row.get(j - 1, inf) + 1
                )
            ) <= max_edits:
                row[j] = distance
        if not (prev_row := row):
            break
    return len(b) in prev_row


def remove_duplicate_lines(texts, max_edits: int) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        output_lines = []
        for line in (text or "").split("\n"):
            if not split_words(line) or not any(
                is_within(line, seen_line, max_edits) for seen_line in seen
            ):
                output_lines.append(line)
            if split_words(line):
                seen.add(line)
        results.append(None if text is None else "\n".join(output_lines))
    return results


def compute_capped_targets(
    sizes: dict, weights: dict, total: float, max_epochs: float
) -> dict:
    targets, caps = {}, {source: max_epochs * size for source, size in sizes.items()}
    while unassigned := [source for source in sizes if source not in targets]:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in unassigned
        )
        capped = {
            source: caps[source]
            for source in unassigned
            if scale * weights[source] > caps[source]
        }
        targets |= capped or {source: scale * weights[source] for source in unassigned}
    return targets


def find_top_k_matches(texts, queries, k: int) -> list[tuple[int, int, int, int]]:
    """Score every text against every query and return the top `k` as (query index, rank, text index, score)."""

    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        )

    docs = {
        doc_idx: counts
        for doc_idx, counts in enumerate(map(count_terms, texts))
        if counts
    }
    n_terms = sum(doc.total() for doc in docs.values())
    doc_freq = Counter(term for doc in docs.values() for term in doc)

    def score(query, doc):
        length_norm = 10 + 90 * doc.total() * len(docs) // n_terms
        idf = {
            term: floor(1000 * log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            for term in query
        }
        return sum(
            weight * (10**9 * doc[term] // (1000 * doc[term] + 8 * length_norm))
            for term, weight in idf.items()
        )

    matches = []
    for query_idx, query in enumerate(map(count_terms, queries)):
        top_k = sorted((-score(query, doc), doc_idx) for doc_idx, doc in docs.items())[
            :k
        ]
        matches += [
            (query_idx, rank, doc_idx, -neg_score)
            for rank, (neg_score, doc_idx) in enumerate(top_k, 1)
            if neg_score
        ]
    return matches


def compute_token_scores(texts, train_texts) -> list[tuple[int, int, int, float]]:
    """Return (n_tokens, n_known, train_tokens, base_score) for each text."""
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lower_ascii(text)), None]
    )
    total = counts.total()
    text_freqs = [
        [counts[token] for token in [*split_words(lower_ascii(text)), None]]
        for text in texts
    ]
    mass = total + 0.1 * (len(counts) + 1)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(log10((c + 0.1) / mass) for c in freqs),
        )
        for freqs in text_freqs
    ]


class PpmModel:
    """Reference PPM model with escape method D, symbol exclusion and update exclusion, trained byte by byte."""

    def __init__(self, train_texts, order: int):
        self._order = order
        self._followers = defaultdict(Counter)
        for text in train_texts:
            for context, byte in self._events(text):
                for start in range(order + 1):
                    self._followers[context[start:]][byte] += 1
                    if self._followers[context[start:]][byte] > 1:
                        break

    def _events(self, text):
        data = (
            b"\n" * self._order
            + " ".join(split_words(lower_ascii(text))).encode()
            + b"\n"
        )
        return [
            (data[pos - self._order : pos], data[pos])
            for pos in range(self._order, len(data))
        ]

    def chance(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            counts = {
                b: n
                for b, n in self._followers.get(context[start:], {}).items()
                if b not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text) -> float:
        return sum(log10(self.chance(*event)) for event in self._events(text))


def cluster_spelling_variants(
    words, min_length: int, min_count: int, min_ratio: float
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) by enumerating every single-character edit of every word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    forms = {}
    for word in counts:
        edits = {
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for char in alphabet
            for skip in (0, 1)
        }
        neighbours[word] = sorted(
            (edits & counts.keys()) - {word}, key=lambda other: (-counts[other], other)
        )
        if neighbours[word] and counts[neighbours[word][0]] >= min_ratio * counts[word]:
            forms[word] = neighbours[word][0]

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def compute_inlier_range(
    nested_groups: list[list[float]], step: float, reach: float, prior_size: float
) -> tuple[float, float]:
    """Return the inlier range of the last group, where each group of values is a subset of the previous one."""
    centre, widths = None, None
    for values in nested_groups:
        median = np.quantile(values, 0.5, method="inverted_cdf")
        group_widths = []
        for quantiles in ([0.25, 0.1, 0.04, 0.01], [0.75, 0.9, 0.96, 0.99]):
            quartile, *tail = abs(
                np.quantile(values, quantiles, method="inverted_cdf") - median
            )
            group_widths.append(
                reduce(
                    lambda acc, x: np.clip(x, acc, 2 * acc), tail, max(quartile, step)
                )
            )
        if centre is None:
            centre, widths = median, np.array(group_widths)
        else:
            weight = len(values) / (len(values) + prior_size)
            widths = np.array(group_widths) ** weight * widths ** (
                1 - weight
            ) + weight * (1 - weight) * abs(median - centre)
            centre += weight * (median - centre)
    return centre - reach * widths[0], centre + reach * widths[1]


def compute_host_posteriors(
    pages: list[tuple[tuple[str, str, str], bool]],
) -> dict[str, tuple[float, float]]:
    """Return the (alpha, beta) parameters of each host's beta posterior, given ((suffix, domain, host), is_bad) pages."""
    posteriors = {
        (): (sum(bad for _, bad in pages) + 0.5, sum(not bad for _, bad in pages) + 0.5)
    }
    for depth in (1, 2, 3):
        sizes = Counter(path[:depth] for path, _ in pages)
        bad_counts = Counter(path[:depth] for path, bad in pages if bad)
        overdispersion = dof = 0.0
        for group, n in sizes.items():
            a, b = posteriors[group[:-1]]
            if n > 1:
                overdispersion += (bad_counts[group] * (a + b) - n * a) ** 2 / (
                    n * a * b
                ) - (1 - n / (a + b))
                dof += (n - 1) * (1 - n / (a + b))
        correlation = (min(max(overdispersion, 0), dof) + 0.5) / (dof + 1)
        for group, n in sizes.items():
            a, b = posteriors[group[:-1]]
            scale = (1 - correlation) / (1 + correlation * (a + b))
            posteriors[group] = (
                scale * a + bad_counts[group],
                scale * b + n - bad_counts[group],
            )
    return {
        group[-1]: posterior
        for group, posterior in posteriors.items()
        if len(group) == 3
    }
