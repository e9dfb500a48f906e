"""Detects PII values in text and resolves overlapping matches.

With a single regex pass followed by validation, an invalid or greedy match could hide a valid one. The first pass
therefore only finds spans that may contain PII. Within each span, every format is tried at every position, and invalid
candidates are filtered out before overlaps are resolved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import indices, let, part
from paysieve.llm.pii_formats import VALUE_CONTINUATION_PATTERN, PiiFormat

_LEFT_BOUNDARY_PATTERN = "(?<![A-Za-z0-9])"
# A value with an ambiguous end has at most 15 digits, so fewer candidates than this start within or right after it.
_MAX_COMPETING_MATCHES = 64
# Appending to an array copies it, so candidates are appended to the result in batches of this size.
_BATCH_SIZE = 256


def build_span_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build a regex that matches from the start of a candidate up to the first character that no value can span."""
    return rf"{_LEFT_BOUNDARY_PATTERN}(?:{'|'.join(f'(?:{fmt.pattern}){fmt.end}' for fmt in formats)})(?:{VALUE_CONTINUATION_PATTERN})*+"


def scan(span: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the PII matches in a span, in order, as structs with `start`, `end`, `value` and the `format` index.

    Overlapping valid candidates are prioritized by earliest start, then longest match, then order in `formats`. As an
    exception, a variable-length value loses its trailing groups if they start another value, unless a third value
    starts immediately after it.
    """
    candidates = F.sort_array(
        F.concat(
            *[_find_candidates(span, fmt, index) for index, fmt in enumerate(formats)]
        )
    )
    return let(let(candidates, _drop_lower_priority_matches), _select_non_overlapping)


def _find_candidates(span: Column, fmt: PiiFormat, format_index: int) -> Column:
    """Return all valid candidates for one format. The regex advances one character at a time to include overlaps."""
    matches_by_position = F.regexp_extract_all(
        span, F.lit(rf"(?={_LEFT_BOUNDARY_PATTERN}({fmt.pattern}){fmt.end}|)(?s:.)"), 1
    )

    def expand_match(match: Column, start: Column) -> Column:
        def build_candidates(valid_values: Column) -> Column:
            def build_candidate(value: Column) -> Column:
                fields = {
                    "start": start,
                    "shortness": -F.char_length(value),
                    "format": F.lit(format_index),
                    "value": value,
                    "end": start + F.char_length(value),
                    "firm_end": start + fmt.firm_length(valid_values[0]),
                }
                return F.struct(*[field.alias(name) for name, field in fields.items()])

            return F.transform(valid_values, build_candidate)

        return F.when(
            match != "",
            let(
                F.filter(fmt.readings(match), lambda value: fmt.is_valid(value)),
                build_candidates,
            ),
        )

    return F.flatten(F.array_compact(F.transform(matches_by_position, expand_match)))


def _drop_lower_priority_matches(candidates: Column) -> Column:
    def should_keep(candidate: Column, index: Column) -> Column:
        def overlaps_suffix(other: Column) -> Column:
            return other["start"].between(
                candidate["firm_end"], candidate["end"] - 1
            ) & (other["end"] > candidate["end"])

        next_candidates = part(candidates, index + 1, index + _MAX_COMPETING_MATCHES)
        has_adjacent_match = F.exists(
            next_candidates, lambda other: other["start"] == candidate["end"] + 1
        )
        return (
            (candidate["firm_end"] == candidate["end"])
            | ~F.exists(next_candidates, overlaps_suffix)
            | has_adjacent_match
        )

    return F.filter(candidates, should_keep)


def _select_non_overlapping(candidates: Column) -> Column:
    """Greedily select each of the sorted candidates that does not overlap a previously selected one."""
    empty_array = part(candidates, F.lit(0), F.lit(0))

    def is_disjoint(candidate: Column, selected: Column) -> Column:
        return candidate["start"] >= F.coalesce(
            F.try_element_at(selected, F.lit(-1))["end"], F.lit(0)
        )

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        return F.when(
            is_disjoint(candidate, selected), F.concat(selected, F.array(candidate))
        ).otherwise(selected)

    def append_batch(selected: Column, batch_index: Column) -> Column:
        batch = F.filter(
            part(
                candidates, batch_index * _BATCH_SIZE, (batch_index + 1) * _BATCH_SIZE
            ),
            lambda x: is_disjoint(x, selected),
        )
        return F.concat(selected, F.aggregate(batch, empty_array, append_if_disjoint))

    return F.aggregate(
        indices(F.ceil(F.size(candidates) / _BATCH_SIZE).cast("int")),
        empty_array,
        append_batch,
    )
