"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 hash of `text` as 16 bytes."""
    return F.unhex(F.md5(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def part(array: Column, start: Column, end: Column) -> Column:
    """Return the elements at indices [`start`, `end`). Inside a lambda, `slice` would copy the whole array."""
    return F.transform(
        indices(F.least(end, F.size(array)) - start), lambda i: array[start + i]
    )
