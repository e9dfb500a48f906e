"""Format-preserving pseudonymization of personally identifiable information (PII)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.llm import feistel
from paysieve.llm.expressions import let, part
from paysieve.llm.pii_formats import PII_FORMATS, PiiFormat, replace_matches
from paysieve.llm.pii_scanner import scan, build_span_pattern


def pseudonymize(
    docs: DataFrame,
    secret: str,
    *,
    restore: bool = False,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Replace the PII in each text and add `pii_kinds`, the kind of each replaced value in order of appearance.

    Each value is mapped through a permutation of the valid values of its format, keyed by `secret`. A card number
    therefore remains a card number with a valid check digit, equal values get the same pseudonym across documents and
    layouts, and distinct values never collide. No lookup table or shuffle is needed. Invalid matches, such as a
    number with a wrong check digit or February 30, are left unchanged and do not prevent adjacent values from being
    detected. See `pii_scanner.scan` for how digit groups with two valid interpretations are resolved.

    Null texts stay null and get an empty `pii_kinds`. Text length is always preserved, each row is processed
    independently of other rows and columns, and an existing `pii_kinds` column is overwritten.

    Args:
        secret: the encryption secret. Anyone with it, or with access to the query plan, can restore the values.
        restore: convert pseudonyms created with the same secret back to the original values.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = build_span_pattern(formats)
    text = named(text_column).cast("string")

    def rewrite_text(spans: Column) -> Column:
        new_text = F.when(
            F.size(spans) > 0, replace_matches(text, pattern, spans["text"])
        ).otherwise(text)
        kinds = F.coalesce(F.flatten(spans["kinds"]), F.array().cast("array<string>"))
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    spans = F.regexp_extract_all(text, F.lit(pattern), 0)
    result = let(
        F.transform(
            spans, lambda span: _pseudonymize_span(span, formats, key, restore)
        ),
        rewrite_text,
    )
    # Use a generator (explode) so the optimizer does not recompute the struct for each of its two fields.
    result_df = docs.withColumn("pii_kinds", F.explode(F.array(result)))
    return result_df.withColumns(
        {text_column: F.col("pii_kinds.text"), "pii_kinds": F.col("pii_kinds.kinds")}
    )


def _pseudonymize_span(
    span: Column, formats: Sequence[PiiFormat], key: str, restore: bool
) -> Column:
    """Return a struct with the span's rewritten `text` and the `kinds` of the PII values it contains."""
    kinds = F.lit([fmt.kind for fmt in formats])

    def replace_values(scan_result: Column) -> Column:
        matches = scan_result["values"]
        characters = scan_result["characters"]

        def get_gap_before(index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(matches, index - 1)["end"], F.lit(0))
            return F.array_join(part(characters, start, end), "")

        def build_segment(match: Column, index: Column) -> Column:
            pseudonym = _build_pseudonym(
                match, formats, F.concat(F.lit(key), kinds[match["format"]]), restore
            )
            return F.concat(get_gap_before(index, match["start"]), pseudonym)

        text = F.concat_ws(
            "",
            F.transform(matches, build_segment),
            get_gap_before(F.size(matches), F.size(characters)),
        )
        return F.struct(
            text.alias("text"),
            F.transform(matches, lambda match: kinds[match["format"]]).alias("kinds"),
        )

    return let(
        F.struct(
            scan(span, formats).alias("values"), F.split(span, "").alias("characters")
        ),
        replace_values,
    )


def _build_pseudonym(
    match: Column, formats: Sequence[PiiFormat], key: Column, restore: bool
) -> Column:
    value = match["value"]

    def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(match["format"] == index, build_expr(fmt))
                for index, fmt in enumerate(formats)
            ]
        )

    def is_in_domain(symbols: Column) -> Column:
        return dispatch_by_format(lambda fmt: fmt.is_possible(value, symbols))

    def permute(radices: Column) -> Column:
        return feistel.permute_with_cycle_walking(
            dispatch_by_format(lambda fmt: fmt.symbols(value)),
            radices,
            key,
            is_in_domain,
            restore,
        )

    symbols = let(dispatch_by_format(lambda fmt: fmt.radices(value)), permute)
    return let(
        symbols,
        lambda new_symbols: dispatch_by_format(
            lambda fmt: fmt.write(value, new_symbols)
        ),
    )
