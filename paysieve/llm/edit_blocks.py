"""Blocking for fuzzy matching: group strings into small blocks so that any two at edit distance 1 share a block.

A blocking key consists of a length, a character window of the shorter string, and the exact text outside that window.
A single edit falls in one part of a window, so a block can always be split into one block per part. Singleton blocks
are dropped. Strings with a common prefix or suffix, however many, are separated as soon as the window excludes the
position where they differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import integer_divide
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet


def build_one_edit_blocks(
    df: DataFrame,
    text: Column,
    *,
    n_parts: int,
    max_rows: int | None = None,
    max_width: int | None = None,
) -> SizedTable:
    """Return each row of `df` once per `block` it shares with another row. `text` must be distinct and non-empty.

    `window` is the substring in which the rows of a block may differ. It is split recursively into `n_parts` while the
    block has more than `max_rows` rows or the window has more than `max_width` characters, down to a single character.
    """
    # Each string is blocked under its own length, and under its length minus one with a `surplus` of 1.
    pending = df.withColumns(
        {"window": text, "surplus": F.explode(F.array(F.lit(0), F.lit(1)))}
    )
    pending = pending.withColumn(
        "width", F.char_length("window") - F.col("surplus")
    ).where("width > 0")
    pending = pending.withColumn("block", F.xxhash64("width"))

    exceeds_max_width = F.col("width") > max_width if max_width else F.lit(False)
    exceeds_max_rows = F.col("n_rows") > max_rows if max_rows else F.lit(False)
    pending = _split_windows(pending, F.when(exceeds_max_width, n_parts).otherwise(1))
    levels: list[SizedTable] = []
    while not levels or levels[-1].totals["n_open"]:
        block_sizes = pending.groupBy("block").agg(
            F.count("*").alias("n_rows"), F.min("surplus").alias("least_surplus")
        )
        candidate_blocks = materialize_as_parquet(
            block_sizes.where("n_rows > 1 AND least_surplus = 0").drop("least_surplus")
        )
        level = lookup_join(pending, candidate_blocks, ["block"], "inner")
        level = level.withColumn(
            "is_open", (exceeds_max_width | exceeds_max_rows) & (F.col("width") > 1)
        ).drop("n_rows")
        levels.append(materialize_as_parquet(level, n_open=F.count_if("is_open")))
        candidate_blocks.release()
        pending = _split_windows(
            levels[-1].rows.where("is_open").drop("is_open"), F.lit(n_parts)
        )

    leaf_blocks = reduce(
        DataFrame.unionByName, [level.rows.where("NOT is_open") for level in levels]
    )
    return SizedTable(
        leaf_blocks.drop("surplus", "width", "is_open"),
        sum(level.n_rows - level.totals["n_open"] for level in levels),
        sum(level.variable_bytes for level in levels),
    )


def _split_windows(df: DataFrame, n_parts: Column) -> DataFrame:
    """Explode each window into one row per part, hashing the rest of the window into the `block` key."""
    n_parts, window, start, end = (
        F.least(n_parts, "width"),
        F.col("window"),
        F.col("start"),
        F.col("end"),
    )

    def part_offset(part_index: Column) -> Column:
        return integer_divide(part_index.cast("bigint") * F.col("width"), n_parts).cast(
            "int"
        )

    parts = df.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    parts = parts.withColumns(
        {
            "start": part_offset(F.col("part")),
            "end": part_offset(F.col("part") + 1) + F.col("surplus"),
        }
    )
    return parts.withColumns(
        {
            "block": F.xxhash64(
                "block", "part", F.left(window, start), F.substr(window, end + 1)
            ),
            "window": F.substr(window, start + 1, end - start),
            "width": end - start - F.col("surplus"),
        }
    ).drop("part", "start", "end")
