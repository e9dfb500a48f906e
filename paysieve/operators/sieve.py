"""Bloom filter that removes most unmatched rows before a join with a table of any size, without shuffling them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.operators.measured import SizedTable, materialize
from paysieve.session import broadcast_bytes

_KEYS_PER_WORD = 8
_BYTES_PER_WORD = 24
_MAX_BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter over a table's join keys, in which each key sets a few bits of one 64-bit word.

    The filter size is capped at the broadcast threshold. Beyond that, more keys raise the false positive rate.
    """

    def __init__(self, table: SizedTable, join_keys: Sequence[str]):
        max_words = broadcast_bytes(table.rows.sparkSession) // _BYTES_PER_WORD
        n_words = max(1, min(table.n_rows // _KEYS_PER_WORD, max_words))
        n_bits = max(
            1,
            min(
                round(math.log(2) * 64 * n_words / max(table.n_rows, 1)),
                _MAX_BITS_PER_KEY,
            ),
        )
        key_hash = F.xxhash64(
            *[
                named(name).try_cast(table.rows.schema[name].dataType)
                for name in join_keys
            ]
        )
        bit_positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(n_bits)
        ]
        bit_masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        self._word = F.shiftrightunsigned(key_hash, 6 * n_bits) % n_words
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
        words_df = table.rows.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._mask).alias("_bits")
        )
        self._words = materialize(words_df).rows

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that might have a matching key and rows that definitely do not."""
        joined = df.join(F.broadcast(self._words), self._word == F.col("_word"), "left")
        might_match = F.bitwise_not(F.zeroifnull("_bits")).bitwiseAND(self._mask) == 0
        return joined.where(might_match).drop("_word", "_bits"), joined.where(
            ~might_match
        ).drop("_word", "_bits")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self.split(df)[0]
