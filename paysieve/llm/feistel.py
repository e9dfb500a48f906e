"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

This is an alternating Feistel network: each round hashes the key with one half of the symbols and adds the result to
the other half, each symbol modulo its own radix. Rounds are invertible regardless of the hash output, so distinct
inputs never collide. It follows the design of format-preserving encryption but is not the certified FF1 cipher.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import let

ROUNDS = 10
# If one array in twenty is invalid, the probability of this many consecutive invalid results is below 1e-30.
_MAX_CYCLE_WALK_STEPS = 24


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation to the array `symbols`. In both input and output, symbol i is less than `radices[i]`.

    `radices` and `key` are evaluated many times, so they should be literals or values bound with `let`.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_in_active_half(index: Column) -> Column:
            return index % 2 == round_index % 2

        def add_round_hash(round_hash: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                shift = F.conv(
                    F.substring(
                        F.sha2(F.concat_ws(":", round_hash, index), 256), 1, 15
                    ),
                    16,
                    10,
                ).cast("bigint")
                shifted = F.pmod(
                    symbol - shift if inverse else symbol + shift, radices[index]
                ).cast("int")
                return F.when(is_in_active_half(index), shifted).otherwise(symbol)

            return F.transform(state, shift_symbol)

        other_half = F.filter(state, lambda _, index: ~is_in_active_half(index))
        message = F.concat_ws(
            ":", key, round_index, radices.cast("string"), other_half.cast("string")
        )
        return let(F.sha2(message, 256), add_round_hash)

    rounds = (
        F.sequence(F.lit(ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    )
    return F.aggregate(rounds, symbols.cast("array<int>"), apply_round)


def permute_with_cycle_walking(
    symbols: Column,
    radices: Column,
    key: Column,
    is_valid: Callable[[Column], Column],
    inverse: bool = False,
) -> Column:
    """Restrict `permute` to valid arrays by reapplying it until the result satisfies `is_valid` (cycle walking)."""

    def make_state(permuted: Column, is_done: Column) -> Column:
        return F.struct(permuted.alias("image"), is_done.alias("has_arrived"))

    def advance(acc: Column, _: Column) -> Column:
        next_state = let(
            permute(acc["image"], radices, key, inverse),
            lambda permuted: make_state(permuted, is_valid(permuted)),
        )
        return F.when(acc["has_arrived"], acc).otherwise(next_state)

    steps = F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS))
    return F.aggregate(
        steps, make_state(symbols.cast("array<int>"), F.lit(False)), advance
    )["image"]
