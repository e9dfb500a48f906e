"""Balanced sampling with the cube method (Deville and Tillé, 2004), for strata of any size.

The inclusion probabilities are a point in the unit cube, and a sample is a vertex. The flight phase is a random walk
within the null space of the balancing constraints, so the expected unit count and expected total size are preserved
exactly while the probabilities reach 0 or 1 one by one. At most two remain fractional, and the landing phase resolves
them by relaxing one constraint at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import integer_divide
from paysieve.functions.randomness import seeded_hash
from paysieve.llm.batches import map_groups, run_bounds
from paysieve.operators.measured import materialize_as_parquet

BLOCK_ROWS = 2_000

_N_CONSTRAINTS = 2
_PROBABILITY_TOLERANCE = 1e-9
# The number of initial steps that update a block's largest unit, and roughly how many other units offset each step.
_WIDE_STEPS, _WIDE_STEP_UNITS = 100, 200


def balanced_sample(
    units: DataFrame, seed: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the `doc` keys of a sample in which each unit's inclusion probability is exactly its `chance`.

    In each `stratum`, the sample's total `size` is within one unit's size of its expectation, and its unit count is
    within two. The flight phase runs on blocks of about `block_rows` units. Undecided units are merged into fewer
    blocks until a single block holds the rest of the stratum, and that block runs the landing phase.

    Args:
        units: `doc`, `size`, `chance`, an integer `stratum` id, and `stratum_rows`, the stratum's unit count.
    """
    fan_in = max(2, block_rows // _N_CONSTRAINTS)
    n_blocks = F.ceil(F.col("stratum_rows") / block_rows)
    block = F.pmod(seeded_hash(seed, "cube block", F.col("doc")), n_blocks)
    undecided = units.select(
        "doc",
        "size",
        "chance",
        "stratum",
        block.alias("block"),
        n_blocks.alias("n_blocks"),
    )
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    sample = units.select("doc").limit(0)
    block_seed = seeded_hash(
        seed, "cube flight", F.col("stratum"), F.col("block"), F.col("n_blocks")
    )
    merged_block_columns = {
        "block": integer_divide(F.col("block"), F.lit(fan_in)),
        "n_blocks": F.ceil(F.col("n_blocks") / fan_in),
    }
    while True:
        seeded = undecided.withColumn("seed", block_seed)
        flight_result = map_groups(
            seeded,
            ["stratum", "block"],
            _run_flight_phase,
            seeded.schema,
            order=["size", "doc"],
        )
        flight_result = materialize_as_parquet(
            flight_result, n_open=F.count_if(is_undecided)
        )
        sample = sample.unionAll(
            flight_result.rows.where(F.col("chance") == 1).select("doc")
        )
        if not flight_result.totals["n_open"]:
            return sample
        undecided = flight_result.rows.where(is_undecided).withColumns(
            merged_block_columns
        )


def _run_flight_phase(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = blocks["size"].to_pylist()
    probs = blocks["chance"].to_pylist()
    bounds = run_bounds(
        blocks["stratum"].to_numpy(), blocks["block"].to_numpy()
    ).tolist()
    for start, end in zip(bounds, bounds[1:]):
        rng = np.random.default_rng(blocks["seed"][start].as_py() % 2**64)
        is_final_block = blocks["n_blocks"][start].as_py() == 1
        probs[start:end] = run_cube_method(
            probs[start:end], sizes[start:end], rng, is_final_block
        )
    yield blocks.set_column(
        blocks.schema.get_field_index("chance"), "chance", pa.array(probs, pa.float64())
    )


def run_cube_method(
    probs: Sequence[float], sizes: Sequence[int], rng: np.random.Generator, lands: bool
) -> list[float]:
    """Return the inclusion probabilities after the flight phase and, if `lands` is set, the landing phase.

    Units must be sorted by ascending size. They are decided largest first, so that small ones are left for the landing
    phase. Most steps update only three units (Chauvet and Tillé, 2006), so the flight phase runs in linear time.
    """
    probs = list(probs)
    _resolve_largest_unit(probs, sizes, rng)
    units = list(reversed(range(len(probs))))
    for n_constraints in range(_N_CONSTRAINTS, -1, -1) if lands else [_N_CONSTRAINTS]:
        active: list[int] = []
        for unit in units:
            if 0 < probs[unit] < 1:
                active.append(unit)
            if len(active) > n_constraints:
                _step(
                    probs,
                    active,
                    _null_vector([sizes[i] for i in active]),
                    rng.random(),
                )
                active = [i for i in active if 0 < probs[i] < 1]
        units = active
    return probs


def _resolve_largest_unit(
    probs: list[float], sizes: Sequence[int], rng: np.random.Generator
) -> None:
    """Update the largest undecided unit against many units at once, since two neighbours cannot offset an outlier.

    The direction is the unit's basis vector projected onto the null space. The other units are weighted by p * (1 - p),
    so those close to 0 or 1 move least.
    """
    units = list(range(len(probs)))
    for _ in range(_WIDE_STEPS):
        units = [unit for unit in units if 0 < probs[unit] < 1]
        others = units[: -1 : 1 + len(units) // _WIDE_STEP_UNITS]
        if not others or sizes[others[0]] == sizes[others[-1]]:
            return
        weights, other_sizes = np.array(
            [(probs[unit] * (1 - probs[unit]), sizes[unit]) for unit in others]
        ).T
        mean = np.average(other_sizes, weights=weights)
        coefficients = weights / weights.sum() + (sizes[units[-1]] - mean) * weights * (
            other_sizes - mean
        ) / (weights @ (other_sizes - mean) ** 2)
        _step(probs, [units[-1], *others], [1, *(-coefficients).tolist()], rng.random())


def _null_vector(sizes: Sequence[int]) -> Sequence[int]:
    """Return a direction that preserves count and size for three units, only size for two, and neither for one."""
    if len(sizes) == 1:
        return (1,)
    if len(sizes) == 2:
        return (sizes[1], -sizes[0]) if any(sizes) else (1, -1)
    a, b, c = sizes
    return (1, -1, 0) if a == b else (c - b, a - c, b - a)


def _step(
    probs: list[float],
    units: Sequence[int],
    direction: Sequence[float],
    uniform_draw: float,
) -> None:
    """Move `probs` in place along or against `direction` to a face of the cube, with odds that preserve expectations."""
    max_forward = max_backward = math.inf
    for unit, slope in zip(units, direction):
        if slope:
            to_one = (1 - probs[unit]) / slope
            to_zero = -probs[unit] / slope
            max_forward = min(max_forward, max(to_one, to_zero))
            max_backward = min(max_backward, -min(to_one, to_zero))
    step_size = (
        max_forward
        if uniform_draw * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, slope in zip(units, direction):
        updated = probs[unit] + step_size * slope
        probs[unit] = (
            0.0
            if updated < _PROBABILITY_TOLERANCE
            else 1.0 if updated > 1 - _PROBABILITY_TOLERANCE else updated
        )
