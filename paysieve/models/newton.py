"""L2-regularised logistic regression using Newton's method, scalable in both rows and categorical levels.

Each iteration is one pass in which tasks sum the loss, the gradient and the non-zero Hessian entries. A row has one
level per categorical feature, so the Hessian is sparse and conjugate gradient solves for the step without forming the
matrix. Convergence takes about six passes. MLlib's Newton solver needs the dense matrix, and its L-BFGS takes about a
hundred passes.

The input is read once and cached as blocks of arrays, avoiding row conversion on each pass. Within a block, examples
with the same label, weight and levels are grouped into a cell, and categorical terms are computed per cell. Cells are
also split at the knots. Between two knots, all segments of a numeric feature are linear in that feature, so together
they need only one input per example.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.batches import in_tables
from paysieve.session import task_setting

_BLOCK_ROWS = 100_000
# Convergence is quadratic: the error remaining after a step is roughly the square of the step size.
_STEP_TOLERANCE = 0.01
_MAX_PASSES = 200
_RESIDUAL_TOLERANCE = 1e-10
# Sums are emitted as entries of one sparse matrix. This sentinel row holds the gradient, with the loss on its diagonal.
_BORDER = -1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Examples are fixed-width, so the row limit already bounds a batch. This value disables Spark's per-row size check.
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)
# Keep batches small so that Python processes one block while Spark reads the next.
_BLOCK_BATCH_BYTES = str(1 << 20)


@dataclass(frozen=True)
class DesignSpec:
    """Column expressions that map an input row to a training example.

    Coefficients are ordered as the intercept, then one per numeric feature, then one per categorical level.

    Attributes:
        levels: the row's level index for each categorical feature, in [0, `n_levels`). All categorical features
            share one index space.
    """

    label: Column
    weight: Column
    numbers: Sequence[Column]
    levels: Sequence[Column]
    n_levels: int


class ModelVariant(NamedTuple):
    """Configuration for one of several models fitted to the same examples.

    Attributes:
        knots: increasing knot values, keyed by index into `DesignSpec.numbers`. A feature with knots gets one
            coefficient per segment, whose basis function rises linearly from 0 to 1 across that segment. The first
            and last segments extrapolate beyond the outer knots.
        unused: indices into `DesignSpec.numbers` that this model excludes. They get no coefficient.
    """

    penalty: float
    knots: Mapping[int, Sequence[float]]
    unused: Collection[int] = ()


def fit_logistic(
    df: DataFrame, design: DesignSpec, penalty: float, intercept: float = 0.0
) -> np.ndarray:
    """Return the coefficients that minimise the weighted log loss plus `penalty` / 2 times their sum of squares.

    The intercept is not penalised; `intercept` sets its initial value.
    """
    return fit_logistic_variants(df, design, [ModelVariant(penalty, {})], intercept)[0]


def fit_logistic_variants(
    df: DataFrame,
    design: DesignSpec,
    variants: Sequence[ModelVariant],
    intercept: float = 0.0,
) -> list[np.ndarray]:
    """Fit several `variants` as in `fit_logistic`, sharing each pass among those that have not yet converged."""
    optimizers = [
        _NewtonOptimizer(model_id, design, variant, intercept)
        for model_id, variant in enumerate(variants)
    ]
    input_cols = [*design.numbers, design.label, design.weight, *design.levels]
    examples = df.select(
        *[col.cast("double").alias(f"input{i}") for i, col in enumerate(input_cols)]
    )
    cuts = [
        sorted({knot for variant in variants for knot in variant.knots.get(i, ())})
        for i in range(len(design.numbers))
    ]
    with _cached_blocks(examples, cuts) as blocks_df:
        for n_passes in count():
            active = [optimizer for optimizer in optimizers if not optimizer.is_settled]
            if not active:
                return [optimizer.trial for optimizer in optimizers]
            if n_passes == _MAX_PASSES:
                raise ArithmeticError(
                    f"The regression has not settled after {_MAX_PASSES} passes."
                )
            trials = {
                optimizer.number: _ModelParams(
                    optimizer.trial, optimizer.n_dense, optimizer.variant
                )
                for optimizer in active
            }
            partial_sums_df = blocks_df.mapInArrow(
                partial(_compute_partial_sums, trials),
                "model bigint, row bigint, column bigint, value double",
            )
            totals = (
                partial_sums_df.groupBy("model", "row", "column").sum("value").toArrow()
            )
            model_ids, *entries = (field.to_numpy() for field in totals.columns)
            for optimizer in active:
                optimizer.advance(
                    *[field[model_ids == optimizer.number] for field in entries]
                )


@contextmanager
def _cached_blocks(
    examples: DataFrame, cuts: Sequence[Sequence[float]]
) -> Iterator[DataFrame]:
    blocks_df = examples.mapInArrow(
        partial(_pack_blocks, cuts), "numbers binary, cells binary, sizes binary"
    )
    try:
        with task_setting(
            examples.sparkSession, _BATCH_BYTES_CONF, _UNLIMITED_BATCH_BYTES
        ):
            blocks_df.persist(StorageLevel.DISK_ONLY).count()
        with task_setting(examples.sparkSession, _BATCH_BYTES_CONF, _BLOCK_BATCH_BYTES):
            yield blocks_df
    finally:
        blocks_df.unpersist()


class _ModelParams(NamedTuple):
    """Model state sent to tasks: the coefficients, the number of non-categorical coefficients, and the variant."""

    coefficients: np.ndarray
    n_dense: int
    variant: ModelVariant


class _NewtonOptimizer:
    """Optimisation state for one model: the best coefficients so far and the next step to evaluate."""

    def __init__(
        self, model_id: int, design: DesignSpec, variant: ModelVariant, intercept: float
    ):
        self.number = model_id
        self.variant = variant
        self.is_settled = False
        n_numeric = len(design.numbers) - len(variant.unused)
        self.n_dense = (
            1 + n_numeric + sum(len(knots) - 2 for knots in variant.knots.values())
        )
        self._ridge = np.append(
            0.0, np.full(self.n_dense + design.n_levels - 1, variant.penalty)
        )
        self._best = np.append(intercept, np.zeros(len(self._ridge) - 1))
        self._step = 0.0
        self._lowest_loss = np.inf

    @property
    def trial(self) -> np.ndarray:
        return self._best + self._step

    def advance(self, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> None:
        """Compute the next Newton step from the sums at `trial`, or halve the current step if the loss increased."""
        trial, ridge = self.trial, self._ridge
        loss = value[column == _BORDER].sum() + ridge @ trial**2 / 2
        if not loss <= self._lowest_loss:
            self._step = self._step / 2
        else:
            is_gradient = (row == _BORDER) & (column != _BORDER)
            is_hessian = row != _BORDER
            gradient = (
                np.bincount(column[is_gradient], value[is_gradient], len(ridge))
                + ridge * trial
            )
            self._step = _solve_linear_system(
                row[is_hessian], column[is_hessian], value[is_hessian], ridge, -gradient
            )
            self._best, self._lowest_loss = trial, loss
        self.is_settled = np.abs(self._step).max() < _STEP_TOLERANCE


def _pack_blocks(
    cuts: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, holding the numeric features sorted by cell, the cell keys and the cell sizes.

    A cell key is the label, weight and levels, followed by one origin per numeric feature: the lower edge of its bin
    in `cuts`, or 0 if the feature has no cuts. Numeric features are stored as offsets from their origins.
    """
    for table in in_tables(batches, _BLOCK_ROWS):
        values = np.array(
            [column.combine_chunks().to_numpy() for column in table.columns]
        )
        label, weight, *levels = values[len(cuts) :]
        bins = {
            i: np.searchsorted(edges[1:-1], values[i], "right")
            for i, edges in enumerate(cuts)
            if edges
        }
        # Downcast the keys, since small integer types sort in linear time.
        sort_keys = [
            key.astype(np.min_scalar_type(int(key.max())))
            for key in (*levels, *bins.values())
        ]
        order = np.lexsort([label > 0, weight, *sort_keys])
        features, keys = np.split(values.take(order, axis=1), [len(cuts)])
        origins = np.zeros(features.shape)
        for i, bin_ids in bins.items():
            origins[i] = np.take(cuts[i], bin_ids[order])
            features[i] -= origins[i]
        starts = _group_start_indices([*keys, *origins[list(bins)]], table.num_rows)
        cells = np.vstack([keys[:, starts], origins[:, starts]])
        arrays = {
            "numbers": features,
            "cells": cells,
            "sizes": np.diff(starts, append=table.num_rows),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _group_start_indices(keys: Iterable[np.ndarray], length: int) -> np.ndarray:
    """Return index 0 and every index at which any of the `keys` changes."""
    is_start = np.arange(length) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def _compute_partial_sums(
    trials: Mapping[int, _ModelParams], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for features, cells, sizes in zip(*batch.columns):
            sizes = np.frombuffer(sizes.as_buffer(), np.intp)
            cells = np.frombuffer(cells.as_buffer()).reshape(-1, len(sizes))
            features = np.frombuffer(features.as_buffer()).reshape(-1, sizes.sum())
            for model_id, params in trials.items():
                row, column, value = _entries(features, cells, sizes, params)
                yield pa.record_batch(
                    {
                        "model": np.full(len(row), model_id),
                        "row": row,
                        "column": column,
                        "value": value,
                    }
                )


def _build_dense_transform(
    origins: Sequence[float], feature_indices: Sequence[int], params: _ModelParams
) -> np.ndarray:
    """Build the matrix that maps [1, offsets from `origins`] to the intercept, numeric and segment features."""
    matrix = np.zeros((params.n_dense, 1 + len(feature_indices)))
    rows = iter(matrix)
    next(rows)[0] = 1
    for column, feature_idx in enumerate(feature_indices, 1):
        origin = origins[feature_idx]
        knots = params.variant.knots.get(feature_idx) or (0.0, 1.0)
        for low, high, row in zip(knots, knots[1:], rows):
            if origin >= high and high != knots[-1]:
                row[0] = 1
            elif origin >= low or low == knots[0]:
                row[0], row[column] = (origin - low) / (high - low), 1 / (high - low)
    return matrix


def _entries(
    features: np.ndarray, cells: np.ndarray, sizes: np.ndarray, params: _ModelParams
) -> list[np.ndarray]:
    """Return a block's contribution to the loss, gradient and upper-triangular Hessian as (row, column, value) arrays."""
    coefficients = params.coefficients
    n_coefficients = len(params.coefficients)
    n_dense = params.n_dense
    feature_indices = [
        i for i in range(len(features)) if i not in params.variant.unused
    ]
    keys, origins = np.split(cells, [len(cells) - len(features)])
    level_indices = keys[2:].astype(int) + n_dense
    cell_starts = np.append(0, np.cumsum(sizes))
    cell_values = np.vstack([keys[:2], coefficients[level_indices].sum(axis=0)])

    loss = 0.0
    products = np.zeros((n_dense + 1, n_dense))
    cell_sums = np.empty((n_dense + 1, len(sizes)))
    for start, end in pairwise(
        [*_group_start_indices(origins, len(sizes)), len(sizes)]
    ):
        to_dense = _build_dense_transform(
            origins[:, start].tolist(), feature_indices, params
        )
        label, weight, level_effect = (
            np.repeat(value, sizes[start:end]) for value in cell_values[:, start:end]
        )
        offsets = features[:, cell_starts[start] : cell_starts[end]]
        inputs = np.array([np.ones(len(label)), *[offsets[i] for i in feature_indices]])
        log_odds = coefficients[:n_dense] @ to_dense @ inputs + level_effect
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        loss += np.sum(weight * (softplus - label * log_odds))

        # The gradient and the dense Hessian rows are all sums of an input multiplied by one of these factors.
        factors = np.empty((len(inputs) + 1, len(label)))
        to_factors = np.zeros((n_dense + 1, len(inputs) + 1))
        factors[0] = weight * (np.exp(log_odds - softplus) - label)
        np.multiply(weight * np.exp(log_odds - 2 * softplus), inputs, out=factors[1:])
        to_factors[0, 0], to_factors[1:, 1:] = 1, to_dense
        products += to_factors @ (factors @ inputs.T) @ to_dense.T
        cell_sums[:, start:end] = to_factors @ np.add.reduceat(
            factors, cell_starts[start:end] - cell_starts[start], axis=1
        )

    factor_rows, (row, column) = np.arange(_BORDER, n_dense), np.triu_indices(
        n_dense + 1, -1, n_dense
    )
    entries = [
        ([_BORDER], [_BORDER], [loss]),
        (factor_rows[row], column, products[row, column]),
    ]
    unique_levels = [
        np.unique(indices, return_inverse=True) for indices in level_indices
    ]
    for levels, inverse in unique_levels:
        for row, factor in zip(factor_rows, cell_sums):
            entries.append(
                (np.full(len(levels), row), levels, np.bincount(inverse, factor))
            )
    for row_levels, column_levels in combinations_with_replacement(level_indices, 2):
        pairs, inverse = np.unique(
            row_levels * n_coefficients + column_levels, return_inverse=True
        )
        # The intercept's input is 1, so its factor is the second derivative of the loss with respect to the log odds.
        entries.append(
            (*np.divmod(pairs, n_coefficients), np.bincount(inverse, cell_sums[1]))
        )
    return [np.concatenate(field) for field in zip(*entries)]


def _solve_linear_system(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve (A + diag(`ridge`)) x = `rhs` using Jacobi-preconditioned conjugate gradient.

    A is symmetric; `row`, `column` and `value` give one of its triangles in coordinate (COO) format.
    """
    size, is_off_diagonal = len(ridge), row != column
    diagonal = ridge + np.bincount(row[~is_off_diagonal], value[~is_off_diagonal], size)
    row = row[is_off_diagonal]
    column = column[is_off_diagonal]
    value = value[is_off_diagonal]

    solution = np.zeros(size)
    residual = rhs.copy()
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(10 * size):
        if sq_norm <= _RESIDUAL_TOLERANCE**2 * initial_sq_norm:
            break
        matvec = diagonal * direction
        matvec += np.bincount(row, value * direction[column], size) + np.bincount(
            column, value * direction[row], size
        )
        step_size = sq_norm / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
