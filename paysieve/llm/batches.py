"""Helpers for running NumPy code on size-bounded Arrow batches, and index arithmetic for ragged arrays."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Step = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# A step allocates tens of bytes of arrays per input byte, and runs fastest when they fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 20
GROUP_BYTES = 4 << 20

# Spark keeps several off-heap copies of each Arrow batch, and by default a batch of texts can reach 64 MB.
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 2 << 20


def map_text_batches(
    rows: DataFrame,
    step: Step,
    schema: StructType | str,
    text_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply `step` to batches of whole rows whose `text` column totals about `text_bytes`. `text` must not be null."""
    return map_text_stream(
        rows,
        lambda batches: chain.from_iterable(map(step, batches)),
        schema,
        text_bytes,
    )


def map_text_stream(
    rows: DataFrame,
    run: BatchTransform,
    schema: StructType | str,
    text_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Like `map_text_batches`, but `run` receives all batches of a partition, so it can keep state across them."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = run_bounds(
                lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
                // text_bytes
            )
            for start, end in zip(bounds, bounds[1:]):
                yield batch.slice(start, end - start)

    return _map_in_small_batches(
        rows, lambda batches: run(split_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Step,
    schema: StructType | str,
    order: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply `step` to batches of whole groups, sorted by their integer `keys` and then by `order`.

    The caller must bound the group size. Unlike `applyInArrow`, this processes many small groups in one call.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, keys):
            yield from step(batch)

    partitioned = (
        rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)
    )
    return _map_in_small_batches(
        partitioned.sortWithinPartitions(*keys, *order), run, schema
    )


def _map_in_small_batches(
    rows: DataFrame, run: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply `run` with `mapInArrow`, capping the Arrow batch size unless the session already configures it.

    Spark reads the setting at execution time, so it is left set on the session.
    """
    if rows.sparkSession.conf.get(_ARROW_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_ARROW_BYTES_SETTING, _ARROW_BYTES)
    return rows.mapInArrow(partial(_run_with_shared_allocator, run), schema)


def _run_with_shared_allocator(
    run: BatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Call `run` with Arrow and NumPy sharing the system allocator, and return freed memory to the OS afterwards.

    Python workers are reused across tasks. With separate allocators, each would retain its own peak allocation.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from run(batches)
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream, splitting at the first key boundary after every `GROUP_BYTES`."""
    buffered: list[pa.RecordBatch] = []
    buffered_bytes, last_key = 0.0, None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        group_starts = run_bounds(*key_columns)[:-1]
        if [column[0] for column in key_columns] == last_key:
            group_starts = group_starts[1:]
        row_bytes, offset = batch.nbytes / len(batch), 0
        while (
            split_index := np.searchsorted(
                group_starts, offset + (GROUP_BYTES - buffered_bytes) / row_bytes
            )
        ) < len(group_starts):
            yield pa.concat_batches(
                [*buffered, batch.slice(offset, group_starts[split_index] - offset)]
            )
            buffered = []
            buffered_bytes = 0.0
            offset = group_starts[split_index]
        buffered.append(batch.slice(offset))
        buffered_bytes += (len(batch) - offset) * row_bytes
        last_key = [column[-1] for column in key_columns]
    if buffered:
        yield pa.concat_batches(buffered)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element in the segments delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of `texts` and a zero-copy view of their bytes."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
