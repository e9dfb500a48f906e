"""Count the events in a corpus, such as words or byte n-grams, and sum per-event values for each document.

There are too many events to explode into rows, so tasks pre-aggregate the counts before the shuffle. To sum values,
frequent events are looked up map-side in a size-bounded broadcast table, and only the rare ones are joined. This avoids
shuffling the texts and keeps hot keys out of the join. The sums do not depend on the frequency cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    to_list_array,
    map_text_stream,
    map_text_batches,
    offsets_to_segment_ids,
    run_bounds,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.session import broadcast_bytes
from paysieve.sources.folders import scratch_scope

# Returns the offsets and 64-bit keys of the events in an array of texts. Every text has at least one event.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A task merges its buffered counts once they exceed this size, and flushes them if they still exceed half of it.
_HELD_COUNTS = 1 << 21
_BUCKETS_PER_DOUBLING = 4


def count_events(texts: DataFrame, events: EventExtractor) -> SizedTable:
    """Count occurrences of each event `key`: `uses` over all texts, and `count` over those where `learns` is true."""
    counts = map_text_stream(
        texts,
        partial(_count_partition_events, events),
        "key bigint, uses bigint, count bigint",
    )
    return materialize_as_parquet(
        counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def _count_partition_events(
    events: EventExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        offsets, keys = events(batch["text"])
        training_mask = np.repeat(
            batch["learns"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        for is_training in (False, True):
            unique_keys, counts = np.unique(
                keys[training_mask == is_training], return_counts=True
            )
            buffer.append((unique_keys, counts, counts * is_training))
        if sum(len(chunk[0]) for chunk in buffer) > _HELD_COUNTS:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0][0]) > _HELD_COUNTS:
                yield pa.record_batch(list(buffer.pop()), ["key", "uses", "count"])
    if buffer:
        yield pa.record_batch(list(_merge_counts(buffer)), ["key", "uses", "count"])


def _merge_counts(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, *count_columns = map(np.concatenate, zip(*chunks))
    order = np.argsort(keys, kind="stable")
    run_starts = run_bounds(keys[order])[:-1]
    return keys[order[run_starts]], *[
        np.add.reduceat(counts[order], run_starts) for counts in count_columns
    ]


def sum_over_documents(
    texts: DataFrame,
    events: EventExtractor,
    table: DataFrame,
    values: Mapping[str, Column],
) -> SizedTable:
    """Return each `doc` with `n_events` and, for each of `values`, the sum over its events as a double.

    `table` must be materialized and hold the `key` and `uses` of every event in `texts`. `values` are expressions
    over its columns.
    """
    spark = texts.sparkSession
    table = table.select(
        "key",
        "uses",
        *[value.cast("double").alias(name) for name, value in values.items()],
    )
    is_frequent = F.col("uses") > _frequency_cutoff(
        table, broadcast_bytes(spark) // (8 * (1 + len(values)))
    )
    frequent = table.where(is_frequent).drop("uses").toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast(
        {name: frequent[name].to_numpy() for name in frequent.column_names}
    )

    sum_fields = ", ".join(f"{name} double" for name in values)
    schema = f"doc bigint, n_events bigint, {sum_fields}, rare array<struct<key: bigint, n: bigint>>"
    with scratch_scope() as retain:
        partial_sums = materialize_as_parquet(
            map_text_batches(
                texts, partial(_sum_frequent_events, events, shared), schema
            )
        ).rows
        shared.destroy()
        rare_lookup = materialize_as_parquet(table.where(~is_frequent).drop("uses"))
        rare_events = lookup_join(
            partial_sums.select("doc", F.inline("rare")),
            rare_lookup,
            ["key"],
            "inner",
            may_broadcast=False,
        )
        rare_sums = rare_events.groupBy("doc").agg(
            *[F.sum(F.col("n") * F.col(name)).alias(f"rest_{name}") for name in values]
        )
        totals = [
            (F.col(name) + F.zeroifnull(f"rest_{name}")).alias(name) for name in values
        ]
        result = materialize_as_parquet(
            partial_sums.join(rare_sums.hint("merge"), "doc", "left").select(
                "doc", "n_events", *totals
            )
        )
        retain(result.files)
    return result


def _frequency_cutoff(table: DataFrame, max_events: int) -> int:
    """Return a `uses` cutoff that at most `max_events` events exceed, using a histogram of a few hundred buckets."""
    bucket = F.floor(_BUCKETS_PER_DOUBLING * F.log2("uses"))
    histogram = sorted(
        table.groupBy(bucket).agg(F.max("uses"), F.count("*")).collect(), reverse=True
    )
    cumulative_counts = accumulate(n_events for *_, n_events in histogram)
    return next(
        (
            max_uses
            for (_, max_uses, _), n_events in zip(histogram, cumulative_counts)
            if n_events > max_events
        ),
        0,
    )


def _sum_frequent_events(
    events: EventExtractor, shared: Broadcast, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Sum each text's values over the events in the broadcast table, and count its remaining events in `rare`."""
    offsets, keys = events(texts["text"])
    encoded = pa.array(keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    values = dict(shared.value)
    lookup_keys = values.pop("key")

    order = np.argsort(unique_keys)
    positions = np.searchsorted(lookup_keys, unique_keys[order])
    order, positions = (
        order[positions < len(lookup_keys)],
        positions[positions < len(lookup_keys)],
    )
    is_match = lookup_keys[positions] == unique_keys[order]
    matched_codes, positions = order[is_match], positions[is_match]

    def sum_per_text(column: np.ndarray) -> np.ndarray:
        value_by_code = np.zeros(len(unique_keys))
        value_by_code[matched_codes] = column[positions]
        return np.add.reduceat(value_by_code.take(codes), offsets[:-1])

    is_rare = np.ones(len(unique_keys), bool)
    is_rare[matched_codes] = False
    rare_indices = np.flatnonzero(is_rare.take(codes))
    pairs, counts = np.unique(
        offsets_to_segment_ids(np.searchsorted(rare_indices, offsets)) << 32
        | codes[rare_indices],
        return_counts=True,
    )
    rare = pa.StructArray.from_arrays(
        [unique_keys[pairs & 0xFFFFFFFF], counts], ["key", "n"]
    )
    yield pa.record_batch(
        {
            "doc": texts["doc"],
            "n_events": np.diff(offsets),
            **{name: sum_per_text(column) for name, column in values.items()},
            "rare": to_list_array(
                np.searchsorted(pairs >> 32, np.arange(len(offsets))), rare
            ),
        }
    )
