"""Assemble CSV records whose quoted fields contain line breaks, without reading a whole file in one task.

Each line defines a transition from its start state (inside or outside a quoted field) to its end state. Transitions
compose, so the start state of every line follows from two prefix scans: one within each chunk of lines and one
across the chunks of each file.

A stray quote merges all subsequent lines into one record. Records are therefore validated as line number ranges
first, and only the valid ones are concatenated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.csv_text import has_unclosed_quote, strip_carriage_return
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.operators.running import add_running_total
from paysieve.session import get_max_task_rows

UNCLOSED_QUOTE = "unclosed_quote"
TOO_LONG = "record_too_long"

_CHUNK_KEY = ["file_path", "chunk"]
_RECORD_KEY = ["file_path", "record"]
_LINE_COLUMNS = ["file_path", "line_no", "line_text"]


@dataclass(frozen=True)
class AssembledRecords:
    """The assembled records of a set of files and the line ranges of the malformed ones, both materialized.

    Attributes:
        rows: file_path, line_no, line_text and `fault`. A valid record is one row, with the number of its first
            line. The lines of a malformed record remain separate rows, as do all lines of a file that ends inside
            a quoted field.
        broken: file_path, first_line_no, last_line_no, n_bytes and `fault` of each record that has an unclosed quote
            or is too long. Look for the stray quote starting at the record's first line.
    """

    rows: DataFrame
    broken: SizedTable

    @property
    def cut_off_files(self) -> SizedTable:
        """The files that end inside a quoted field, with their `file_fault`."""
        return _find_truncated_files(self.broken)


def assemble_records(lines_df: DataFrame, max_record_bytes: int) -> AssembledRecords:
    """Assemble physical lines into CSV records.

    `lines_df` has file_path, line_no and line_text. The text must still include any trailing carriage return.
    """
    text, fault = F.col("line_text"), F.col("fault")
    flagged_lines = _add_quote_state(lines_df)
    is_fragment = F.col("continues") | F.col("goes_on")
    starts_record = (~F.col("continues")).cast("int")
    fragments = flagged_lines.rows.where(is_fragment)
    fragments = add_running_total(
        fragments,
        "record",
        starts_record,
        by=["file_path"],
        order=["line_no"],
        n_rows=flagged_lines.n_rows,
    )
    fragments = materialize_as_parquet(fragments)
    malformed = _find_malformed_ranges(fragments.rows, max_record_bytes)

    validated_df = lookup_join(
        fragments.rows, malformed.select(*_RECORD_KEY, "fault"), _RECORD_KEY
    )
    validated_df = lookup_join(
        validated_df,
        _find_truncated_files(malformed),
        ["file_path"],
        keys_from=fragments.rows,
    )
    validated_df = validated_df.withColumn("fault", F.coalesce("file_fault", fault))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    assembled_df = (
        validated_df.where(fault.isNull())
        .groupBy(*_RECORD_KEY)
        .agg(F.min("line_no"), F.array_join(sorted_lines, "\n"))
    )

    valid_df = (
        flagged_lines.rows.where(~is_fragment)
        .select(_LINE_COLUMNS)
        .union(assembled_df.drop("record"))
    )
    records_df = valid_df.unionByName(
        validated_df.where(fault.isNotNull()).select(*_LINE_COLUMNS, fault),
        allowMissingColumns=True,
    )
    materialized = materialize_as_parquet(
        records_df.withColumn("line_text", strip_carriage_return(text))
    )
    flagged_lines.release()
    fragments.release()
    return AssembledRecords(
        materialized.rows, malformed.bounding(malformed.rows.drop("record"))
    )


def _add_quote_state(lines_df: DataFrame) -> SizedTable:
    """Flag whether each line starts (`continues`) and ends (`goes_on`) inside a quoted field."""
    text = F.col("line_text")
    transitions = lines_df.withColumns(
        {
            "chunk": F.floor(
                F.col("line_no") / get_max_task_rows(lines_df.sparkSession)
            ),
            "from_outside": has_unclosed_quote(text),
            "from_inside": has_unclosed_quote(F.concat(F.lit("'"), text)),
        }
    )
    transitions = materialize_as_parquet(
        _compose_state_transitions(
            transitions, Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
        )
    )

    end_states = [
        F.max_by(name, "line_no").alias(name)
        for name in ("from_outside", "from_inside")
    ]
    chunks = _compose_state_transitions(
        transitions.rows.groupBy(*_CHUNK_KEY).agg(*end_states),
        Window.partitionBy("file_path").orderBy("chunk"),
    )
    chunks = materialize(
        chunks.select(*_CHUNK_KEY, F.col("before_from_outside").alias("entered_inside"))
    )

    entered_inside = F.col("entered_inside")
    flagged_df = lookup_join(transitions.rows, chunks, _CHUNK_KEY, unique=True).select(
        *_LINE_COLUMNS,
        F.when(entered_inside, F.col("before_from_inside"))
        .otherwise(F.col("before_from_outside"))
        .alias("continues"),
        F.when(entered_inside, F.col("from_inside"))
        .otherwise(F.col("from_outside"))
        .alias("goes_on"),
    )
    return transitions.bounding(flagged_df)


def _find_malformed_ranges(
    fragments_df: DataFrame, max_record_bytes: int
) -> SizedTable:
    """Return the line ranges of records that have an unclosed quote or exceed `max_record_bytes`.

    All aggregates support partial aggregation, so even a very long record is never shuffled to a single task.
    """
    ranges_df = fragments_df.groupBy(*_RECORD_KEY).agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        (F.sum(F.octet_length("line_text") + 1) - 1).alias("n_bytes"),
        F.bool_and("goes_on").alias("is_open"),
    )
    fault = F.when(F.col("is_open"), UNCLOSED_QUOTE).when(
        F.col("n_bytes") > max_record_bytes, TOO_LONG
    )
    return materialize(
        ranges_df.withColumn("fault", fault).dropna(subset="fault").drop("is_open")
    )


def _find_truncated_files(malformed: SizedTable) -> SizedTable:
    return malformed.where(F.col("fault") == UNCLOSED_QUOTE).renamed(
        file_path="file_path", file_fault="fault"
    )


def _compose_state_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's transition with the cumulative one, and add that of the preceding rows as `before_...`.

    A transition either toggles the state, preserves it, or resets it to a constant. The result therefore depends
    only on the last reset and the parity of the toggles since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    parity_df = df.withColumn(
        "odd", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("odd")),
        ignorenulls=True,
    ).over(window)
    initial_states = {"from_outside": False, "from_inside": True}
    composed_df = parity_df.withColumns(
        {
            name: F.coalesce(last_reset, F.lit(initial_states[name])) != F.col("odd")
            for name in initial_states
        }
    )
    return composed_df.withColumns(
        {
            f"before_{name}": F.lag(name, 1, initial_states[name]).over(window)
            for name in initial_states
        }
    )
