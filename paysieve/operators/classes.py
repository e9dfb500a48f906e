"""Class counts and exact stratified random sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import named, integer_divide
from paysieve.functions.randomness import seeded_hash
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.running import add_row_number

NONE = "none"
OVERSAMPLE = "oversample"
UNDERSAMPLE = "undersample"
STRATEGIES = (NONE, OVERSAMPLE, UNDERSAMPLE)

_BUCKET_BITS = 10


def validate_strategy(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(
            f"The balancing strategy must be one of {STRATEGIES}, not {strategy!r}."
        )


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class. The counts stay in a DataFrame, so any number of classes is supported.

    Attributes:
        table: one row (_class, n) per class.
    """

    table: SizedTable
    n_rows: int
    smallest: int
    largest: int

    @classmethod
    def count(cls, rows: DataFrame, label: str) -> ClassSizes:
        return cls.of(
            rows.groupBy(named(label).alias("_class")).agg(F.count("*").alias("n"))
        )

    @classmethod
    def of(cls, sizes_df: DataFrame) -> ClassSizes:
        has_null_label = F.bool_or(F.isnull("_class"))
        table = materialize(
            sizes_df,
            n_rows=F.sum("n"),
            smallest=F.min("n"),
            largest=F.max("n"),
            unlabelled=has_null_label,
        )
        if table.totals["unlabelled"]:
            raise ValueError("Some rows have no label; drop them first.")
        return cls(
            table,
            *[table.totals[name] or 0 for name in ("n_rows", "smallest", "largest")],
        )

    @property
    def n_classes(self) -> int:
        return self.table.n_rows

    def require_two_classes(self) -> None:
        if self.n_classes < 2:
            raise ValueError(
                f"Balancing needs at least two classes, but there are {self.n_classes}."
            )

    def balanced(self, strategy: str) -> ClassSizes:
        """Return the class sizes after balancing. They do not depend on which rows are chosen, so no sampling runs."""
        validate_strategy(strategy)
        if strategy == NONE:
            return self
        size = self.largest if strategy == OVERSAMPLE else self.smallest
        table = self.table.select("_class", F.lit(size).cast("bigint").alias("n"))
        return replace(
            self, table=table, n_rows=size * self.n_classes, smallest=size, largest=size
        )

    def apportion(self, n_samples: int) -> SizedTable:
        """Allocate `n_samples` in proportion to class size, returning one row (_class, n, quota) per class.

        Uses the largest remainder method: each class gets its exact share rounded down, and the unallocated
        samples go to the classes with the largest remainders. Ties go to the smallest label.
        """
        numerator = F.col("n").cast("decimal(19, 0)") * n_samples
        total = F.lit(max(self.n_rows, 1))
        shares = materialize(
            self.table.rows.withColumns(
                {
                    "quota": integer_divide(numerator, total),
                    "remainder": numerator % total,
                }
            ),
            given=F.sum("quota"),
        )
        n_unallocated = n_samples - (shares.totals["given"] or 0)
        ranked_df = add_row_number(
            shares.rows,
            "turn",
            by=[],
            order=[F.desc("remainder"), "_class"],
            n_rows=shares.n_rows,
        )
        quota = F.col("quota") + (F.col("turn") < n_unallocated).cast("bigint")
        return shares.bounding(ranked_df.select("_class", "n", quota.alias("quota")))


class StratifiedSampler:
    """Samples an exact number of rows uniformly from each class, without a full shuffle or sort.

    Each row gets a random sort key (`_ticket`), and the rows with the lowest keys in each class are selected. The
    first pass buckets the keys by their leading bits and counts them, identifying which of the 1,024 buckets holds
    each class's cutoff. The second pass sorts only that bucket to find the cutoff key. Both passes read only the
    label and ID columns; each row is then selected by comparing its key with the cutoff.
    """

    def __init__(
        self, rows: DataFrame, label: str, id_cols: Sequence[str], seed: int, salt: str
    ):
        keys = [named(name) for name in id_cols]
        row_hash = seeded_hash(seed, salt, *keys)
        self._entries = rows.withColumns(
            {
                "_class": named(label),
                "_bucket": F.shiftright(row_hash, 64 - _BUCKET_BITS),
                "_ticket": F.struct(row_hash.alias("_number"), *keys),
            }
        )
        self._buckets = materialize(
            self._entries.groupBy("_class", "_bucket").count()
        ).rows
        self.sizes = ClassSizes.of(
            self._buckets.groupBy("_class").agg(F.sum("count").alias("n"))
        )

    def draw(self, quotas: SizedTable, output_col: str) -> DataFrame:
        """Add the boolean column `output_col`, true for exactly `quota` rows of each `_class` in `quotas`."""
        cumulative_count = F.sum("count").over(
            Window.partitionBy("_class").orderBy("_bucket")
        )
        remaining_quota = F.col("quota") - (cumulative_count - F.col("count"))
        cutoff_buckets = materialize(
            lookup_join(self._buckets, quotas, ["_class"], "inner")
            .withColumn("_open_places", remaining_quota)
            .where(F.col("_open_places").between(1, F.col("count"))),
            n_entries=F.sum("count"),
        )
        candidates_df = lookup_join(
            self._entries.select("_class", "_bucket", "_ticket"),
            cutoff_buckets.select("_class", "_bucket", "_open_places"),
            ["_class", "_bucket"],
            "inner",
        )
        n_candidates = cutoff_buckets.totals["n_entries"] or 0
        ranked_df = add_row_number(
            candidates_df,
            "_turn",
            by=["_class"],
            order=["_ticket"],
            n_rows=n_candidates,
        )
        cutoffs = materialize(
            ranked_df.where(F.col("_turn") == F.col("_open_places") - 1).select(
                "_class", F.col("_ticket").alias("_last")
            )
        )
        is_selected = F.coalesce(F.col("_ticket") <= F.col("_last"), F.lit(False))
        flagged_df = lookup_join(self._entries, cutoffs, ["_class"]).withColumn(
            output_col, is_selected
        )
        return flagged_df.drop("_class", "_bucket", "_ticket", "_last")
