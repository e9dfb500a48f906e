"""Per-group outlier thresholds, computed from mergeable quantile sketches over a group hierarchy.

Each group is summarized by its median and a width on either side. A width starts as the distance to the quartile and
grows with each further tail quantile, at most doubling each time. A long tail therefore widens the inlier range,
while extreme outliers have only a bounded effect on it.

Each group's summary is then shrunk towards its parent's, whose sketch is the merge of its children's. The group's own
weight grows smoothly with its size, so there is no minimum group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import quantile_sketch
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize

# The fraction of a group that lies beyond the quartile and beyond each further tail quantile.
TAIL_PROBABILITIES = (0.25, 0.1, 0.04, 0.01)

_SIDES = ("below", "above")


def compute_inlier_ranges(
    values: DataFrame, levels: Sequence[str], n_widths: float, prior_size: float
) -> DataFrame:
    """Return `low` and `high` bounds, `n_widths` widths from the median, for each finest-level `group` and `rule`.

    Args:
        values: a `value` for each `rule`, and the `step` by which it changes when its underlying count grows by one.
            Widths are floored at the group's median step and the sketch error, since smaller differences cannot be
            measured.
        levels: the grouping column for each hierarchy level, from the root (all rows) to the finest.
        prior_size: the group size at which a group and its parent have equal weight.
    """
    measures = F.inline(
        F.array(
            *[
                F.struct(F.lit(n).alias("measure"), F.col(n).alias("x"))
                for n in ("value", "step")
            ]
        )
    )
    leaf_sketches = quantile_sketch.build_sketches(
        values.select(*levels, "rule", measures),
        [*levels, "rule", "measure"],
        F.col("x"),
    )
    hierarchy = leaf_sketches.select(
        "*", F.posexplode(F.array(*levels)).alias("depth", "group")
    )
    hierarchy = hierarchy.withColumn(
        "parent", F.get(F.array(*levels), F.col("depth") - 1)
    )
    summaries = materialize(
        _summarize_sketches(hierarchy, ["depth", "parent", "group", "rule"])
    )

    blended = summaries.where(F.col("depth") == 0)
    for depth in range(1, len(levels)):
        parents = blended.select(
            F.col("group").alias("parent"),
            "rule",
            F.struct("median", *_SIDES).alias("prior"),
        )
        groups = lookup_join(
            summaries.rows.where(F.col("depth") == depth), parents, ["parent", "rule"]
        )
        blended = materialize(
            groups.withColumns(
                _blend_with_prior(F.col("n") / (F.col("n") + prior_size))
            ).drop("prior")
        )
    low = F.col("median") - n_widths * F.col("below")
    high = F.col("median") + n_widths * F.col("above")
    return blended.rows.select("group", "rule", low.alias("low"), high.alias("high"))


def _summarize_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's size `n`, its `median`, and its widths `below` and `above` the median."""
    probabilities = {"median": 0.5}
    for tail_index, tail_prob in enumerate(TAIL_PROBABILITIES):
        probabilities |= {
            f"below{tail_index}": tail_prob,
            f"above{tail_index}": 1 - tail_prob,
        }
    merged = quantile_sketch.merge(sketches, [*by, "measure"])
    quantiles = quantile_sketch.estimate_quantiles(
        merged, [*by, "measure"], probabilities
    )
    is_value = F.col("measure") == "value"
    groups = quantiles.groupBy(*by).agg(
        *[
            F.max(F.when(is_value, F.col(name))).alias(name)
            for name in ("n", *probabilities)
        ],
        F.max(F.when(~is_value, F.col("median"))).alias("step"),
    )
    resolution = F.greatest("step", quantile_sketch.RELATIVE_ERROR * F.col("median"))
    groups = groups.withColumns(
        {
            side: F.greatest(resolution, _distance_from_median(side, 0))
            for side in _SIDES
        }
    )
    for tail_index in range(1, len(TAIL_PROBABILITIES)):
        widened = {
            side: F.greatest(
                side, F.least(_distance_from_median(side, tail_index), 2 * F.col(side))
            )
            for side in _SIDES
        }
        groups = groups.withColumns(widened)
    return groups.select(*by, "n", "median", *_SIDES)


def _distance_from_median(side: str, tail_index: int) -> Column:
    return F.abs(F.col(f"{side}{tail_index}") - F.col("median"))


def _blend_with_prior(weight: Column) -> dict[str, Column]:
    """Blend a group's median and widths with its parent's, giving the group the specified `weight`.

    Widths are scale parameters, so they use a weighted geometric mean. They are then widened to reflect the
    uncertainty when the two medians differ.
    """
    median_diff = F.col("median") - F.col("prior.median")
    uncertainty = weight * (1 - weight) * F.abs(median_diff)
    widths = {
        side: F.pow(side, weight) * F.pow(f"prior.{side}", 1 - weight) + uncertainty
        for side in _SIDES
    }
    return {"median": F.col("prior.median") + weight * median_diff, **widths}
