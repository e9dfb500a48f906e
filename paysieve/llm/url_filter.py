"""Filters pages by host reputation, estimated from labelled pages using empirical Bayes."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.llm.beta import beta_quantile
from paysieve.llm.suffixes import load_public_suffixes, add_domain_hierarchy
from paysieve.llm.urls import ALLOW, BLOCK, UrlRuleMatcher, UrlRule, url_host, url_path
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.sources.folders import scratch_scope

_LEVELS = ("suffix", "domain", "site")
_RULE_LOOKUP_KEY = ["host", "opening"]
_OUTPUT_COLUMNS = ("host", "path", "bad_rate", "bad_rate_bound", "rule", "verdict")


def filter_urls(
    pages: DataFrame,
    *,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.4,
    credibility: float = 0.95,
    suffixes: DataFrame | None = None,
    url_column: str = "url",
    label_column: str = "is_bad",
) -> DataFrame:
    """Add `host`, `path`, the host's `bad_rate` and `bad_rate_bound`, `rule` and `verdict` to every page.

    The longest match in `rules` determines the verdict; see `UrlRuleMatcher`. An unmatched page is blocked if its
    host's bad rate exceeds `max_bad_rate` with the given `credibility`. `label_column` is true for a bad page and null
    for an unlabelled one. `suffixes` defaults to the output of `load_public_suffixes` and must have the same schema.

    URLs that are null or lack `://` get an empty host and path, and are treated as a single host. Long URLs are not
    truncated. A host with no labels falls back to its domain's estimate, and if there are no labels at all, no host is
    blocked by reputation. Duplicate rows are each counted, empty input gives empty output, and input columns with the
    same names as the added ones are replaced.
    """
    matcher = UrlRuleMatcher(pages.sparkSession, rules)
    url = named(url_column)
    # Pack the caller's columns into a struct to avoid name collisions with the join columns.
    passthrough = F.struct(
        *[named(name) for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS]
    ).alias("page")
    is_bad = named(label_column).cast("boolean").alias("is_bad")
    parsed = pages.select(
        passthrough, is_bad, url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = parsed.withColumn("opening", F.substring("path", 1, matcher.reach))

    with scratch_scope() as retain:
        reputation = compute_host_reputation(parsed, credibility, suffixes).select(
            "host", "bad_rate", "bad_rate_bound"
        )
        url_keys = materialize_as_parquet(
            parsed.select(_RULE_LOOKUP_KEY).distinct()
        ).rows
        scored = lookup_join(
            lookup_join(url_keys, reputation, ["host"]),
            matcher.rulings(url_keys),
            _RULE_LOOKUP_KEY,
            unique=True,
        )
        reputation_verdict = F.when(
            F.col("bad_rate_bound") > max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        verdicts = materialize_as_parquet(
            scored.withColumn("verdict", F.coalesce("verdict", reputation_verdict))
        )
        retain(verdicts.files)
    return lookup_join(parsed, verdicts, _RULE_LOOKUP_KEY).select(
        "page.*", *_OUTPUT_COLUMNS
    )


def compute_host_reputation(
    pages: DataFrame, credibility: float = 0.95, suffixes: DataFrame | None = None
) -> SizedTable:
    """Compute each host's `n_labelled`, `n_bad`, `bad_rate` and `bad_rate_bound` from pages (`host`, `is_bad`).

    The model is a hierarchical beta-binomial: a suffix's bad rate is drawn from a beta distribution centred on the
    global rate, a domain's from one centred on its suffix's, and a host's from one centred on its domain's. Each
    level's concentration is estimated from the data. `bad_rate` is the posterior mean, and `bad_rate_bound` is the
    lower credible bound, which the true rate exceeds with probability `credibility`.
    """
    counts = pages.groupBy("host").agg(
        F.count("is_bad").alias("n_labelled"), F.count_if("is_bad").alias("n_bad")
    )
    sums = {name: F.sum(name) for name in ("n_labelled", "n_bad")}
    suffixes = (
        load_public_suffixes(pages.sparkSession) if suffixes is None else suffixes
    )
    hosts = materialize_as_parquet(
        add_domain_hierarchy(materialize(counts).rows, suffixes), **sums
    )
    global_rate = ((hosts.totals["n_bad"] or 0) + 0.5) / (
        (hosts.totals["n_labelled"] or 0) + 1
    )

    parents = None
    for depth in range(1, len(_LEVELS) + 1):
        groups = hosts.rows.groupBy(*_LEVELS[:depth]).agg(
            *[total.alias(name) for name, total in sums.items()]
        )
        if parents is None:
            concentration = (hosts.totals["n_labelled"] or 0) + 1.0
            groups = groups.withColumns(
                {
                    "prior_rate": F.lit(global_rate),
                    "prior_evidence": F.lit(concentration),
                }
            )
        else:
            groups = lookup_join(groups, parents, _LEVELS[: depth - 1])
        parents = _compute_posteriors(groups, _LEVELS[:depth])

    @F.pandas_udf("double")
    def lower_bound(rate: pd.Series, concentration: pd.Series) -> pd.Series:
        alpha = (rate * concentration).to_numpy()
        beta = ((1 - rate) * concentration).to_numpy()
        return pd.Series(beta_quantile(1 - credibility, alpha, beta))

    scored = lookup_join(hosts.rows, parents, _LEVELS, "inner")
    bound = lower_bound("prior_rate", "prior_evidence").alias("bad_rate_bound")
    return materialize(
        scored.select(
            "host", "n_labelled", "n_bad", F.col("prior_rate").alias("bad_rate"), bound
        )
    )


def _compute_posteriors(groups: DataFrame, keys: Sequence[str]) -> SizedTable:
    """Shrink one level's groups towards their parents. The posteriors become the priors for the next level.

    A beta-binomial count has 1 + (n - 1) * correlation times the binomial variance, and the prior's effective sample
    size is 1 / correlation - 1 pages. The correlation is fitted by the method of moments, weighting each group by its
    page count. As a proportion, it is smoothed with a pseudocount of 0.5 on each side, which keeps it strictly between
    0 and 1. Prior strength is not otherwise capped, so it can be very large when many pages show that groups are alike.
    """
    n = F.col("n_labelled")
    n_bad = F.col("n_bad")
    rate = F.col("prior_rate")
    dispersion = F.when(n > 1, F.pow(n_bad - n * rate, 2) / (n * rate * (1 - rate)))
    # A group contributes to its parent's rate, so only the parent's remaining observations can deviate from it.
    correction = F.when(n > 1, 1 - n / F.col("prior_evidence"))
    materialized = materialize(
        groups,
        excess=F.sum(dispersion - correction),
        freedom=F.sum((n - 1) * correction),
    )
    overdispersion, dof = (
        max(materialized.totals[name] or 0.0, 0.0) for name in ("excess", "freedom")
    )
    correlation = (min(overdispersion, dof) + 0.5) / (dof + 1)

    # Uncertainty in the parent's rate adds to the variance of its children around the estimate.
    total_correlation = 1 - (1 - correlation) * F.col("prior_evidence") / (
        F.col("prior_evidence") + 1
    )
    prior_strength = 1 / total_correlation - 1
    posterior = F.least(
        F.greatest(
            (prior_strength * rate + n_bad) / (prior_strength + n), F.lit(1e-12)
        ),
        F.lit(1 - 1e-12),
    )
    return materialized.select(
        *keys,
        posterior.alias("prior_rate"),
        (prior_strength + n).alias("prior_evidence"),
    )
