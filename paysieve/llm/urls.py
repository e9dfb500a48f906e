"""URL parsing and allow/block rule matching that scales to large blocklists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet
from paysieve.sources.tables import create_small_df

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, with A-Z lowercased; empty if absent."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path that follows the host, up to `?` or `#`."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url.cast("string"), "://([^/?#]*)([^?#]*)", group), F.lit("")
    )


def label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit("[.]")) + 1


def host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's suffixes of 1 to `max_labels` labels, used as join keys for the host and its parent domains."""
    counts = F.sequence(F.lit(1), F.least(label_count(host), F.lit(max_labels)))
    return F.transform(
        counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


class UrlRuleMatcher:
    """Matches URLs against rules using joins, so that it scales to any number of rules.

    Attributes:
        reach: the length of the longest path prefix in any rule.
    """

    def __init__(self, spark: SparkSession, rules: Sequence[UrlRule] | DataFrame):
        """A `rules` DataFrame must have the fields of `UrlRule` as columns. Rows with nulls are dropped."""
        if not isinstance(rules, DataFrame):
            rules = create_small_df(
                spark, map(astuple, rules), "verdict string, host string, path string"
            )
        verdict = F.col("verdict")
        verdict_error = F.raise_error(
            F.concat(F.lit(f"A rule's verdict is {ALLOW} or {BLOCK}, not "), verdict)
        )
        is_block = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
            verdict_error
        )
        grouped = (
            rules.selectExpr("verdict", "host AS tail", "path AS prefix")
            .dropna()
            .groupBy("tail", "prefix")
        )
        self._rules = materialize_as_parquet(
            grouped.agg(F.bool_or(is_block).alias("blocks")),
            n_labels=F.max(label_count(F.col("tail"))),
            reach=F.max(F.char_length("prefix")),
        )
        self.reach = self._rules.totals["reach"] or 0

    def rulings(self, url_keys: DataFrame) -> SizedTable:
        """Return the longest matching `rule` and its `verdict` for each matched `host` and `opening` (path prefix).

        Ties prefer block rules, then the lexicographically smaller name. Each key probes only the prefix lengths in
        its host's rules, so the cost depends on the number of distinct lengths rather than the number of rules.
        """
        prefix_lengths = self._rules.rows.groupBy("tail").agg(
            F.collect_set(F.char_length("prefix")).alias("lengths")
        )
        host_suffix = F.explode(
            host_suffixes(F.col("host"), self._rules.totals["n_labels"] or 1)
        ).alias("tail")
        probes = lookup_join(
            url_keys.select("host", "opening", host_suffix),
            materialize(prefix_lengths),
            ["tail"],
            "inner",
        )
        probes = probes.withColumn(
            "prefix",
            F.explode(F.transform("lengths", lambda n: F.left(F.col("opening"), n))),
        )
        matches = lookup_join(probes, self._rules, ["tail", "prefix"], "inner")

        name = F.concat("tail", "prefix")
        verdict = F.when(F.col("blocks"), BLOCK).otherwise(ALLOW)
        sort_key = F.struct(
            -F.char_length(name),
            ~F.col("blocks"),
            name.alias("rule"),
            verdict.alias("verdict"),
        )
        best_matches = matches.groupBy("host", "opening").agg(
            F.min(sort_key).alias("best")
        )
        return materialize_as_parquet(
            best_matches.select("host", "opening", "best.rule", "best.verdict")
        )
