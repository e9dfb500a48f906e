"""Registered domain extraction using the Public Suffix List (publicsuffix.org).

A rule names a suffix under which anyone can register a domain, such as `com.sg`. A wildcard rule such as `*.ck` makes
every direct subdomain a suffix, and an exception rule such as `!www.ck` excludes one of them. A top-level label is
always a suffix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.urls import host_suffixes, label_count
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.sources.tables import create_small_df

# Spark's HTTP client bundles a copy of the list.
_SUFFIX_LIST_RESOURCE = "mozilla/public-suffix-list.txt"


def load_public_suffixes(
    spark: SparkSession, lines: Iterable[str] | None = None
) -> DataFrame:
    """Parse the `lines` of a suffix list into one row per `rule`, defaulting to the copy bundled with Spark.

    Non-ASCII rules are also listed in Punycode.
    """
    first_tokens = [
        line.split()[0]
        for line in (_read_bundled_list(spark) if lines is None else lines)
        if line.strip()
    ]
    rules = {token.lower() for token in first_tokens if not token.startswith("//")}
    rules |= {".".join(map(_to_punycode, rule.split("."))) for rule in rules}
    return create_small_df(spark, zip(sorted(rules)), "rule string")


def _read_bundled_list(spark: SparkSession) -> list[str]:
    stream = (
        spark._jvm.Thread.currentThread()
        .getContextClassLoader()
        .getResourceAsStream(_SUFFIX_LIST_RESOURCE)
    )
    if stream is None:
        raise FileNotFoundError(
            "This build of Spark has no Public Suffix List. Pass the lines of one."
        )
    scanner = spark._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter(r"\A")
    try:
        return scanner.next().splitlines()
    finally:
        scanner.close()


def _to_punycode(label: str) -> str:
    return label if label.isascii() else "xn--" + label.encode("punycode").decode()


def add_domain_hierarchy(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add `suffix`, registered `domain` and `site` columns to a DataFrame with one row per `host`.

    The site is the host without user info, port or trailing dot. Exception rules take precedence; otherwise the
    longest matching rule applies. An IP address is its own domain and has an empty suffix.
    """
    rule, site = F.col("rule"), F.col("site")
    # The suffix's label count minus that of the name in the rule.
    label_offset = (
        F.when(rule.startswith("!"), -1).when(rule.startswith("*."), 1).otherwise(0)
    )
    rules = suffixes.groupBy(F.regexp_replace(rule, r"^(!|\*\.)", "").alias("tail"))
    rules = rules.agg(
        F.when(F.min(label_offset) < 0, -1)
        .otherwise(F.max(label_offset))
        .alias("surplus")
    )
    rules = materialize(rules, n_labels=F.max(label_count(F.col("tail"))))

    sites = hosts.withColumn(
        "site", F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    )
    candidates = sites.withColumn(
        "tail", F.explode(host_suffixes(site, rules.totals["n_labels"] or 1))
    )
    suffix_length = label_count(F.col("tail")) + F.col("surplus")
    n_labels = F.coalesce(
        F.max(F.when(F.col("surplus") < 0, suffix_length)),
        F.max(suffix_length),
        F.lit(1),
    )
    matched = (
        lookup_join(candidates, rules, ["tail"])
        .groupBy(sites.columns)
        .agg(n_labels.alias("n_labels"))
    )

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    is_ip_address = site.rlike(r"^[\d.]+$|^\[")
    return matched.select(
        *hosts.columns,
        F.when(is_ip_address, "")
        .otherwise(last_labels(F.col("n_labels")))
        .alias("suffix"),
        F.when(is_ip_address, site)
        .otherwise(last_labels(F.col("n_labels") + 1))
        .alias("domain"),
        site,
    )
