"""All hosts in this file are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm.beta import beta_quantile
from paysieve.llm.suffixes import load_public_suffixes, add_domain_hierarchy
from paysieve.llm.url_filter import filter_urls, compute_host_reputation
from paysieve.llm.urls import ALLOW, BLOCK, UrlRule
from paysieve.sources.tables import create_small_df
from tests.llm.brute_force import compute_host_posteriors
from tests.llm.support import collect_by_doc_id

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(BLOCK, "com", "/de/"),
]


def pages(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id int, url string, is_bad boolean",
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/de/#top": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW),
        "http://example.org?/en/1": ("example.org", "", None, ALLOW),
        "://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "a://É.telecom/de/\nb://c": ("É.telecom", "/de/\nb://c", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://long.com/de/"
        + "x" * 100_000: ("long.com", "/de/" + "x" * 100_000, "com/de/", BLOCK),
        "example.org/en/1": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    unlabelled_df = pages(spark, [(url, None) for url in expected])
    conflicting_df = unlabelled_df.withColumns(
        {name: F.lit(7) for name in ("host", "verdict", "bad_rate", "n_bad", "_key")}
    )
    verdicts_df = filter_urls(conflicting_df, rules=RULES)
    assert collect_by_doc_id(verdicts_df, "host", "path", "rule", "verdict") == list(
        expected.values()
    )
    assert set(collect_by_doc_id(verdicts_df, "n_bad", "_key")) == {(7, 7)}


def test_resolves_hosts_to_public_suffix_and_registered_domain(spark):
    expected = {
        "a.b.shop.co.uk": ("co.uk", "shop.co.uk", "a.b.shop.co.uk"),
        "me@www.shop.test.:8080": ("test", "shop.test", "www.shop.test"),
        "localhost": ("localhost", "localhost", "localhost"),
        "192.0.2.1:80": ("", "192.0.2.1", "192.0.2.1"),
        "": ("", "", ""),
        "www.bank.com.sg": ("com.sg", "bank.com.sg", "www.bank.com.sg"),
        "me.github.io": ("github.io", "me.github.io", "me.github.io"),
    }
    hosts_df = spark.createDataFrame(list(zip(expected)), "host string")
    actual = add_domain_hierarchy(hosts_df, load_public_suffixes(spark)).collect()
    assert {host: tuple(hierarchy) for host, *hierarchy in actual} == expected


def test_wildcard_and_exception_rules_are_matched_by_join(spark, at_scale):
    lines = [
        "// made up",
        "",
        "test",
        "*.zone.test",
        "!city.zone.test  with a remark",
        "deep.a.b.test",
        "bücher.test",
    ]
    expected = {
        "www.shop.ward.zone.test": "shop.ward.zone.test",
        "ward.zone.test": "ward.zone.test",
        "www.city.zone.test": "city.zone.test",
        "x.y.deep.a.b.test": "y.deep.a.b.test",
        "x.a.b.test": "b.test",
        "www.shop.xn--bcher-kva.test": "shop.xn--bcher-kva.test",
        "a." * 5_000 + "b.unlisted": "b.unlisted",
        **{f"www.d{i}.test": f"d{i}.test" for i in range(60)},
    }
    actual_df = add_domain_hierarchy(
        create_small_df(spark, zip(expected), "host string"),
        load_public_suffixes(spark, lines),
    )
    assert dict(actual_df["host", "domain"].collect()) == expected


def test_rules_table_handles_ties_skewed_host_and_conflicting_columns(spark, at_scale):
    rules = [(BLOCK, "hot.test", f"/{i}/") for i in range(0, 100, 2)] + [
        (ALLOW, "hot.test", "/0/")
    ]
    rules += [
        (None, "test", "/"),
        (ALLOW, "a.test", "/"),
        (BLOCK, "test", "/ab"),
        (ALLOW, "test", "/ac"),
    ]
    expected = {
        f"http://hot.test/{i}/x": (None, ALLOW) if i % 2 else (f"hot.test/{i}/", BLOCK)
        for i in range(100)
    }
    expected |= {
        "http://a.test/ab": ("test/ab", BLOCK),
        "http://a.test/ac": ("a.test/", ALLOW),
    }
    urls = [*expected, *["http://hot.test/0/x"] * 100]
    conflicting_cols = ["_key", "_salt", "page", "opening", "tail"]
    pages_df = pages(spark, [(url, None) for url in urls]).withColumns(
        {name: F.lit(7) for name in conflicting_cols}
    )
    verdicts_df = filter_urls(
        pages_df,
        rules=create_small_df(spark, rules, "verdict string, host string, path string"),
    )
    assert collect_by_doc_id(verdicts_df, "rule", "verdict", *conflicting_cols) == [
        (*expected[url], *[7] * len(conflicting_cols)) for url in urls
    ]


@pytest.mark.parametrize("hosts_differ", [True, False])
def test_rates_and_bounds_match_reference_hierarchical_model(spark, hosts_differ):
    rng, labelled = np.random.default_rng(2), []
    for suffix, d, h in np.ndindex(3, 5, 4):
        suffix = ["test", "com.sg", "example"][suffix]
        rate = rng.beta(1 + d, 5) if hosts_differ else 0.2
        hierarchy, n = (suffix, f"d{d}.{suffix}", f"h{h}.d{d}.{suffix}"), 5 * int(
            rng.integers(1, 60)
        )
        labelled += [(hierarchy, i < round(rate * n)) for i in range(n)]
    outcomes_df = create_small_df(
        spark,
        [(hierarchy[-1], is_bad) for hierarchy, is_bad in labelled],
        "host string, is_bad boolean",
    )
    posteriors = compute_host_posteriors(labelled)
    for row in compute_host_reputation(outcomes_df).rows.collect():
        a, b = posteriors[row["host"]]
        assert row["bad_rate"] == pytest.approx(a / (a + b))
        assert (rng.beta(a, b, 20_000) > row["bad_rate_bound"]).mean() == pytest.approx(
            0.95, abs=0.01
        )
        assert (
            (a + b - row["n_labelled"] < 20)
            if hosts_differ
            else (a + b - row["n_labelled"] > 1_000)
        )


def test_blocks_hosts_based_on_host_and_domain_reputation(spark, either_scale):
    def make_host_pages(host, n_bad, n_good):
        return [(f"http://{host}/", i < n_bad) for i in range(n_bad + n_good)]

    labelled_pages = [
        page
        for d in range(8)
        for h in range(4)
        for page in make_host_pages(f"h{h}.fine{d}.test", 1, 11)
    ]
    labelled_pages += [
        page for h in range(6) for page in make_host_pages(f"h{h}.spam.test", 11, 1)
    ]
    labelled_pages += (
        make_host_pages("hacked.fine0.test", 50, 2)
        + make_host_pages("unlucky.fine1.test", 1, 0)
        + make_host_pages("decent.spam.test", 2, 60)
    )
    expected = {
        "http://h0.spam.test/": BLOCK,
        "http://h0.spam.test/pardoned": ALLOW,
        "http://hacked.fine0.test/": BLOCK,
        "http://unlucky.fine1.test/": ALLOW,
        "http://decent.spam.test/": ALLOW,
        "http://new.fine2.test/": ALLOW,
        "http://new.unknown.invalid/": ALLOW,
    }
    pages_df = pages(
        spark,
        [
            *[(url, None) for url in [*expected, "http://new.spam.test/"]],
            *labelled_pages,
        ],
    )
    actual = collect_by_doc_id(
        filter_urls(pages_df, rules=[UrlRule(ALLOW, "spam.test", "/pardoned")]),
        "url",
        "verdict",
        "bad_rate",
    )
    assert {url: verdict for url, verdict, _ in actual[: len(expected)]} == expected
    rates = {url: rate for url, _, rate in actual}
    assert (
        rates["http://new.fine2.test/"]
        < rates["http://new.unknown.invalid/"]
        < rates["http://new.spam.test/"]
    )


def test_shrinkage_estimates_have_lower_mse_than_raw_or_pooled_rates(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(2, 5, 40)
    host_rates = {
        f"h{h}.d{d}.test": rng.beta(30 * p, 30 * (1 - p))
        for d, p in enumerate(domain_rates)
        for h in range(12)
    }
    outcomes = [
        (host, bool(rng.random() < rate))
        for host, rate in host_rates.items()
        for _ in range(rng.integers(1, 15))
    ]
    reputation_pdf = compute_host_reputation(
        spark.createDataFrame(outcomes, "host string, is_bad boolean")
    ).rows.toPandas()
    true_rates = reputation_pdf["host"].map(host_rates)
    mse = ((reputation_pdf["bad_rate"] - true_rates) ** 2).mean()
    assert (
        mse
        < 0.4
        * (
            (reputation_pdf["n_bad"] / reputation_pdf["n_labelled"] - true_rates) ** 2
        ).mean()
    )
    assert mse < 0.4 * true_rates.var()
    assert 0.85 < (true_rates > reputation_pdf["bad_rate_bound"]).mean() < 0.995


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), rules=RULES).isEmpty()


def test_beta_quantiles_match_closed_forms_and_normal_approximation():
    a = np.array([1, 0.2, 7, 1, 0.5, 3e8])
    b = np.array([1, 1, 1, 40, 0.5, 7e8])
    expected = [
        0.05,
        0.05**5,
        0.05 ** (1 / 7),
        1 - 0.95 ** (1 / 40),
        np.sin(0.025 * np.pi) ** 2,
    ]
    assert beta_quantile(0.05, a, b) == pytest.approx(
        [*expected, 0.3 - 1.644854 * np.sqrt(0.21e-9)], abs=2e-9
    )
