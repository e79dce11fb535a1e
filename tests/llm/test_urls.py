"""Tests for URL rules and host reputation. All hosts are fictitious."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import table
from zonecast.llm import queries, queries_sql, shrinkage
from zonecast.llm.urls import classify_urls

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def collect_verdicts(spark, urls, outcomes, rules=()):
    result_df = classify_urls(
        table(spark, enumerate(urls), PAGES), table(spark, outcomes, OUTCOMES), rules
    )
    return result_df.orderBy("page_id").collect()


def make_host_outcomes(host, num_bad, num_good):
    return [
        (f"http://{host}/{page}", page < num_bad) for page in range(num_bad + num_good)
    ]


def test_url_parsing_and_longest_rule_match_without_outcomes(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://É.net/es/\nx": ("É.net", "/es/\nx", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        f"://net/fr/{'x' * 100_000}": (
            "net",
            f"/fr/{'x' * 100_000}",
            "net/fr/",
            "block",
        ),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[1:5] for row in collect_verdicts(spark, cases, [], queries.URL_RULES)
    ] == list(cases.values())


def test_host_rates_shrink_towards_domain_and_blocking_requires_confidence(
    spark, at_scale
):
    outcomes = [
        outcome
        for site in range(30)
        for subdomain in "ab"
        for outcome in make_host_outcomes(f"{subdomain}.fine{site}.test", 1, 19)
    ]
    outcomes += [
        outcome
        for subdomain in "abcd"
        for outcome in make_host_outcomes(f"{subdomain}.spam.co.uk", 19, 1)
    ]
    outcomes += [
        outcome
        for site in range(5)
        for outcome in make_host_outcomes(f"fine{site}.co.uk", 1, 19)
    ]
    outcomes += (
        make_host_outcomes("once.fine0.test", 1, 0)
        + make_host_outcomes("honest.spam.co.uk", 0, 300)
        + [(None, True), ("http://x/", None)]
    )
    expected = {
        "a.spam.co.uk": "block",
        "user@A.spam.co.uk.:8080": "block",
        "unseen.spam.co.uk": "block",
        "honest.spam.co.uk": "allow",
        "stranger.co.uk": "allow",
        "once.fine0.test": "allow",
        "a.fine1.test": "allow",
        "10.0.0.1": "allow",
    }
    outcomes += [
        outcome
        for subdomain in range(100)
        for outcome in make_host_outcomes(f"s{subdomain}.spam.co.uk", 29, 1)
    ]
    rows = collect_verdicts(spark, [f"http://{host}/" for host in expected], outcomes)
    assert dict(zip(expected, (row.verdict for row in rows), strict=True)) == expected
    assert rows[0][5:] == pytest.approx(rows[1][5:]) and rows[0].labelled_pages == 20
    assert rows[6].bad_rate < rows[5].bad_rate < 0.5


def test_prior_strength_is_recovered_from_beta_binomial_counts(spark):
    rng = np.random.default_rng(3)
    hits = rng.binomial(40, rng.beta(3, 17, 3_000))
    groups_df = table(
        spark,
        [("parent", 40.0, float(count)) for count in hits],
        "up string, trials double, hits double",
    )
    assert shrinkage.estimate_prior_strength(groups_df, ["up"]) == pytest.approx(
        20, rel=0.15
    )


def test_wilson_lower_bound_approximates_posterior_quantile(spark):
    beta_params = [(2, 8), (20, 5), (9, 1), (300, 300)]
    bounds = [
        shrinkage.wilson_lower_bound(lit(a / (a + b)), lit(a + b + 1.0), 0.95)
        for a, b in beta_params
    ]
    expected = [
        np.quantile(np.random.default_rng(4).beta(a, b, 200_000), 0.05)
        for a, b in beta_params
    ]
    assert list(spark.range(1).select(*bounds).first()) == pytest.approx(
        expected, abs=0.055
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    outcomes_df = table(spark, make_host_outcomes("bad.test", 30, 0), OUTCOMES)
    pages_df = table(
        spark,
        [(None, "http://bad.test/"), (1, "http://bad.test/"), (1, "http://bad.test/")],
        PAGES,
    )
    assert [row.verdict for row in classify_urls(pages_df, outcomes_df).collect()] == [
        "block"
    ] * 3
    assert collect_verdicts(spark, [], []) == []


def test_rule_matches_agree_with_sql_on_sample_data(spark, sample_dir):
    verdict = when(col("rule").isNotNull(), col("verdict")).alias("rule_verdict")
    result_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule", verdict
    )
    assert_same_rows(result_df, run_sql(queries_sql.URL_RULE_MATCHES, sample_dir))
