"""All URLs in these tests are synthetic."""

import re

import numpy as np
import pytest

from basketry.llm.queries import URL_RULES, url_verdicts
from basketry.llm.urls import compute_host_reputation, evaluate_urls
from tests.llm.support import sorted_rows, query_rows, with_extra_columns

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_url_verdict(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return page_id, host, path, rule and rule.name, rule.verdict if rule else "allow"


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/{n}", n < num_bad)
        for host, (num_bad, num_pages) in host_counts.items()
        for n in range(num_pages)
    ]
    return spark.createDataFrame(rows, OUTCOMES)


def test_query_applies_longest_matching_rule(spark, sample_dir):
    expected = [
        reference_url_verdict(*row)
        for row in query_rows(sample_dir, "SELECT page_id, url FROM pages", "pages")
    ]
    assert sorted_rows(
        url_verdicts(spark, sample_dir).select(RESULT_COLUMNS)
    ) == sorted_rows(expected)


def test_verdicts_match_reference_on_edge_cases(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://COM",
        "x://com/",
        "x://É.Example.com/en/a?b#c",
        "x://a.net?/es/",
    ]
    urls += [
        "x://badexample.com/en/",
        "x://m.www.example.com/en/",
        "x://a.net:80/fr/",
        "a://b.net/es/c://d",
    ]
    rows = [
        *enumerate(urls),
        (0, "x://a\n/b"),
        *[(None, "x://a.net/fr/" + "a" * 500_000)] * 2,
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGES), "host path rule verdict bad host_key"
    )
    outcomes_df = spark.createDataFrame([(None, False), ("x://com/", None)], OUTCOMES)
    assert sorted_rows(
        evaluate_urls(pages_df, outcomes_df, URL_RULES).select(RESULT_COLUMNS)
    ) == sorted_rows([reference_url_verdict(*row) for row in rows])
    assert evaluate_urls(pages_df.limit(0), outcomes_df.limit(0), URL_RULES).isEmpty()


def test_hosts_inherit_reputation_from_registered_domain(spark):
    host_counts = {f"h{n}.site{d}.co.uk": (1, 20) for d in range(8) for n in range(3)}
    host_counts |= {f"h{n}.spam.co.uk": (19, 20) for n in range(5)} | {
        "once.site0.co.uk": (1, 1)
    }
    expected = {
        "h0.spam.co.uk": "block",
        "user@new.spam.co.uk:8080": "block",
        "once.site0.co.uk": "allow",
        "stranger.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = spark.createDataFrame(
        [(page_id, f"https://{host}/") for page_id, host in enumerate(expected)], PAGES
    )
    assert (
        dict(
            evaluate_urls(pages_df, make_outcomes_df(spark, host_counts))
            .select("host", "verdict")
            .collect()
        )
        == expected
    )


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 5, 60)
    true_rates = {
        f"h{n}.d{d}.org": rng.beta(20 * rate, 20 * (1 - rate))
        for d, rate in enumerate(domain_rates)
        for n in range(12)
    }
    host_counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }
    rows = compute_host_reputation(make_outcomes_df(spark, host_counts)).collect()
    shrinkage_error = sum((row.bad_rate - true_rates[row.host]) ** 2 for row in rows)
    assert shrinkage_error < 0.5 * sum(
        (row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in rows
    )
    assert np.mean(
        [row.bad_rate_low <= true_rates[row.host] for row in rows]
    ) == pytest.approx(0.95, abs=0.04)
