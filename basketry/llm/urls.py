"""URL filtering by explicit rules, falling back to an empirical Bayes estimate of host reputation.

Each host has an unknown rate of bad pages, modeled with hierarchical beta priors: a host's rate is centered on that
of its registered domain, a domain's on that of its public suffix, and a suffix's on the global rate. The
concentration at each level is estimated from the labelled pages. Hosts with few labels are therefore shrunk toward
their parent's rate, while hosts with many labels are dominated by their own data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
    xxhash64,
)

from basketry.llm.expressions import ascii_lower, text_or_empty
from basketry.operators.joins import join_lookup
from basketry.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    *("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au"),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
    ),
)

_HIERARCHY_LEVELS = ("everything", "suffix", "domain", "host")
# Prior strength as a pseudo-count of labelled pages. The default applies when there are too few labels to estimate it.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its rate of bad pages exceeds `max_bad_rate` at the given `confidence` level."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first `://` up to `/`, `?`, `#` or the end; empty without `://`."""
    return ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _with_domain_hierarchy(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add `domain` and `suffix`, excluding user info and port, and a fixed-width hash key for every level."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    last_one, last_two, last_three = (
        substring_index(hostname, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    is_ip_address = hostname.rlike(r"\A([0-9.]*|\[.*)\z")
    is_compound = last_two.isin(*compound_suffixes)
    hierarchy = hosts.withColumns(
        {
            "domain": when(is_ip_address, hostname)
            .when(is_compound, last_three)
            .otherwise(last_two),
            "suffix": when(is_ip_address, "")
            .when(is_compound, last_two)
            .otherwise(last_one),
            "everything": lit(""),
        }
    )
    return hierarchy.withColumns(
        {f"{level}_key": xxhash64(level) for level in _HIERARCHY_LEVELS}
    )


def _estimate_concentration(children: DataFrame) -> float:
    """Estimate the beta-binomial concentration of child rates around their parent rates by the method of moments."""
    page_count = col("n_labelled")
    share = col("n_labelled") / col("parent_labelled")
    rate = col("parent_bad") / col("parent_labelled")
    variance = rate * (1 - rate) * (1 - share)
    excess, max_excess = (
        children.filter(page_count > 0)
        .agg(
            F.sum(page_count * (col("n_bad") / page_count - rate) ** 2 - variance),
            F.sum(variance * (page_count - 1)),
        )
        .first()
    )
    if not max_excess:
        return _DEFAULT_STRENGTH
    return (
        _MAX_STRENGTH
        if excess <= 0
        else min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
    )


def _compute_posteriors(
    hosts: DataFrame, parents: DataFrame, parent: str, level: str
) -> DataFrame:
    """Compute the posterior (`alpha`, `beta`) of each node at one hierarchy level.

    A node's own pages are excluded from its prior. The less data remains for the parent, the weaker the prior.
    """
    counts = hosts.groupBy(f"{parent}_key", f"{level}_key").agg(
        *(F.sum(c).alias(c) for c in ("n_labelled", "n_bad"))
    )
    parent_stats = parents.toDF(
        f"{parent}_key", "parent_labelled", "parent_bad", "alpha", "beta"
    )
    children = join_lookup(counts, parent_stats, [f"{parent}_key"])
    concentration = _estimate_concentration(children)
    other_count = col("alpha") + col("beta") - col("n_labelled")
    prior_strength = concentration * other_count / (concentration + other_count + 1)
    prior_mean = least(
        greatest((col("alpha") - col("n_bad")) / other_count, lit(1e-6)), lit(1 - 1e-6)
    )
    alpha = prior_strength * prior_mean + col("n_bad")
    beta = prior_strength * (1 - prior_mean) + (col("n_labelled") - col("n_bad"))
    posterior = children.select(
        f"{level}_key", "n_labelled", "n_bad", alpha.alias("alpha"), beta.alias("beta")
    )
    return materialize(posterior, f"{level}-reputation")


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower quantile of a beta distribution with the continuity-corrected Wilson score bound."""
    z = NormalDist().inv_cdf(confidence)
    bad, good = (greatest(shape - 0.5, lit(1e-9)) for shape in (alpha, beta))
    return (bad + z * z / 2 - z * sqrt(bad * good / (bad + good) + z * z / 4)) / (
        bad + good + z * z
    )


def compute_host_reputation(
    outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the reputation of each host in `outcomes` (`url`, `bad`); a null `bad` marks an unlabelled page.

    Returns `host`, `domain`, `suffix`, `n_labelled`, `n_bad`, the posterior mean `bad_rate`, and its lower bound
    `bad_rate_low`. Pages are aggregated to per-host counts before the first shuffle.
    """
    counts = outcomes.groupBy(extract_host(text_or_empty("url")).alias("host")).agg(
        count("bad").alias("n_labelled"),
        count_if(col("bad").cast("boolean")).alias("n_bad"),
    )
    hosts = materialize(
        _with_domain_hierarchy(counts, policy.compound_suffixes), "hosts"
    )
    labelled = F.sum("n_labelled")
    bad = F.sum("n_bad")
    posterior = materialize(
        hosts.groupBy("everything_key").agg(
            labelled, bad, (bad + 1.0).alias("a"), (labelled - bad + 1.0).alias("b")
        ),
        "overall-reputation",
    )
    for parent, level in pairwise(_HIERARCHY_LEVELS):
        posterior = _compute_posteriors(hosts, posterior, parent, level)
    alpha, beta = col("alpha"), col("beta")
    return join_lookup(
        hosts, posterior.select("host_key", alpha, beta), ["host_key"]
    ).select(
        "host",
        "domain",
        "suffix",
        "n_labelled",
        "n_bad",
        (alpha / (alpha + beta)).alias("bad_rate"),
        _beta_lower_bound(alpha, beta, policy.confidence).alias("bad_rate_low"),
    )


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low` for each page (`page_id`, `url`).

    The longest matching rule applies, with ties broken by rule order. If none matches, the verdict is based on host
    reputation estimated from `outcomes` (`url`, `bad`), where duplicate rows all count and null labels are ignored.

    A URL that is null or lacks `://` gets an empty host and path. Null ids and duplicate pages are preserved, and
    empty input gives empty output. Without outcomes, only rules can block a page. Other columns are not read.
    """
    urls = outcomes.select("url", col("bad").cast("boolean")).union(
        pages.select("url", lit(None))
    )
    rates = compute_host_reputation(urls, policy).select(
        xxhash64("host").alias("host_key"), "bad_rate", "bad_rate_low"
    )
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    scored = join_lookup(
        parsed.withColumn("host_key", xxhash64("host")),
        materialize(rates, "rates"),
        ["host_key"],
    )

    default_rule = lit(None).cast("string")
    default_verdict = when(col("bad_rate_low") > policy.max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    conditions = [
        (rule, rule.fits(col("host"), col("path")))
        for rule in sorted(rules, key=lambda r: -len(r.name))
    ]
    return scored.select(
        *parsed.columns,
        coalesce(
            *(when(matches, rule.name) for rule, matches in conditions), default_rule
        ).alias("rule"),
        coalesce(
            *(when(matches, rule.verdict) for rule, matches in conditions),
            default_verdict,
        ).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )
