"""URL filtering by explicit rules and host reputation.

Reputation uses hierarchical empirical Bayes. The bad-page rate is modelled as beta-distributed across
the hosts of a registered domain, across the domains of a suffix, and across suffixes. The dispersion at
each level is estimated from all labelled pages by the method of moments (Kleinman, 1973). A host's prior
is propagated from the whole crawl through its suffix and domain, then updated with its own pages.
A host is blocked only if the lower bound of its posterior rate is high, so weak evidence never blocks it.

Pages are pre-aggregated per host before any shuffle, and the joins back to them split skewed host keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.operators.joins import skew_join
from seismart.runtime import create_local_dataframe, materialize

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95
# Public suffixes: the top-level domain, or a generic second-level label plus a country code, as in co.uk.
SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}|[^.]*)"

_LEVELS = ("host", "domain", "suffix", "crawl")
# Intraclass correlation of pages within a host, domain or suffix: its bounds, and its value under a uniform prior.
_LEAST_CORRELATION = 0.01
_MOST_CORRELATION = 0.9
_UNIFORM_CORRELATION = 1 / 3
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, _UPPER, _UPPER.lower()).alias("host"), path.alias("path")


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a (rule, verdict) DataFrame from a mapping such as ``{"example.org/private/": "block"}``."""
    if unknown := set(verdicts.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    return create_local_dataframe(
        spark, verdicts.items(), "rule string, verdict string"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` to rows with a ``host`` and a ``path``.

    A rule is a host followed by a path prefix, and matches that host and its subdomains. Ties on length
    prefer the longer host, then the block verdict. Rules are looked up once per distinct host.
    """
    rule_host = F.substring_index("rule", "/", 1)
    entry = F.struct(
        F.length("rule").alias("length"),
        F.length(rule_host).alias("host_length"),
        "verdict",
        "rule",
        F.substr("rule", F.length(rule_host) + 1).alias("path"),
    )
    rules = rules.dropna(subset=["rule", "verdict"]).select(
        rule_host.alias("ancestor"), entry.alias("entry")
    )
    max_depth = rules.agg(F.max(F.size(F.split("ancestor", r"\.")))).first()[0] or 1
    ancestors = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    hosts = pages.select("host").distinct().withColumn("ancestor", F.explode(ancestors))
    host_matches = skew_join(hosts, rules, ["ancestor"], "inner")
    rules_by_host = host_matches.groupBy("host").agg(
        F.collect_set("entry").alias("entries")
    )
    best_match = F.array_max(
        F.filter("entries", lambda entry: F.col("path").startswith(entry.path))
    )
    with_rules = skew_join(pages, rules_by_host, ["host"]).withColumn(
        "best", best_match
    )
    return with_rules.select(*pages.columns, "best.rule", "best.verdict")


def _with_domain_levels(hosts: DataFrame, suffix_pattern: str) -> DataFrame:
    """Add each host's domain and suffix, ignoring userinfo, port and trailing dot. An IP address is its own domain."""
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^(\[.*\]|[\d.]+)$")
    suffix = F.when(is_ip, "").otherwise(
        F.regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})$", 1)
    )
    domain = F.when(is_ip, hostname).otherwise(
        F.regexp_extract(hostname, rf"(?:^|\.)((?:[^.]*\.)?{suffix_pattern})$", 1)
    )
    return hosts.withColumns({"domain": domain, "suffix": suffix, "crawl": F.lit("")})


def _intraclass_correlation(counts: DataFrame, parent_col: str) -> float:
    """Estimate the intraclass correlation from the overdispersion of sibling rates, pooled over all parents.

    Each sibling is weighted by its precision under a uniform prior, so a few large ones cannot dominate.
    """
    pages = F.col("pages")
    rate = F.col("bad") / F.col("pages")
    weight = pages / (1 + (pages - 1) * _UNIFORM_CORRELATION)
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / total_weight
    variance = mean * (1 - mean)
    sampling_term = F.sum(weight / pages) - F.sum(weight**2 / pages) / total_weight
    parent_stats = counts.groupBy(parent_col).agg(
        (
            F.sum(weight * rate**2) - total_weight * mean**2 - variance * sampling_term
        ).alias("excess"),
        (
            variance * (total_weight - F.sum(weight**2) / total_weight - sampling_term)
        ).alias("scale"),
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1:
        return _UNIFORM_CORRELATION
    return min(max(round(excess / scale, 6), _LEAST_CORRELATION), _MOST_CORRELATION)


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    suffix_pattern: str = SUFFIX_PATTERN,
) -> DataFrame:
    """Return (host, bad_rate, bad_rate_bound) per distinct host, estimated from ``outcomes`` rows of (host, bad).

    ``bad_rate`` is the posterior mean. ``bad_rate_bound`` is an approximate lower bound at the given
    confidence, from a Wilson score interval with the posterior variance. Null outcomes are ignored.
    """
    agg_exprs = F.count("*").cast("double").alias("pages"), F.count_if("bad").cast(
        "double"
    ).alias("bad")
    counts = _with_domain_levels(
        outcomes.where("bad IS NOT NULL").groupBy("host").agg(*agg_exprs),
        suffix_pattern,
    )
    evidence = _with_domain_levels(hosts.select("host").distinct(), suffix_pattern)
    correlations = {}
    for depth, level in enumerate(_LEVELS[:-1], 1):
        counts = materialize(counts)
        correlations[level] = _intraclass_correlation(counts, _LEVELS[depth])
        # Downweight correlated pages to their effective sample size, so one large site cannot dominate its parent.
        weight = 1 / (1 + (F.col("pages") - 1) * correlations[level])
        level_stats = counts.select(
            level, F.struct("pages", "bad", weight.alias("worth")).alias(f"of_{level}")
        )
        evidence = skew_join(evidence, level_stats, [level])
        counts = counts.groupBy(*_LEVELS[depth:]).agg(
            *(F.sum(F.col(c) * weight).alias(c) for c in ("pages", "bad"))
        )

    total_pages, total_bad = counts.select("pages", "bad").first() or (0.0, 0.0)
    posterior = evidence.withColumns(
        {
            "rate": F.lit((total_bad + 1) / (total_pages + 2)),
            "strength": F.lit(total_pages + 2),
        }
    )
    for level, child in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        # Subtract the child's contribution, which is applied at its own level, to avoid double counting.
        pages, bad = (
            F.zeroifnull(f"of_{level}.{name}")
            - (
                F.zeroifnull(F.col(f"of_{child}.{name}") * F.col(f"of_{child}.worth"))
                if child
                else 0
            )
            for name in ("pages", "bad")
        )
        prior_strength = (
            1
            / (
                correlations[level]
                + (1 - correlations[level]) / (F.col("strength") + 1)
            )
            - 1
        )
        strength = prior_strength + pages
        posterior = posterior.withColumns(
            {
                "rate": (prior_strength * F.col("rate") + bad) / strength,
                "strength": strength,
            }
        )

    rate = F.col("rate")
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (F.col("strength") + 1)
    lower_bound = (
        rate + z2_over_n / 2 - F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    return posterior.select(
        "host",
        F.round(rate, 6).alias("bad_rate"),
        F.round(lower_bound, 6).alias("bad_rate_bound"),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reviews: DataFrame | None = None,
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    suffix_pattern: str = SUFFIX_PATTERN,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, bad_rate, bad_rate_bound) for every (page_id, url) row.

    A matching rule takes precedence. Other pages are blocked if their host's lower bound exceeds ``max_bad_rate``.
    Labels come from ``reviews``, rows of (url, bad), or default to the verdicts of pages that matched a rule.

    A URL that is null or lacks ``://`` gets an empty host and path, and that host is treated like any
    unknown host. With no labelled pages, all rates are 0.5. URLs may be of any length, duplicate rows
    are classified and counted individually, and empty input returns no rows.
    """
    with_rules = materialize(
        apply_rules(pages.select("page_id", *url_parts(F.col("url"))), rules)
    )
    if reviews is None:
        outcomes = with_rules.select("host", (F.col("verdict") == BLOCK).alias("bad"))
    else:
        outcomes = reviews.select(
            url_parts(F.col("url"))[0], F.col("bad").cast("boolean")
        )
    reputation = materialize(
        host_reputation(with_rules, outcomes, confidence, suffix_pattern)
    )
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(ALLOW),
    )
    joined = skew_join(with_rules, reputation, ["host"])
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )
