"""Allow or block pages by URL using manual rules, falling back to host reputation."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from fleetwake.llm.beta_quantiles import beta_quantile
from fleetwake.llm.shrinkage import fit_hierarchical_posteriors
from fleetwake.llm.text import ascii_lower
from fleetwake.workspace import broadcast_if_small

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au gov.uk ne.jp net.au org.au org.uk"
).split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "site")


class UrlRule(NamedTuple):
    """An allow/block rule matching a lowercase host or its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def extract_section(url: Column, depth: int = 1) -> Column:
    """Extract the first ``depth`` directories of the path, such as ``/blog/``."""
    return regexp_extract(extract_path(url), f"^/(?:[^/]*+/){{0,{depth}}}", 0)


def parse_suffix_list(text: str) -> list[str]:
    """Parse rules in Public Suffix List format, returning each in both Unicode and Punycode."""
    rules = [words[0] for words in map(str.split, text.splitlines()) if words]
    rules = [rule for rule in rules if not rule.startswith("//")]
    return sorted({*rules, *map(_punycode, rules)})


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each ``host`` in ``pages(url)`` or ``outcomes(url, is_bad)``.

    Applies hierarchical shrinkage from host to registered ``domain`` to public ``suffix``, so an
    unseen host inherits the estimate of its parent levels. ``bad_rate`` is the posterior mean, and
    the rate exceeds ``bad_rate_low`` with posterior probability ``confidence``. Hosts that differ
    only by user info, port or a trailing dot are the same site. Null outcomes are ignored, and
    duplicates are each counted. ``suffixes`` may include wildcard and exception rules, as returned
    by ``parse_suffix_list``.
    """
    host = extract_host(col("url")).alias("host")
    labelled = outcomes.select(host, col("is_bad").cast("double").alias("outcome"))
    rows = labelled.unionByName(pages.select(host).distinct(), allowMissingColumns=True)
    rows = _with_domain_levels(rows, suffixes)
    site_stats = fit_hierarchical_posteriors(rows, _LEVELS).select(
        *_LEVELS,
        col("trials").alias("labelled_pages"),
        col("site_rate").alias("bad_rate"),
        beta_quantile(col("alpha"), col("beta"), 1 - confidence).alias("bad_rate_low"),
    )
    return rows.select("host", "site").distinct().join(site_stats, "site").drop("site")


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Assign an allow/block ``verdict`` to each row of ``pages(page_id, url)``.

    ``reputations`` is the output of ``compute_host_reputations``. The longest matching ``rule``
    applies, with ties broken by rule order. If no rule matches, a page is blocked when the lower
    bound of its host's bad rate exceeds ``max_bad_rate``. A URL that is null or has no ``://`` gets
    an empty ``host`` and ``path``. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    url = col("url")
    return (
        pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .join(broadcast_if_small(reputations), "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            best_match[0].alias("rule"),
            coalesce(best_match[1], reputation_verdict).alias("verdict"),
            *reputations.drop("host").columns,
        )
    )


def _with_domain_levels(df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the ``site``, ``domain`` and ``suffix`` of ``host``. An IP address is its own domain."""
    site = col("site")
    is_ip_address = site.rlike(r"^([\d.]+|\[.*\])$")
    suffix_length = _count_suffix_labels(site, suffixes)

    def get_last_labels(label_count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -label_count)

    return df.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                get_last_labels(suffix_length + 1)
            ),
            "suffix": when(is_ip_address, "").otherwise(get_last_labels(suffix_length)),
        }
    )


def _count_suffix_labels(site: Column, suffixes: Collection[str]) -> Column:
    """Count the labels in the public suffix. Exception rules override the longest match."""
    rule_groups = defaultdict(list)
    for rule in suffixes:
        name = rule.lstrip("!*.")
        rule_groups[rule.removesuffix(name), name.count(".") + 1].append(name)

    exception_lengths, match_lengths = [], [lit(1)]
    for (prefix, label_count), names in rule_groups.items():
        suffix = substring_index(site, ".", -label_count)
        if prefix == "!":
            exception_lengths.append(when(suffix.isin(names), label_count - 1))
        elif prefix == "*.":
            match_lengths.append(
                when(suffix.isin(names) & (suffix != site), label_count + 1)
            )
        else:
            match_lengths.append(when(suffix.isin(names), label_count))
    return coalesce(*exception_lengths, array_max(array(*match_lengths)))


def _punycode(rule: str) -> str:
    name = rule.removeprefix("!")
    labels = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in name.split(".")
    )
    return rule.removesuffix(name) + ".".join(labels)
