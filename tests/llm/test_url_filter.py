"""URL filtering and host reputation tests. All hostnames are synthetic."""

import numpy as np
import pytest

from fleetwake.llm.shrinkage import fit_hierarchical_posteriors
from fleetwake.llm.url_filter import (
    UrlRule,
    compute_host_reputations,
    classify_urls,
    parse_suffix_list,
)
from tests.llm.corpus import with_clashing_columns
from tests.support.rows import create_df, records

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "a.net", "/en/"),
    UrlRule("allow", "spam.co.uk", "/ok"),
]


def run_url_filter(spark, urls, host_labels=()):
    rows = [{"page_id": n or None, "url": url} for n, url in enumerate(urls)]
    pages = with_clashing_columns(create_df(spark, rows, "page_id long, url string"))
    label_rows = [
        {"url": f"http://{host}/", "is_bad": is_bad} for host, is_bad in host_labels
    ]
    reputations = compute_host_reputations(
        pages, create_df(spark, label_rows, "url string, is_bad boolean")
    )
    return records(
        classify_urls(pages, reputations, RULES).fillna({"page_id": 0}), "page_id"
    )


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    cases = {
        "https://WWW.A.Net/en/X?q=/#f": ("www.a.net", "/en/X", "a.net/en/", "allow"),
        "https://a.net/EN/": ("a.net", "/EN/", "net/", "block"),
        "https://nota.net/en/": ("nota.net", "/en/", "net/", "block"),
        "https://a.net?/en/": ("a.net", "", None, "allow"),
        "x://É.planet/a://b.net/\n#c": ("É.planet", "/a://b.net/\n", None, "allow"),
        f"http://a.org/{'x' * 100_000}": ("a.org", f"/{'x' * 100_000}", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, [*cases, *cases])
    assert [tuple(row.values())[1:5] for row in result] == [*cases.values()] * 2


def test_hosts_inherit_domain_reputation_until_they_have_enough_labels(spark):
    host_labels = [(f"w{n % 2}.good{n % 15}.co.uk", n % 31 == 0) for n in range(900)]
    host_labels += [(f"w{n % 5}.spam.co.uk", n % 41 != 0) for n in range(400)]
    host_labels += [("honest.spam.co.uk", False)] * 60 + [
        ("once.good1.co.uk", True),
        ("x.org", None),
    ]
    expected_verdicts = {
        "http://user@w1.spam.co.uk.:80/": "block",
        "http://unseen.spam.co.uk/": "block",
        "http://w1.spam.co.uk/ok": "allow",
        "http://honest.spam.co.uk/": "allow",
        "http://once.good1.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
    }
    result = run_url_filter(spark, expected_verdicts, host_labels)
    assert [row["verdict"] for row in result] == list(expected_verdicts.values())
    assert [row["domain"] for row in result] == [
        *["spam.co.uk"] * 4,
        "good1.co.uk",
        "10.0.0.1",
    ]
    assert [row["labelled_pages"] for row in result] == [80, 0, 80, 60, 1, 0]
    assert all(0 <= row["bad_rate_low"] < row["bad_rate"] < 1 for row in result)


def test_suffix_list_supports_wildcards_exceptions_and_idns(spark):
    suffixes = parse_suffix_list(
        "// a comment\n\nco.uk and more\n*.town.jp\n!hall.town.jp\n公司.cn"
    )
    expected = {
        "a.b.co.uk": ("b.co.uk", "co.uk"),
        "a.b.ward.town.jp": ("b.ward.town.jp", "ward.town.jp"),
        "a.hall.town.jp": ("hall.town.jp", "town.jp"),
        "town.jp": ("town.jp", "jp"),
        "a.b.公司.cn": ("b.公司.cn", "公司.cn"),
        "a.b.xn--55qx5d.cn": ("b.xn--55qx5d.cn", "xn--55qx5d.cn"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
    }
    rows = [{"url": f"http://{host}/", "is_bad": None} for host in expected]
    pages = create_df(spark, rows, "url string, is_bad boolean")
    result = compute_host_reputations(pages, pages, suffixes=suffixes).collect()
    assert {row.host: (row.domain, row.suffix) for row in result} == expected


def test_empty_input_returns_no_verdicts(spark):
    assert run_url_filter(spark, []) == []


def test_shrinkage_recovers_prior_and_has_lower_mse_than_raw_and_pooled_rates(spark):
    rng = np.random.default_rng(9)
    true_rates = rng.beta(3, 7, 600)
    sample_sizes = rng.integers(1, 30, 600)
    outcomes = [rng.random(size) < rate for rate, size in zip(true_rates, sample_sizes)]
    rows = [
        {"site": n, "outcome": float(x)}
        for n, site_outcomes in enumerate(outcomes)
        for x in site_outcomes
    ]
    posteriors = records(
        fit_hierarchical_posteriors(
            create_df(spark, rows, "site int, outcome double"), ["site"]
        ),
        "site",
    )
    assert posteriors[0]["alpha"] + posteriors[0]["beta"] - sample_sizes[
        0
    ] == pytest.approx(3 + 7, rel=0.2)

    def mse(estimates):
        return np.mean((estimates - true_rates) ** 2)

    shrinkage_mse = mse([row["site_rate"] for row in posteriors])
    assert shrinkage_mse < 0.7 * min(
        mse([site_outcomes.mean() for site_outcomes in outcomes]),
        mse(true_rates.mean()),
    )
