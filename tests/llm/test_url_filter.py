"""Tests that URL templates generalise from labelled paths to unseen ones. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from airledger.llm.queries import URL_RULES
from airledger.llm.url_filter import fit_template_tree
from tests.llm.corpora import generate_text
from tests.support.compare import values


def pages(spark, labelled_urls):
    urls, is_bad = [*zip(*labelled_urls)] or ([], [])
    columns = {"url": pa.array(urls, pa.string()), "bad": pa.array(is_bad, pa.bool_())}
    table = pa.table({"page_id": pa.array(range(len(urls)), pa.int64()), **columns})
    return spark.createDataFrame(table).selectExpr(
        "*", "0 as host", "0 as template", "0 as rule"
    )


def site_pages(spark):
    rng = Random(0)

    def generate_slug():
        return generate_text(rng, 4).replace(" ", "-")

    return pages(
        spark,
        [
            *[
                (f"https://a.test/tag/{generate_slug()}/{n}", n % 20 > 0)
                for n in range(60)
            ],
            *[
                (f"https://a.test/blog/{generate_slug()}/{n}", n % 20 == 0)
                for n in range(300)
            ],
            *[
                (f"https://a.test/{shop}/{n}", True)
                for shop in ("pills", "bets")
                for n in range(5)
            ],
            *[(f"https://a.test/about/{n}", None) for n in range(9)],
            *[
                (f"https://b.test/s/{rng.getrandbits(128):032x}", True)
                for _ in range(30)
            ],
            *[("https://b.test/once", True)] * 50,
            (None, None),
        ],
    )


def test_classifies_unseen_urls_using_per_host_templates(crowded, capsys):
    expected = {
        "http://A.test/tag/never-seen/77?x=1": ("/(bets|...)/*/{n}", "block"),
        "https://a.test/blog/never-seen/77/": ("/blog/*/{n}", "allow"),
        "https://a.test/pills/99": ("/(bets|...)/{n}", "block"),
        "https://a.test/about/99": ("/about/{n}", "allow"),
        "https://a.test/tag/x/1/"
        + "deep/" * 5000: ("/(bets|...)/*/{n}/*/*/*", "allow"),
        "https://b.test/s/123e4567-e89b-12d3-a456-426614174000": ("/s/{id}", "block"),
        "https://b.test/once": ("/once", "allow"),
        "https://c.test/tag/other-host/1": ("/*/*/*", "allow"),
        None: ("", "allow"),
    }
    pages_df = pages(crowded, [(url, None) for url in expected])
    verdicts_df = fit_template_tree(site_pages(crowded)).judge(pages_df)
    actual = values(verdicts_df, "page_id", "template", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


URL_FILTER_CASES = {
    "https://WWW.Example.ORG/en/12#x": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "x://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
    "://É.com/DE/\n": ("É.com", "/DE/\n", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("urls", [[*URL_FILTER_CASES, *URL_FILTER_CASES], []])
def test_longest_matching_rule_takes_precedence(spark, urls):
    pages_df = pages(spark, [(url, None) for url in urls])
    verdicts_df = fit_template_tree(pages_df).judge(pages_df, URL_RULES)
    actual = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [URL_FILTER_CASES[url] for url in urls]


def test_explicit_rule_overrides_template_tree(spark):
    urls = [f"http://{host}/{n}" for host in ("a.org", "a.net") for n in range(9)]
    pages_df = pages(spark, [(url, True) for url in urls])
    verdicts_df = fit_template_tree(pages_df).judge(pages_df, URL_RULES)
    assert set(values(verdicts_df, "host", "verdict")) == {
        ("a.org", "allow"),
        ("a.net", "block"),
    }
