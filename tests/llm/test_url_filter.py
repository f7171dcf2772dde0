"""All test URLs and rules are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from cliptrail.llm.queries import URL_RULES
from cliptrail.llm.url_filter import apply_url_rules
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import make_df

RULES = "verdict string, host string, path string"
PAGES = "page_id long, url string"
HOSTS = [
    "com",
    ".com",
    "EXAMPLE.com",
    "notexample.com",
    "a.www.example.com",
    "É.net",
    "x.net:80",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/es/a?b#c",
    "?q=/fr/",
    "#/fr/",
    "/fr/\n://a.com/",
]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, prefix_bytes):
    rules = [*URL_RULES, *URL_RULES, ("block", "com", "/e"), ("allow", "com", "/e")]
    rules += [
        ("block", "x.net:80", ""),
        *(("block", f"site{n}.org", "/") for n in range(600)),
    ]
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://" + "a." * 5000 + "net/fr/" + "b/" * 50_000,
    ]
    pages = [*enumerate(urls), (1, urls[1]), (None, urls[1])]
    conflicting_cols_df = make_df(spark, PAGES, pages).withColumns(
        dict.fromkeys(["host", "rule"], F.lit(0))
    )
    assert_rows(
        apply_url_rules(
            conflicting_cols_df, make_df(spark, RULES, rules), prefix_bytes=prefix_bytes
        ),
        "page_id host path rule verdict",
        [(page_id, *brute_force.classify_url(url, rules)) for page_id, url in pages],
    )


def test_invalid_rules_fall_back_to_default_verdict(spark):
    rules_df = make_df(
        spark, RULES, [("allow", None, "/"), (None, "com", "/"), ("maybe", "com", None)]
    )
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "http://a.com/")]), rules_df, default="block"
    )
    assert_rows(verdicts_df, "rule verdict", [(None, "block")])
