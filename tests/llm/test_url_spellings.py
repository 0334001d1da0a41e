"""Tests for URL canonicalisation against a urllib reference. All URLs and users are synthetic."""

import random
import re
from string import ascii_letters, digits
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from duetally.llm.url_filter import drop_blocked_urls, classify_urls, create_rules_df
from duetally.llm.url_spellings import canonical_address
from tests.llm.corpus import ascii_lower
from tests.support import make_df, sorted_tuples, values

PAGES_SCHEMA = "page_id long, url string"


def plainly_spelt(url: str) -> str:
    def decode_unreserved(escape: re.Match) -> str:
        character = chr(int(escape[1], 16))
        return character if character in f"{ascii_letters}{digits}-._~" else escape[0]

    url = re.sub(
        "%([0-9A-Fa-f]{2})", decode_unreserved, re.sub("[\t\n\r]", "", url.strip())
    )
    base_url, separator, query = url.partition("#")[0].partition("?")
    parts = urlsplit(base_url.replace("\\", "/"))
    resolved = []
    host = re.sub(r":\d*$", "", parts.netloc.rpartition("@")[2]).removesuffix(".")
    segments = parts.path.split("/")[1:]
    for segment in segments + [""] * (segments[-1:] in (["."], [".."])):
        resolved = {"..": resolved[:-1], ".": resolved}.get(
            segment, [*resolved, segment]
        )
    return f"{ascii_lower(host)}/{'/'.join(resolved)}{separator}{query}" if host else ""


def test_canonical_address_matches_reference_on_random_urls(spark):
    rng = random.Random(0)
    fragments = [
        *"aB7é..////\\@:?#%+ \t",
        *".. /../ /./ %2e %2E %41 %2F %25 :80".split(),
    ]
    urls = [
        "http://" + "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    urls += [f"x://a/%{code:02x}%{code:02X}" for code in range(256)]
    canonical_df = make_df(spark, PAGES_SCHEMA, enumerate(urls)).withColumn(
        "url", canonical_address(col("url"))
    )
    assert sorted_tuples(canonical_df) == list(enumerate(map(plainly_spelt, urls)))


@pytest.mark.parametrize("limit", [1 << 24, -1], ids=["in_place", "by_join"])
def test_non_canonical_urls_do_not_bypass_rules(spark, limit):
    blocked = [
        "http://guest:pw@A.test.:8080/private/1",
        " http://%61.test/pri\nv%61te/",
        "http://a.test/private/open/%2e%2e/1",
        "http://a.test/" + "x/" * 20_000 + "../" * 20_000 + "private/",
        "http://b.test\\@c.test/",
        "http://b.test?q",
    ]
    allowed = [
        "http://b.test@c.test/",
        "http://a.test/private/..",
        "http://a.test/private%2F",
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, enumerate([*blocked, *allowed, None, "", "://", "b.test/"])
    )
    block_rules = [
        (pattern, "block", 0)
        for pattern in ("a.test/%70rivate/", "b.test.:443/", ":80")
    ]
    rules_df = create_rules_df(
        spark, [*block_rules, ("a.test/private/open/", "allow", 0)]
    )
    result_df = classify_urls(pages_df, rules_df, "allow", limit, canonical=True)
    assert values(result_df.filter("verdict = 'block'"), "page_id") == list(
        range(len(blocked))
    )


def test_drops_pages_by_canonical_address(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "x://a.test:8080/"), (2, "x://b.test:8080/./")]
    )
    filtered_df = drop_blocked_urls(
        pages_df, create_rules_df(spark, [("a.test", "block", 0)])
    )
    assert sorted_tuples(filtered_df) == [(2, "x://b.test:8080/./")]
