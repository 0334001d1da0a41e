"""Tests for URL rules against a brute-force reference matcher that uses no regular expressions.

All URLs are synthetic.
"""

import random
from functools import cache

import pytest
from pyspark.sql.functions import lit

from duetally.errors import SpecError
from duetally.llm import jobs
from duetally.llm.url_filter import (
    drop_blocked_urls,
    classify_urls,
    build_rule_index,
    create_rules_df,
)
from tests.llm.corpus import ascii_lower
from tests.support import to_multiset, make_df, sorted_tuples

PAGES_SCHEMA = "page_id long, url string"
WITH_BOTH_STRATEGIES = pytest.mark.parametrize(
    "limit", [1 << 24, -1], ids=["in_place", "by_join"]
)


def cut(text: str, delimiters: str) -> tuple[str, str]:
    index = next(
        (n for n, character in enumerate(text) if character in delimiters), len(text)
    )
    return text[:index], text[index:]


def parts(address: str) -> tuple[str, str, str]:
    host, rest = cut(address, "/?")
    return ascii_lower(host), *cut(rest, "?")


@cache
def glob_fits(glob: str, text: str, at: int = 0) -> bool:
    if not glob:
        return at == len(text)
    if glob[0] == "*":
        return any(
            glob_fits(glob[1:], text, next_pos) for next_pos in range(at, len(text) + 1)
        )
    if glob[0] == "^":
        adjacent = text[max(at - 1, 0) : at + 1]
        is_inside_token = (
            len(adjacent) == 2 and adjacent.isascii() and adjacent.isalnum()
        )
        return not is_inside_token and glob_fits(glob[1:], text, at)
    return text[at : at + 1] == glob[0] and glob_fits(glob[1:], text, at + 1)


def matches_pattern(pattern: str, host: str, path: str, query: str) -> bool:
    host_glob, path_glob, query_glob = parts(pattern)
    return (
        (glob_fits(host_glob, host) or glob_fits(f"*.{host_glob}", host))
        and glob_fits(
            path_glob[:-1] if path_glob.endswith("$") else f"{path_glob}*", path
        )
        and glob_fits(f"{query_glob}*", query)
    )


def reference_filter_result(url: str | None, rules: list[tuple]) -> tuple:
    host, path, query = parts(cut((url or "").partition("://")[2], "#")[0])
    matches = [
        (n, len(p), verdict, p)
        for p, verdict, n in rules
        if matches_pattern(p, host, path, query)
    ]
    priority, _, verdict, rule = max(matches, default=(None, 0, "allow", None))
    return host, path, rule, priority, verdict


@WITH_BOTH_STRATEGIES
def test_indexed_lookup_matches_brute_force(spark, limit):
    rng = random.Random(0)
    literals = ["a", "b", "ab", "B", "c7", "é", ".", ".", "-", "(", "\\", "+"]

    def make_address(
        fragments: list[str], max_fragments: int, path_suffix: str = ""
    ) -> str:
        host, path, query = (
            "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
            for _ in "hpq"
        )
        return (
            host
            + rng.choice(["", f"/{path}{path_suffix}"])
            + rng.choice(["", "", f"?{query}"])
        )

    urls = [
        f"x://{make_address(literals, 4)}{rng.choice(['', '#a/b?c'])}"
        for _ in range(800)
    ]
    globs = [
        make_address([*literals, *"***^^"], 3, rng.choice(["", "$"]))
        for _ in range(400)
    ]
    rules = [(g, rng.choice(["allow", "block"]), rng.randint(0, 1)) for g in globs]
    rules = [rule for rule in rules if rule[0].strip("*^")]
    expected = [
        (n, url, *reference_filter_result(url, rules)) for n, url in enumerate(urls)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, enumerate(urls))
    assert (
        sorted_tuples(
            classify_urls(pages_df, create_rules_df(spark, rules), "allow", limit)
        )
        == expected
    )
    assert len({row[4] for row in expected}) > 50


def test_site_rules_take_precedence_over_general_patterns(spark, tmp_path):
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com/en/", "allow", None),
        "http://m.www.example.com/en/": ("www.example.com/en/", "allow", None),
        "http://awww.example.com/en/": ("example.com/en/", "block", None),
        "http://example.com/EN/": ("com/", "allow", None),
        "http://casino.example.com/es/": ("com/", "allow", None),
        "http://example.com": (None, "allow", None),
        "http://example.com:80/en/": (None, "allow", None),
        "http://example.net/es": (None, "allow", None),
        "http://example.net?to=/es/": (None, "allow", None),
        "http://example.org/go/http://example.net/fr/": (None, "allow", None),
        "ftp://net/fr/": ("net/fr/", "block", None),
        "http://my-casino.example.org/": (None, "block", "*^casino^*"),
        "http://roads.example.org/casino": (None, "allow", None),
        "http://example.org/a.exe?b": (None, "block", "*/*.exe$"),
        "http://example.org/a.exe.html": (None, "allow", None),
        "http://example.org?a=1&sessionid=2": (None, "block", "*?*^sessionid="),
        "example.net/es/": (None, "allow", None),
    }
    make_df(spark, PAGES_SCHEMA, enumerate(cases)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert [
        row[3:] for row in sorted_tuples(jobs.url_verdicts(spark, str(tmp_path)))
    ] == [*cases.values()]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    addresses = [
        "shop.example.com/en/sale",
        "example.com/en/",
        "example.org/en/",
        "b.com/",
    ]
    patterns = (
        "example.com/en/ shop.example.com com/sale org/*sale/ *sho* gone.com".split()
    )
    rules_df = create_rules_df(
        spark, [(pattern, "block", 0) for pattern in patterns * 2]
    )
    index_df = build_rule_index(make_df(spark, "address string", addresses), rules_df)
    assert sorted_tuples(index_df, "rule", "token") == [
        ("*sho*", ""),
        ("com/sale", "com"),
        ("example.com/en/", "com"),
        ("org/*sale/", "org"),
        ("shop.example.com", "shop"),
    ]


@WITH_BOTH_STRATEGIES
def test_handles_edge_case_rows(spark, limit):
    long_host = "a." * 100_000 + "test"
    rows = [
        (1, None),
        (2, ""),
        (3, "://"),
        (None, "x://a.test/\n"),
        (5, f"x://{long_host}/"),
    ] * 2
    colliding_columns = dict.fromkeys(
        "page address token rule host _salt best".split(), lit("mine")
    )
    pages_df = make_df(spark, PAGES_SCHEMA, rows).withColumns(colliding_columns)
    rules_df = create_rules_df(
        spark, [("a.test/*\n$", "allow", 0), ("*a*a*a*a*b*", "allow", 1)]
    )
    result_df = classify_urls(pages_df, rules_df, "block", limit)
    expected = [(n, "", "", None, "block") for n in (1, 2, 3)] + [
        (None, "a.test", "/\n", "a.test/*\n$", "allow"),
        (5, long_host, "/", None, "block"),
    ]
    assert to_multiset(
        sorted_tuples(result_df, "page_id", "host", "path", "rule", "verdict")
    ) == to_multiset(expected * 2)
    assert set(
        sorted_tuples(result_df, "page", "address", "token", "_salt", "best")
    ) == {("mine",) * 5}
    assert classify_urls(pages_df.limit(0), rules_df, "allow", limit).collect() == []


def test_filter_preserves_columns_and_rejects_invalid_rules(spark):
    pages_df = make_df(
        spark, "url string, verdict int", [("x://a.test/", 1), ("x://b.test/", 2)]
    )
    assert sorted_tuples(
        drop_blocked_urls(pages_df, create_rules_df(spark, []))
    ) == sorted_tuples(pages_df)
    filtered_df = drop_blocked_urls(
        pages_df, create_rules_df(spark, [("A.test", "block", 0)])
    )
    assert sorted_tuples(filtered_df) == [("x://b.test/", 2)]
    for rule in [("a.test", "deny", 0), (None, "block", 0), ("a.test", "block", None)]:
        with pytest.raises(SpecError):
            classify_urls(pages_df, create_rules_df(spark, [rule]))
