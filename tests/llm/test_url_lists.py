"""Tests for reading URL allowlists and blocklists from text files. All URLs are synthetic."""

import gzip

from duetally.llm import jobs
from duetally.llm.url_lists import read_rules
from tests.support import make_df, sorted_tuples, values

HOSTS_FILE = """\ufeff# made up for the test\r
0.0.0.0 a.test\tb.test  # two on one line\r
255.255.255.255 broadcasthost
127.0.0.1

  ! another kind of comment
Sites that end in com
https://c.test/private/
c.test/go?to=http://d.test
*^lottery^*
http://
"""


def test_parses_hosts_entries_urls_and_patterns_into_rules(spark, tmp_path):
    (tmp_path / "hosts").write_bytes(HOSTS_FILE.encode())
    (tmp_path / "domains.gz").write_bytes(gzip.compress(b"a.test\ne.test"))
    (tmp_path / "empty").touch()
    patterns = (
        "*^lottery^* a.test b.test c.test/go?to=http://d.test c.test/private/ e.test"
    )
    rules_df = read_rules(spark, str(tmp_path), "block", 3)
    assert sorted_tuples(rules_df) == [
        (pattern, "block", 3) for pattern in patterns.split()
    ]


def test_allowlists_take_precedence_over_blocklists_and_general_patterns(
    spark, tmp_path
):
    hosts = [
        "www.a.test/x",
        "docs.a.test/x",
        "nota.test",
        "casino.test",
        "casino.museum.test",
    ]
    pages_df = make_df(
        spark, "page_id long, url string", enumerate(f"http://{h}" for h in hosts)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert values(jobs.allowed_pages(spark, str(tmp_path)), "page_id") == [0, 1, 2]

    for verdict, text in {
        "block": "0.0.0.0 A.test",
        "allow": "docs.a.test\nmuseum.test",
    }.items():
        (tmp_path / "url_lists" / verdict).mkdir(parents=True)
        (tmp_path / "url_lists" / verdict / "sites.txt").write_text(text)
    assert values(jobs.allowed_pages(spark, str(tmp_path)), "page_id") == [1, 2, 4]
