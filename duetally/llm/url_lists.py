"""Read URL filter rules from plain-text blocklists and allowlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from duetally.errors import require_choice
from duetally.llm.documents import sanitise_text
from duetally.llm.url_filter import VERDICTS

# IP addresses that hosts files map blocked hostnames to.
SINKHOLE_ADDRESSES = ("0.0.0.0", "127.0.0.1", "::", "::1")

_COMMENT_PATTERN = r"(?s)(?:\A|\s)[#!].*"
_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://"


def read_rules(
    spark: SparkSession, path: str, verdict: str, priority: int = 0
) -> DataFrame:
    """Read one rule per distinct entry from the optionally compressed UTF-8 text files at `path`.

    A line contains a host, a URL, a url_patterns pattern, or a hosts-file entry: one of the
    SINKHOLE_ADDRESSES followed by any number of hosts. A word starting with # or ! begins a
    comment. Blank lines and other multi-word lines are ignored, so free text never creates a rule.
    """
    require_choice("the verdict", verdict, VERDICTS)
    line = regexp_replace(sanitise_text("value"), _COMMENT_PATTERN, "")
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        regexp_extract_all(line, lit(r"\S+"), 0).alias("words")
    )
    words = col("words")
    word_count = size("words")
    hosts = when(get(words, 0).isin(*SINKHOLE_ADDRESSES), F.slice(words, 2, word_count))
    entries = lines.select(explode(hosts.when(word_count == 1, words)).alias("entry"))
    patterns = entries.select(
        regexp_replace("entry", _SCHEME_PATTERN, "").alias("pattern")
    )
    decision_cols = {"verdict": lit(verdict), "priority": lit(priority)}
    return patterns.filter("pattern != ''").distinct().withColumns(decision_cols)
