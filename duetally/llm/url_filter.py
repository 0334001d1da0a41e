"""Allow or block URLs using pattern rules, scaling to millions of rules; see url_patterns.

An inverted index keys each rule by its literal token that occurs in the fewest URLs. Each URL looks
up candidate rules by token, and only those candidates' regexes are evaluated. An index estimated to
be small is broadcast, which avoids shuffling the pages. A larger one is joined.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    nullif,
    octet_length,
    struct,
    when,
)

from duetally.errors import SpecError, require_choice
from duetally.llm import url_patterns as patterns
from duetally.llm.batches import with_arrow_columns
from duetally.llm.documents import stored, sanitise_text
from duetally.llm.url_spellings import canonical_address, canonicalize_pattern
from duetally.operators.joins import salted_lookup_join

VERDICTS = ("allow", "block")
MAX_BROADCAST_BYTES = 16 << 20

# Hostname keywords for gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_HOST_KEYWORDS = (
    "casino casinos poker roulette slots bet bets betting adult porn porno xxx escort escorts"
    " pills viagra cialis ads adserver adclick spam warez"
).split()

# File extensions of non-text content: executables, archives, media and static assets.
BLOCKED_EXTENSIONS = (
    "exe apk dmg iso zip rar gz jpg jpeg png gif mp3 mp4 css js".split()
)

# Login and shopping pages, and URLs that differ only by session ID.
BLOCKED_PAGE_PATTERNS = (
    "*/*^wp-login.php$ */*^wp-admin/ */login$ */cart$ */checkout$ *?*^sessionid= *?*^PHPSESSID="
).split()

BLOCKED_URL_PATTERNS = (
    *(f"*^{word}^*" for word in BLOCKED_HOST_KEYWORDS),
    *(f"*/*.{extension}$" for extension in BLOCKED_EXTENSIONS),
    *BLOCKED_PAGE_PATTERNS,
)

# Columns populated from a URL's highest-precedence matching rule.
_DECISION_SCHEMA = "rule string, priority int, verdict string"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of (pattern, verdict, priority) tuples."""
    schema = pa.schema(
        {"pattern": pa.string(), "verdict": pa.string(), "priority": pa.int32()}
    )
    records = [dict(zip(schema.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    canonical: bool = False,
) -> DataFrame:
    """Add the host and path of each `url`, and the rule, priority and verdict of its best match.

    rules has pattern, verdict and priority columns. Matches are ranked by highest priority, then
    longest pattern, then 'block' over 'allow', then the pattern that sorts last. If no rule
    matches, rule and priority are null and the verdict is `default`. A rule with a null field or an
    unknown verdict raises SpecError.

    URLs and patterns are matched as is, or canonicalized by url_spellings if `canonical` is set.

    A null URL, or one without ://, has an empty host and path. URLs may have any length. Rows are
    classified independently, duplicates are preserved, and empty input gives empty output. Existing
    columns with the same names are replaced.
    """
    classified = _apply_url_rules(pages, rules, default, max_broadcast_bytes, canonical)
    host, path, _ = patterns.split_url(col("address"))
    added_cols = [host.alias("host"), path.alias("path"), "rule", "priority", "verdict"]
    added_names = classified.select(added_cols).columns
    page_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_names
    ]
    return classified.select(*page_cols, *added_cols)


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages whose canonical URL classify_urls allows, with their columns unchanged."""
    classified = _apply_url_rules(
        pages, rules, default, MAX_BROADCAST_BYTES, canonical=True
    )
    return classified.filter("verdict = 'allow'").select("page.*")


def build_rule_index(
    addresses: DataFrame,
    rules: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Index each rule and its regex by its required token that is rarest across all addresses.

    Rules that require a token found in no address can never match and are dropped.
    """
    is_valid = expr("pattern != '' AND priority IS NOT NULL") & col("verdict").isin(
        *VERDICTS
    )
    invalid_rule = when(
        ~is_valid.eqNullSafe(True), struct("pattern", "verdict", "priority")
    )
    size_bytes, invalid_example = rules.agg(
        _estimate_size_bytes("pattern"), F.min(invalid_rule)
    ).first()
    if invalid_example:
        raise SpecError(
            f"a rule needs a pattern, allow or block, and a priority: {tuple(invalid_example)}"
        )
    rule_tokens = rules.select(
        col("pattern").alias("rule"),
        col("priority").cast("int"),
        "verdict",
        explode(patterns.extract_required_tokens(col("pattern"))).alias("token"),
    )
    url_tokens = addresses.select(
        explode(patterns.tokenize_url(col("address"))).alias("token")
    )
    if size_bytes <= max_broadcast_bytes:
        url_tokens = url_tokens.join(
            broadcast(rule_tokens.select("token")), "token", "left_semi"
        )
    token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest_tokens = token_counts.groupBy("rule", "priority", "verdict").agg(
        F.min(struct("count", "token")).alias("rarest")
    )
    regex = patterns.pattern_to_regex(col("rule")).alias("regex")
    matchable_rules = rarest_tokens.filter("rarest.count > 0")
    return matchable_rules.select("rarest.token", regex, "rule", "priority", "verdict")


def _apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str, max_bytes: int, canonical: bool
) -> DataFrame:
    """Return each row as a `page` struct with its address, matching rule, priority and verdict."""
    require_choice("the default verdict", default, VERDICTS)
    address = (canonical_address if canonical else patterns.address_of)(
        sanitise_text("url")
    )
    if canonical:
        # A pattern whose canonical form is empty is left unchanged, so it matches nothing.
        canonical_pattern = nullif(canonicalize_pattern(col("pattern")), lit(""))
        rules = rules.withColumn("pattern", coalesce(canonical_pattern, "pattern"))
    df = pages.select(struct("*").alias("page"), address.alias("address"))
    index = stored(build_rule_index(df, rules, max_bytes))
    can_broadcast = (
        index.agg(_estimate_size_bytes("token", "regex", "rule")).first()[0]
        <= max_bytes
    )
    classified = (
        _match_rules_by_broadcast(df, index)
        if can_broadcast
        else _match_rules_by_join(df, index)
    )
    return classified.fillna({"verdict": default})


def _estimate_size_bytes(*columns: str) -> Column:
    """Build an aggregate estimating the memory of string columns, adding 64 bytes per value."""
    return coalesce(F.sum(sum(octet_length(column) + 64 for column in columns)), lit(0))


def _rule_precedence() -> Column:
    return struct("priority", length("rule"), "verdict", "rule")


def _match_rules_by_broadcast(df: DataFrame, index: DataFrame) -> DataFrame:
    rules_by_token = defaultdict(list)
    for token, precedence, regex in index.select(
        "token", _rule_precedence(), "regex"
    ).collect():
        rules_by_token[token].append((*precedence, regex))
    broadcast_index = df.sparkSession.sparkContext.broadcast(dict(rules_by_token))

    def match_batch(addresses: pa.Array) -> list:
        return list(
            zip(
                *(
                    _find_matching_rule(broadcast_index.value, address)
                    for address in addresses.to_pylist()
                )
            )
        )

    return with_arrow_columns(df, col("address"), match_batch, _DECISION_SCHEMA)


def _find_matching_rule(rules_by_token: dict[str, list[tuple]], address: str) -> tuple:
    tokens = {patterns.WILDCARD_TOKEN, *re.findall(patterns.TOKEN_PATTERN, address)}
    candidates = (rule for token in tokens for rule in rules_by_token.get(token, ()))
    for priority, _, verdict, rule, regex in sorted(candidates, reverse=True):
        if re.match(regex, address):
            return rule, priority, verdict
    return None, None, None


def _match_rules_by_join(df: DataFrame, index: DataFrame) -> DataFrame:
    """Match each distinct address once, salting frequent tokens and addresses to handle skew."""
    token = explode(patterns.tokenize_url(col("address"))).alias("token")
    url_tokens = df.select("address").distinct().select("address", token)
    matches = salted_lookup_join(url_tokens, index, "token", "address", "inner").filter(
        "address RLIKE regex"
    )
    best_matches = matches.groupBy("address").agg(
        F.max(_rule_precedence()).alias("best")
    )
    decisions = best_matches.select(
        "address", "best.rule", "best.priority", "best.verdict"
    )
    return salted_lookup_join(df, decisions, "address", "page")
