"""Column expressions for URL parsing, tokenization and pattern matching.

A pattern has the same form as an address, `host/path?query`. The path and query are optional.

host   matches the host and its subdomains, ignoring ASCII case
path   matches by prefix; a trailing $ requires the whole path to match
query  matches by prefix

In any part, * matches any sequence of characters within that part, and ^ matches any position that
is not inside a token. A token is a sequence of A-Z, a-z and 0-9. For example, `*^casino^*` matches
hosts containing that word, `*/*.exe$` a file extension, and `*?*^sid=` a query parameter.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
)

from duetally.llm.documents import ascii_lower

_ALPHANUMERIC = "A-Za-z0-9"
TOKEN_PATTERN = f"[{_ALPHANUMERIC}]+"

# Index key for patterns with no complete token. It is added to the tokens of every address.
WILDCARD_TOKEN = ""


def address_of(url: Column) -> Column:
    """Extract the text after the first :// up to any #, lowercasing the host; empty if no ://."""
    regex = "://([^/?#]*+)([^#]*+)"
    return concat(
        ascii_lower(regexp_extract(url, regex, 1)), regexp_extract(url, regex, 2)
    )


def split_url(address: Column) -> tuple[Column, Column, Column]:
    """Split an address or pattern into host, path and query (including the leading ?)."""
    return tuple(
        regexp_extract(address, r"(?s)([^/?]*+)([^?]*+)(.*)", n) for n in (1, 2, 3)
    )


def tokenize_url(address: Column) -> Column:
    """Return the distinct tokens of an address, including WILDCARD_TOKEN."""
    tokens = regexp_extract_all(address, lit(TOKEN_PATTERN), 0)
    return array_union(tokens, array(lit(WILDCARD_TOKEN)))


def extract_required_tokens(pattern: Column) -> Column:
    """Return the tokens every matching address must contain, or just WILDCARD_TOKEN if none.

    Tokens next to a *, or at the unanchored end of a path or query, are excluded because they may
    be part of a longer token.
    """
    host, path, query = split_url(pattern)
    expanded = concat(ascii_lower(host), lit("/"), path, lit("*"), query, lit("*"))
    complete_token_regex = f"(?<![{_ALPHANUMERIC}*]){TOKEN_PATTERN}+(?![*])"
    tokens = array_distinct(regexp_extract_all(expanded, lit(complete_token_regex), 0))
    return when(size(tokens) > 0, tokens).otherwise(array(lit(WILDCARD_TOKEN)))


def pattern_to_regex(pattern: Column) -> Column:
    """Convert a pattern to a regex over addresses that works in both Java and Python.

    The text after each * is matched at its first occurrence without backtracking, so matching is
    linear in the address length regardless of the number of wildcards.
    """
    host, path, query = split_url(pattern)
    query_regex = concat(lit("(?>[^?]*+"), _part_to_regex(query, "."), lit(")"))
    return concat(
        lit(r"(?s)\A(?>[^/?]*?(?<![^.])"),
        _part_to_regex(ascii_lower(host), "[^/?]"),
        lit("(?![^/?]))(?>"),
        _part_to_regex(regexp_replace(path, r"\$\z", ""), "[^?]"),
        when(path.endswith("$"), "(?![^?]))").otherwise(")"),
        when(query != "", query_regex).otherwise(""),
    )


def _part_to_regex(part: Column, char_class: str) -> Column:
    """Convert a pattern part to the body of an atomic group. Each * starts a new group."""
    escaped = regexp_replace(part, r"[\\.+?()\[\]{}|$]", r"\\$0")
    boundary = f"(?:(?<![{_ALPHANUMERIC}])|(?![{_ALPHANUMERIC}]))"
    with_boundaries = replace(escaped, lit("^"), lit(boundary))
    return replace(with_boundaries, lit("*"), lit(f")(?>{char_class}*?"))
