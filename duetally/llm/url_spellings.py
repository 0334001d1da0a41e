"""Column expressions that canonicalize URLs so equivalent forms cannot bypass a rule.

Normalisation follows RFC 3986, section 6.2.2, plus the extra steps that browsers apply. Rules are
normalised the same way, so list entries do not need to be in canonical form.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    expr,
    greatest,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    url_decode,
    when,
)

from duetally.llm.documents import ascii_lower
from duetally.llm.url_patterns import address_of, split_url

# Hex codes of the unreserved characters (- . _ ~, digits and letters), which never need escaping.
_UNRESERVED_HEX_PATTERN = "(?i:2[de]|5f|7e|3[0-9]|[46][1-9a-f]|[57][0-9a])"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def canonical_address(url: Column) -> Column:
    """Return a URL's address normalised as in canonicalize_pattern, with '/' as the default path.

    Surrounding whitespace and all tabs and line breaks are removed, and backslashes before the
    query become slashes. Returns an empty string if the URL has no :// or no host.
    """
    stripped = translate(btrim(url, lit(_CONTROLS_AND_SPACE)), "\t\n\r", "")
    cleaned = regexp_replace(stripped, r"\G([^\\?]*+)\\", "$1/")

    def canonicalize(address: Column) -> Column:
        host, path, query = _canonicalize_parts(address)
        return when(
            host != "", concat(host, greatest(path, lit("/")), query)
        ).otherwise("")

    # Bind the address through a single-element array so that it is evaluated only once.
    return transform(array(_decode_unreserved(address_of(cleaned))), canonicalize)[0]


def canonicalize_pattern(pattern: Column) -> Column:
    """Decode needless escapes and remove userinfo, port, trailing host dot and dot segments."""
    return transform(
        array(_decode_unreserved(pattern)), lambda p: concat(*_canonicalize_parts(p))
    )[0]


def _canonicalize_parts(address: Column) -> tuple[Column, Column, Column]:
    authority, path, query = split_url(address)
    host = regexp_replace(
        substring_index(authority, "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )
    return (
        ascii_lower(host),
        when(path.contains("/."), _remove_dot_segments(path)).otherwise(path),
        query,
    )


def _decode_unreserved(text: Column) -> Column:
    """Decode percent-encoded unreserved characters, leaving all other escapes unchanged."""
    escaped = regexp_replace(text, f"%(?!{_UNRESERVED_HEX_PATTERN})", "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve . and .. segments. Scanning right to left, each .. skips the next named segment."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        skips_if_dot = when(segment == "..", acc.owed + 1).when(
            segment == ".", acc.owed
        )
        should_keep = ~segment.isin(".", "..") & (acc.owed == 0)
        tail = when(should_keep, concat(lit("/"), segment, acc.tail)).otherwise(
            acc.tail
        )
        pending_skips = skips_if_dot.otherwise(greatest(acc.owed - 1, lit(0)))
        return struct(pending_skips.alias("owed"), tail.alias("tail"))

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = reverse(split(substr(terminated_path, lit(2)), "/"))
    return aggregate(
        segments, expr("struct(0 AS owed, '' AS tail)"), prepend_segment
    ).tail
