"""String cleaning and literal matching. Nulls propagate unless documented otherwise."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    trim,
    upper,
    when,
)

from duetally.errors import require_choice
from duetally.functions.logic import ColumnOrName, any_of, as_column, holds

MATCH_MODES = ("exact", "contains", "prefix", "suffix")
PATTERN_MODES = {"start": r"\A(?:{})", "whole": r"\A(?:{})\z", "anywhere": "{}"}

# Yes/no values used in manually maintained spreadsheets.
TRUTHY_VALUES = ("1", "true", "sim", "yes", "presente", "x")
FALSY_VALUES = ("0", "false", "nao", "ausente", "nan", "none", "")


def strip_accents(word: str) -> str:
    """Remove accents from a Python string, such as a search term or column name."""
    return "".join(
        c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c)
    )


_BASE_LETTERS = {
    letter: strip_accents(letter)
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if not unicodedata.is_normalized("NFD", letter)
}


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's trim only removes spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def folded(text: ColumnOrName) -> Column:
    """Trim and upper-case the text, preserving accents."""
    return upper(trimmed(text))


def unaccented(text: ColumnOrName) -> Column:
    """Remove accents from Latin text, handling both precomposed characters and combining marks."""
    translated = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(translated, r"\p{M}+", "")


def single_spaced(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or '' if there is none."""
    return coalesce(*map(or_null, cols), lit(""))


def digits(text: ColumnOrName) -> Column:
    """Keep only the characters 0-9; return '' for null."""
    return null_to_empty(regexp_replace(text, "[^0-9]+", ""))


def keep_word_characters(text: ColumnOrName, keep_hyphens: bool = False) -> Column:
    """Keep only Unicode letters, digits, underscores and optionally hyphens; return '' for null."""
    strip_pattern = r"[^\p{L}\p{N}_-]+" if keep_hyphens else r"[^\p{L}\p{N}_]+"
    return null_to_empty(regexp_replace(text, strip_pattern, ""))


def is_blank(text: ColumnOrName, *null_words: str) -> Column:
    """Return true if the text is null, empty or one of null_words, ignoring case and padding."""
    null_pattern = "|".join(map(re.escape, null_words))
    return rlike(null_to_empty(text), lit(rf"(?iU)\A\s*+(?:{null_pattern})?\s*+\z"))


def matches_any(
    text: ColumnOrName, terms: Iterable[str], mode: str = "exact"
) -> Column:
    """Check if the text equals, contains, starts or ends with any literal term; false for null."""
    require_choice("match mode", mode, MATCH_MODES)
    text = as_column(text)
    if mode == "exact":
        return holds(text.isin(list(terms)))
    predicate = {
        "contains": text.contains,
        "prefix": text.startswith,
        "suffix": text.endswith,
    }[mode]
    return holds(any_of(map(predicate, terms)))


def normalised_isin(text: ColumnOrName, *values: str) -> Column:
    """Check if the trimmed, upper-cased text is one of the upper-case values; false for null."""
    return matches_any(folded(text), values)


def matches_pattern(text: ColumnOrName, pattern: str, mode: str = "whole") -> Column:
    """Check if a Java regex matches at the start, in full or anywhere; false for null."""
    require_choice("pattern mode", mode, PATTERN_MODES)
    return holds(as_column(text).rlike(PATTERN_MODES[mode].format(pattern)))


def has_line_break(text: ColumnOrName) -> Column:
    """Check if the text contains a carriage return or a line feed; false for null."""
    return holds(rlike(text, lit(r"[\r\n]")))


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace each run of carriage returns and line feeds with a single space."""
    return regexp_replace(text, r"[\r\n]+", " ")


def tick(text: ColumnOrName) -> Column:
    """Parse a manually entered yes/no value: false if null or blank, null if unrecognised."""
    normalised = null_to_empty(lower(trimmed(text)))
    return when(normalised.isin(*TRUTHY_VALUES), True).when(
        normalised.isin(*FALSY_VALUES), False
    )
