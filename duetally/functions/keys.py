"""Join keys for titles (receivables). Keys are never null: null components become empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, upper

from duetally.functions.logic import ColumnOrName
from duetally.functions.text import null_to_empty, trimmed, keep_word_characters

# Key formats accepted by the agency's system.
HYPHENATED_KEY_PATTERN = "[A-Za-z0-9]++(?:-[A-Za-z0-9]++)++"
NUMERIC_KEY_PATTERN = "[0-9]{3,}-[0-9]{2,}"


def title_key(*pieces: ColumnOrName, separator: str = "-") -> Column:
    """Concatenate the trimmed key components, preserving case and inner punctuation."""
    return concat_ws(separator, *[null_to_empty(trimmed(piece)) for piece in pieces])


def composite_key(*pieces: ColumnOrName, separator: str = "-") -> Column:
    """Concatenate the key components, each upper-cased and stripped of punctuation and spaces."""
    return concat_ws(
        separator, *[upper(keep_word_characters(piece)) for piece in pieces]
    )


def column_key(text: ColumnOrName) -> Column:
    """Normalise a key stored in a single column for comparison with a composite key."""
    return upper(keep_word_characters(text, keep_hyphens=True))
