"""Monetary amounts, represented as exact decimals internally and as strings only in files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat_ws,
    lit,
    log2,
    regexp_replace,
    regexp_substr,
    replace,
    signum,
    substring,
    substring_index,
    when,
)

from duetally.functions.logic import ColumnOrName, as_column
from duetally.functions.text import null_to_empty, trimmed

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse amounts like 'R$ 1.234,56' or '1234.56' to the nearest cent; null if unparseable.

    A comma is always the decimal separator. Without a comma, a single dot is the decimal separator
    and multiple dots are thousands separators.
    """
    text = as_column(text)
    from_decimal_comma = replace(
        regexp_replace(text, "[^0-9,-]+", ""), lit(","), lit(".")
    )
    number = (
        when(text.contains(","), from_decimal_comma)
        .when(text.rlike(r"\.[^.]*\."), regexp_replace(text, "[^0-9-]+", ""))
        .when(text.rlike("[0-9]"), regexp_replace(text, "[^0-9.-]+", ""))
    )
    return number.try_cast(MONEY_TYPE)


def plain_number(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is a plain numeric literal such as '-12.5', else null."""
    return regexp_substr(trimmed(text), lit(r"\A-?[0-9]+(?:\.[0-9]+)?\z"))


def parse_fee(text: ColumnOrName) -> Column:
    """Parse a notary fee, returning 0 if it is not numeric.

    Notaries truncate extra decimal places, and a dot before three digits is a thousands separator:
    '10,999' is 10.99 and '1.234' is 1234.
    """
    cleaned = replace(trimmed(replace(text, lit("R$"))), lit(" "))
    integer_part = replace(substring_index(cleaned, ",", 1), lit("."))
    cents = substring(substring_index(cleaned, ",", -1), 1, 2)
    number = (
        when(cleaned.rlike(r"\A[^,]*,[^,]*\z"), concat_ws(".", integer_part, cents))
        .when(cleaned.rlike(r"\A[^.,]*\.[^.,]{0,2}\z"), cleaned)
        .otherwise(regexp_replace(cleaned, "[.,]", ""))
    )
    return null_to_zero(
        regexp_substr(number, lit(r"\A-?[0-9]+(?:\.[0-9]*)?\z")).try_cast(MONEY_TYPE)
    )


def null_to_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount or count with 0."""
    return coalesce(amount, lit(0))


def amount_text(amount: ColumnOrName) -> Column:
    """Format an amount with two decimal places, a decimal comma and no thousands separator."""
    return replace(
        as_column(amount).cast(MONEY_TOTAL_TYPE).cast("string"), lit("."), lit(",")
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate the amounts into an exact sum, or 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def amount_bucket(amount: ColumnOrName) -> Column:
    """Return a bucket label based on the amount's sign and log2 magnitude, or '' for null."""
    signed_log2 = signum(amount) * ceil(log2(F.abs(amount) + 1))
    return null_to_empty(signed_log2.cast("int").cast("string"))
