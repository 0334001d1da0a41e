"""Clean any ledger and build its keys from a column configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from duetally.errors import require_list
from duetally.functions.identity import national_phone
from duetally.functions.keys import title_key
from duetally.functions.logic import any_of
from duetally.functions.money import null_to_zero
from duetally.functions.text import digits, folded, is_blank
from duetally.operators.columns import (
    parse_amount_column,
    parse_date_column,
    find_first_existing_column,
    named,
    rename_columns,
)


@dataclass(frozen=True)
class ColumnRoles:
    """Column renames and roles. Roles use the new names, and unknown columns are ignored.

    Text is normalised, documents are reduced to digits and phones to national numbers. Amounts are
    parsed as decimals (0 if invalid) and dates as date values (null if invalid). Set date_formats,
    such as 'yyyyMMdd', for a creditor whose dates are neither day-first nor ISO.
    """

    rename: Mapping[str, str] = field(default_factory=dict)
    text: Sequence[str] = ()
    documents: Sequence[str] = ()
    phones: Sequence[str] = ()
    dates: Sequence[str] = ()
    amounts: Sequence[str] = ()
    date_formats: Sequence[str] = ()

    def __post_init__(self):
        for role in ("text", "documents", "phones", "dates", "amounts", "date_formats"):
            require_list(role, getattr(self, role))

    @property
    def columns(self) -> list[str]:
        """The names of all columns with an assigned role."""
        return [*self.text, *self.documents, *self.phones, *self.dates, *self.amounts]


def clean(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Rename the ledger's columns and parse each according to its role."""
    df = rename_columns(df, roles.rename)
    parsers = (
        (roles.text, folded),
        (roles.documents, digits),
        (roles.phones, national_phone),
        (roles.amounts, lambda column: null_to_zero(parse_amount_column(df, column))),
        (roles.dates, lambda column: parse_date_column(df, column, roles.date_formats)),
    )
    return df.withColumns(
        {c: parse(c) for columns, parse in parsers for c in columns if c in df.columns}
    )


def has_data(df: DataFrame, ignored_cols: Sequence[str] = ("row_id",)) -> Column:
    """Return whether a row has a non-null value outside the ignored columns."""
    return any_of(isnotnull(named(c)) for c in df.columns if c not in ignored_cols)


def drop_empty_rows(
    df: DataFrame, ignored_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Drop rows that are null in every column except the ignored ones."""
    return df.filter(has_data(df, ignored_cols))


def build_key_with_fallback(
    df: DataFrame, preferred_col: str, fallback_groups: Sequence[Sequence[str]]
) -> Column:
    """Build the key from the preferred column if it has any value, else build a composite key.

    The composite key concatenates the first existing column of each group with '||'. The choice
    applies to the whole table and triggers a scan that stops at the first non-blank value.
    """
    if (
        preferred_col in df.columns
        and not df.filter(~is_blank(preferred_col)).isEmpty()
    ):
        return title_key(preferred_col)
    return title_key(
        *[find_first_existing_column(df, group) for group in fallback_groups],
        separator="||"
    )
