"""Parse day-first and ISO dates and calculate days overdue."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from duetally.functions.logic import (
    ColumnOrName,
    as_column,
    first_matching_label,
    holds,
)

DAY_FORMAT = "dd/MM/yyyy"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_OR_END_PATTERN = r"(?:[ T].*|\s*)\z"
_DAY_FIRST_DATE_PATTERN = (
    r"(?sU)\A\s*([0-9]{1,2})/([0-9]{1,2})/("
    + _YEAR_PATTERN
    + ")"
    + _TIME_OR_END_PATTERN
)
_ISO_DATE_PATTERN = (
    r"(?sU)\A\s*(" + _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2})" + _TIME_OR_END_PATTERN
)
_SUBJECT_DATE_PATTERN = (
    r"(?isU)\A.*?do dia\s+([0-9]{1,2})[/-]([0-9]{1,2})[/-](" + _YEAR_PATTERN + ").*"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse d/M/yyyy or yyyy-MM-dd, ignoring a trailing time; return null for anything else.

    The format is detected per value, so one column may mix both.
    """
    text = as_column(text)
    iso = when(
        text.rlike(_ISO_DATE_PATTERN), regexp_extract(text, _ISO_DATE_PATTERN, 1)
    ).when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso.try_cast("date")


def is_date_only(text: ColumnOrName) -> Column:
    """Return true if the text has only digits and date separators, with no time component."""
    return holds(as_column(text).rlike(r"(?U)\A\s*[0-9/-]+\s*\z"))


def subject_date(subject: ColumnOrName) -> Column:
    """Extract the date from an email subject like 'Carteira do dia 3/10/2025', or return null."""
    subject = as_column(subject)
    iso = when(
        subject.rlike(_SUBJECT_DATE_PATTERN),
        regexp_replace(subject, _SUBJECT_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso.try_cast("date")


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date as dd/MM/yyyy."""
    return date_format(date_col, DAY_FORMAT)


def days_overdue(due_date: ColumnOrName, as_of: date | Column) -> Column:
    """Return whole days from due_date to as_of: 0 if not yet due, null if due_date is null."""
    days = datediff(lit(as_of), due_date)
    return when(days < 0, 0).otherwise(days)


def overdue_bucket(days: ColumnOrName) -> Column:
    """Map days overdue to an ageing bucket."""
    days = as_column(days)
    return first_matching_label(
        {"0-30": days <= 30, "31-90": days <= 90, "91+": days > 90}, "sem_data"
    )
