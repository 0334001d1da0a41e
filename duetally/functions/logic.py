"""Helpers that combine boolean conditions and map them to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or the default if none matches."""
    fallback = lit(default).cast("string")
    case_expr = None
    for label, condition in cases.items():
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return fallback if case_expr is None else case_expr.otherwise(fallback)


def concat_matching_labels(cases: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels of all true conditions in order; return '' if none matches."""
    return concat_ws(
        separator, *[when(condition, label) for label, condition in cases.items()]
    )
