"""Assign each row to exactly one segment without dropping any rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from duetally.functions.identity import DOCUMENT_DIGITS, has_length
from duetally.functions.logic import ColumnOrName, as_column, first_matching_label
from duetally.functions.text import (
    digits,
    folded,
    normalised_isin,
    matches_any,
    null_to_empty,
)
from duetally.operators.joins import flag_matches
from duetally.operators.membership import flag_list_membership

OVERFLOW_SEGMENT = "__overflow__"

# Creditor-supplied indicator columns in priority order, with the values that mean "in litigation".
LITIGATION_INDICATORS = {
    "is_judicial": ("1", "SIM", "TRUE", "JUDICIAL"),
    "tipo_fluxo": ("JUDICIAL",),
}


def segment_by_terms(
    column: ColumnOrName,
    terms_by_segment: Mapping[str, Sequence[str]],
    default: str,
    mode: str = "exact",
) -> Column:
    """Return the first segment with a matching literal term, ignoring case and padding."""
    normalized = folded(column)
    conditions = {
        segment: matches_any(normalized, [term.strip().upper() for term in terms], mode)
        for segment, terms in terms_by_segment.items()
    }
    return first_matching_label(conditions, default)


def split_by_value(
    df: DataFrame,
    column: str,
    row_id_col: str,
    prefix: str = "",
    max_segments: int = 100,
) -> DataFrame:
    """Assign one segment per normalized value, in order of first occurrence.

    Values beyond max_segments share an overflow segment.
    """
    normalized_df = df.withColumn("_value", null_to_empty(folded(column)))
    first_seen_df = normalized_df.groupBy("_value").agg(
        F.min(row_id_col).alias("_first")
    )
    segment_values_df = first_seen_df.orderBy("_first").limit(max_segments)
    segment = when(col("_own"), concat(lit(prefix), "_value")).otherwise(
        OVERFLOW_SEGMENT
    )
    flagged_df = flag_matches(normalized_df, segment_values_df, "_own", "_value")
    return flagged_df.withColumn("segment", segment).drop("_value", "_own")


def _portfolio_label(is_judicial: ColumnOrName) -> Column:
    return first_matching_label({"judicial": as_column(is_judicial)}, "extrajudicial")


def add_portfolio_by_list(
    df: DataFrame,
    litigation_df: DataFrame | None,
    lengths: Sequence[int] | None = DOCUMENT_DIGITS,
    document: str = "cpfcnpj_cliente",
    into: str = "carteira",
) -> DataFrame:
    """Add the portfolio: 'judicial' if the document's digits match a litigation list `documento`.

    Only documents of the given lengths are matched, or any length if `lengths` is None. Without a
    list, every row is 'extrajudicial'.
    """
    if litigation_df is None:
        return df.withColumn(into, _portfolio_label(lit(False)))
    if lengths is not None:
        litigation_df = litigation_df.filter(has_length("documento", lengths))
    flagged_df = flag_list_membership(
        df, litigation_df.select("documento"), into, digits(document)
    )
    return flagged_df.withColumn(into, _portfolio_label(into))


def find_litigation_columns(df: DataFrame) -> list[str]:
    """Return the litigation indicator columns present in the ledger, in priority order."""
    return [column for column in LITIGATION_INDICATORS if column in df.columns]


def add_portfolio_by_precedence(
    df: DataFrame, litigation_df: DataFrame | None = None, into: str = "carteira"
) -> DataFrame:
    """Add the portfolio from the highest-priority indicator column, or the list if there is none.

    One source applies to all rows: a null indicator means 'extrajudicial', with no fallback.
    """
    indicator_cols = find_litigation_columns(df)
    if not indicator_cols:
        return add_portfolio_by_list(df, litigation_df, into=into)
    return df.withColumn(
        into,
        _portfolio_label(
            normalised_isin(
                indicator_cols[0], *LITIGATION_INDICATORS[indicator_cols[0]]
            )
        ),
    )
