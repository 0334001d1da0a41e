"""Deduplicate rows by key, or flag the duplicates.

All operators use aggregations with map-side combining. Unlike a window partitioned by the key, this
never sends all the rows of a key to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from duetally.functions.logic import ColumnOrName, holds
from duetally.operators.columns import named
from duetally.operators.joins import add_key_aggregates
from duetally.operators.membership import sparse_lookup


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first row in sort order (nulls first), plus aggregates over all its rows.

    Rows that tie on `order_by` must be identical.
    """
    return _select_one_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Like first_per_key, but return the last row, so non-null sort values take precedence."""
    return _select_one_per_key(max_by, df, keys, order_by, aggregates)


def _select_one_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [named(c) for c in df.columns if c not in keys and c not in aggregates]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return aggregated_df.select(*keys, "_row.*", *aggregates)


def descending_id_key(row_id: ColumnOrName) -> Column:
    """Return a sort key that reverses id order, so last_per_key breaks ties by the lowest id."""
    return bitwise_not(row_id)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicate key, with its row count in `copies`."""
    return df.groupBy(key).agg(count("*").alias("copies")).filter("copies > 1")


def add_duplicate_counts(
    df: DataFrame,
    key: str,
    row_id: str,
    among: Column | None = None,
    how: str = "left",
    **aggregates: Column,
) -> DataFrame:
    """Add the row count (`copies`) and any extra aggregates to the rows of each duplicate key.

    Only rows matching `among` are counted. Rows with non-duplicate keys get nulls, or are dropped
    if `how` is 'inner'. For those rows, only the keys are shuffled.
    """
    count_aggregate = {"copies": count("*") if among is None else count_if(among)}
    all_aggregates = count_aggregate | aggregates
    return add_key_aggregates(
        df,
        [key],
        row_id,
        all_aggregates,
        lambda counts_df: counts_df.filter("copies > 1"),
        how,
        sparse_lookup,
    )


def flag_all_duplicates(
    df: DataFrame, key: str, row_id: str, flag_col: str, among: Column | None = None
) -> DataFrame:
    """Flag every row with a duplicate key, considering only rows matching `among` if given."""
    is_duplicate = (
        isnotnull("copies") if among is None else holds(among) & isnotnull("copies")
    )
    return (
        add_duplicate_counts(df, key, row_id, among)
        .withColumn(flag_col, is_duplicate)
        .drop("copies")
    )


def flag_duplicates_after_first(
    df: DataFrame, key: str, row_id: str, flag_col: str, among: Column
) -> DataFrame:
    """Flag the rows matching `among`, except the one with the lowest id for each key."""
    eligible_id = when(among, col(row_id))
    counted_df = add_duplicate_counts(df, key, row_id, among, _first=F.min(eligible_id))
    return counted_df.withColumn(flag_col, holds(eligible_id > col("_first"))).drop(
        "copies", "_first"
    )
