"""Aggregation and reshaping helpers for reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, min_by, struct

from duetally.functions.logic import ColumnOrName, as_column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a label column with each one's mapping key."""
    return union_by_name(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def explode_records(*records: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    return inline(array(*[struct(*alias_columns(record)) for record in records]))


def aggregate_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Compute total and per-dimension aggregates in one pass, one row per dimension and item."""
    groupings = [
        {"dimension": lit(name), "item": as_column(column).cast("string")}
        for name, column in {"total": lit("total"), **dimensions}.items()
    ]
    exploded_df = df.select("*", explode_records(*groupings))
    return exploded_df.groupBy("dimension", "item").agg(*alias_columns(aggregates))


def first_value(df: DataFrame, column: str, row_id_col: str = "row_id") -> DataFrame:
    """Return one row with the column's value at the lowest row id, or null for empty input."""
    return df.agg(min_by(column, row_id_col).alias(column))
