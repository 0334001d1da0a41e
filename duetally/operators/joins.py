"""Skew-tolerant joins between ledgers.

The lookup side is reduced to one row per key before the shuffle, and no broadcast hints are used.
Spark broadcasts a side automatically if it is small enough, and otherwise splits the skewed
partitions of the ledger side.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duetally.functions.logic import ColumnOrName


def _equi_join_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    """Build an equi-join condition with the hash of the keys as an extra leading join key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate joined on just its grouping key would keep its partitioning and prevent
    the split.
    """
    left_keys, right_keys = (
        [f"`{name}`" for name in side] for side in (left_keys, right_keys)
    )
    pairs = [
        (f"xxhash64({', '.join(left_keys)})", f"xxhash64({', '.join(right_keys)})"),
        *zip(left_keys, right_keys),
    ]
    return expr(" AND ".join(f"{left} = {right}" for left, right in pairs))


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `table` onto `rows`. Null keys never match."""
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_their_{key}" for key in keys]
    table = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    return rows.join(table, _equi_join_condition(keys, right_keys), how).drop(
        *right_keys
    )


def add_key_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    aggregates: Mapping[str, Column],
    refine: Callable[[DataFrame], DataFrame] = lambda df: df,
    how: str = "left",
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but without the partition skew.

    `refine` can filter or extend the aggregated rows first; fewer rows make the join cheaper.
    Rows are salted into 64 buckets by id. A bitmask records which salts each key uses, and its
    aggregates are replicated only to those. AQE alone is not enough: it detects skew by byte size,
    and rows that share a key compress too well. `join` is the lookup function to use.
    """
    salted_df = rows.withColumn("_salt", expr(f"int(pmod(xxhash64(`{row_id}`), 64))"))
    aggregated_df = salted_df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    exploded_salts = expr(
        "explode(filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1))"
    )
    replicated_df = (
        refine(aggregated_df).withColumn("_salt", exploded_salts).drop("_salts")
    )
    return join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Like lookup, but salted for skewed keys, at the cost of scanning the keys of `rows` twice."""
    keys = [on] if isinstance(on, str) else list(on)
    return add_key_aggregates(
        rows, keys, row_id, {}, lambda keys_df: keys_df.join(table, keys), how
    )


def _join_distinct_keys(
    rows: DataFrame,
    other: DataFrame,
    key: ColumnOrName,
    other_key: ColumnOrName | None,
    unique: bool,
    how: str,
) -> DataFrame:
    """Join `rows` to the distinct keys of `other`, adding the matched key as `_match`.

    Catalyst would push a semi or anti join below the projection that cleans the key, re-evaluating
    it for every sort comparison. An inner or left join evaluates it only once per row.
    """
    other_keys_df = other.select(key if other_key is None else other_key).toDF("_match")
    if not isinstance(key, str):
        rows, key = rows.withColumn("_key", key), "_key"
    if unique:
        return rows.join(other_keys_df, expr(f"`{key}` = _match"), how)
    return rows.join(
        other_keys_df.distinct(), _equi_join_condition([key], ["_match"]), how
    )


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    flag_col: str,
    key: ColumnOrName = "chave",
    other_key: ColumnOrName | None = None,
    unique: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`.

    Duplicate keys in `other` do not multiply rows. If its keys are known to be unique, set `unique`
    to skip the deduplication shuffle and reuse any existing partitioning by key on either side.
    The same applies to minus and intersect.
    """
    joined_df = _join_distinct_keys(rows, other, key, other_key, unique, "left")
    return joined_df.withColumn(flag_col, expr("_match IS NOT NULL")).drop(
        "_key", "_match"
    )


def minus(
    rows: DataFrame,
    other: DataFrame,
    key: ColumnOrName = "chave",
    other_key: ColumnOrName | None = None,
    unique: bool = False,
) -> DataFrame:
    """Return rows whose key does not exist in `other` (anti join), preserving duplicates."""
    joined_df = _join_distinct_keys(rows, other, key, other_key, unique, "left")
    return joined_df.filter("_match IS NULL").drop("_key", "_match")


def spread_minus(
    rows: DataFrame, other: DataFrame, row_id: str, key: str = "chave"
) -> DataFrame:
    """Like minus, but salted to handle heavily skewed keys in `rows`."""
    return add_key_aggregates(
        rows, [key], row_id, {}, lambda keys_df: minus(keys_df, other, key), "inner"
    )


def intersect(
    rows: DataFrame,
    other: DataFrame,
    key: ColumnOrName = "chave",
    other_key: ColumnOrName | None = None,
    unique: bool = False,
) -> DataFrame:
    """Return rows whose key exists in `other` (semi join), preserving duplicates."""
    return _join_distinct_keys(rows, other, key, other_key, unique, "inner").drop(
        "_key", "_match"
    )


def left_join_details(
    rows: DataFrame, details: DataFrame, on: str = "chave"
) -> DataFrame:
    """Left join `rows` to `details`, one-to-many. Unmatched rows appear once, with nulls.

    Implemented as a union of matched and unmatched rows, because Spark can split a skewed key on
    the `details` side only in an inner join.
    """
    matched_df = lookup(rows, details, on, "inner")
    return matched_df.unionByName(minus(rows, details, on), allowMissingColumns=True)
