"""Check ledger rows against a debtor list of any size without shuffling the full ledger.

Few debtors appear on any list. When a list is too large to broadcast, its Bloom filter (1.5 bytes
per entry) is broadcast instead. Rows that the filter rejects are not shuffled. Only true matches
and false positives (about 1% of non-matches) are joined to the list, so the result stays exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    xxhash64,
)

from duetally.functions.logic import ColumnOrName, as_column, holds
from duetally.operators.columns import named
from duetally.operators.joins import flag_matches, lookup
from duetally.session import (
    materialised,
    exceeds_broadcast_threshold,
    materialize_for_size_stats,
)

BITS_PER_ENTRY = 12
MAX_FILTER_BYTES = 128 << 20

# Bits set per entry, all in one 64-bit word (Putze, Sanders and Singler, 2007).
_NUM_HASHES = 5
_WORDS_PER_ROW = 64


class BloomFilteredList:
    """A deduplicated, materialized single-column list of strings with a size-capped Bloom filter.

    If the list needs more than max_bytes, the only effect is a higher false positive rate.
    """

    def __init__(self, entries: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        self.entries = materialised(entries.toDF("entry").dropna().distinct())
        target_bytes = self.entries.count() * BITS_PER_ENTRY // 8
        self._words = max(min(target_bytes, max_bytes) // 8, 1)
        bitmaps_df = (
            self._located(self.entries, col("entry"))
            .groupBy("_filter_row", "_word")
            .agg(bit_or("_bits").alias("_bits"))
            .groupBy("_filter_row")
            .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("bits"))
        )
        words = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), n -> coalesce(bits[n], 0)) AS _words"
        self._filter = bitmaps_df.selectExpr("_filter_row", words)

    def sifted(self, rows: DataFrame, key: ColumnOrName, flag_col: str) -> DataFrame:
        """Probe the Bloom filter and add a flag that is false only for keys not in the list."""
        probed_df = self._located(rows, key).join(
            broadcast(self._filter), "_filter_row", "left"
        )
        might_contain = holds(expr("(_words[_word] & _bits) = _bits"))
        flagged_df = probed_df.withColumn(flag_col, might_contain)
        return flagged_df.drop("_filter_row", "_word", "_bits", "_words")

    def flagged(self, rows: DataFrame, key: ColumnOrName, flag_col: str) -> DataFrame:
        """Add an exact membership flag for each row's key. Scans the input twice."""
        probed_df = self.sifted(rows, key, flag_col)
        verified_df = flag_matches(
            probed_df.filter(col(flag_col)), self.entries, flag_col, key, "entry", True
        )
        return verified_df.unionByName(
            probed_df.filter(~col(flag_col)).withColumn(flag_col, lit(False))
        )

    def _located(self, rows: DataFrame, key: ColumnOrName) -> DataFrame:
        """Add each key's Bloom filter row, word index and bit mask."""
        bit_exprs = (
            f"shiftleft(1L, shiftright(hash(_hash), {6 * i}) & 63)"
            for i in range(_NUM_HASHES)
        )
        word_index = f"int(pmod(_hash, {self._words}))"
        position_cols = {
            "_filter_row": expr(f"{word_index} div {_WORDS_PER_ROW}"),
            "_word": expr(f"{word_index} % {_WORDS_PER_ROW}"),
            "_bits": expr(" | ".join(bit_exprs)),
        }
        hashed_df = rows.withColumn("_hash", xxhash64(as_column(key).cast("string")))
        return hashed_df.withColumns(position_cols).drop("_hash")


def flag_list_membership(
    rows: DataFrame, entries: DataFrame, flag_col: str, key: ColumnOrName
) -> DataFrame:
    """Flag rows whose key appears in a single-column list of strings.

    A list that Spark estimates to be small is joined directly, and therefore broadcast. Otherwise
    it is materialized to get its actual size, and a Bloom filter is used if it is still too large.
    """
    if not exceeds_broadcast_threshold(entries):
        return flag_matches(rows, entries, flag_col, key, entries.columns[0])
    bloom_list = BloomFilteredList(entries)
    if exceeds_broadcast_threshold(bloom_list.entries):
        return bloom_list.flagged(rows, key, flag_col)
    return flag_matches(rows, bloom_list.entries, flag_col, key, "entry", unique=True)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'inner' join with a low match rate, shuffling only candidate matches."""
    join_keys = [on] if isinstance(on, str) else list(on)
    table = materialize_for_size_stats(table)
    if not exceeds_broadcast_threshold(table):
        return lookup(rows, table, join_keys, how)
    key_hash = xxhash64(*map(named, join_keys)).cast("string")
    probed_df = BloomFilteredList(table.select(key_hash)).sifted(
        rows, key_hash, "_may_match"
    )
    joined_df = lookup(probed_df.filter("_may_match"), table, join_keys, how)
    if how != "inner":
        joined_df = joined_df.unionByName(
            probed_df.filter("NOT _may_match"), allowMissingColumns=True
        )
    return joined_df.drop("_may_match")


def filter_with_key_pruning(
    choose: Callable[..., DataFrame],
    rows: DataFrame,
    other_df: DataFrame,
    key: str = "chave",
) -> DataFrame:
    """Apply a highly selective minus or intersect to wide rows. `other_df` must be unique by key.

    If its keys are too large to broadcast, they are joined to just the key column of `rows`, and
    the full rows are then fetched for the remaining keys. In that case the input is scanned twice.
    """
    if not exceeds_broadcast_threshold(other_df.select(key)):
        return choose(rows, other_df, key, unique=True)
    # Wrap the key in a struct for a null-safe join, so rows with null keys are fetched too.
    null_safe_key = struct(key).alias("_chosen")
    selected_keys_df = (
        choose(rows.select(key), other_df, key, unique=True)
        .distinct()
        .select(null_safe_key)
    )
    return sparse_lookup(
        rows.select("*", null_safe_key), selected_keys_df, "_chosen", "inner"
    ).drop("_chosen")
