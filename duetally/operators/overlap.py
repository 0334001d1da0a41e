"""Measure key overlap between tables.

Each side is a single-column DataFrame of keys, where null represents a row without a usable key.
The sides are unioned and aggregated once, which avoids a join and combines duplicates map-side.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    when,
)

from duetally.functions.money import null_to_zero
from duetally.operators.summaries import labelled

SKETCH_BITS = 16

# Each input partition yields a sketch. This many tasks merge them before the final single task.
SKETCH_MERGE_PARTITIONS = 64


def count_keys_by_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key, with a row count column named after each side."""
    keys_df = labelled(
        {i: df.toDF("key") for i, df in enumerate(sides.values())}, "side"
    )
    count_exprs = [
        count_if(col("side") == i).alias(name) for i, name in enumerate(sides)
    ]
    return keys_df.groupBy("key").agg(*count_exprs)


def find_unmatched_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct keys found on exactly one side, with `only_left` indicating which."""
    key_counts_df = count_keys_by_side({"on_left": left, "on_right": right})
    unmatched_df = key_counts_df.filter(
        "key IS NOT NULL AND least(on_left, on_right) = 0"
    )
    return unmatched_df.select("key", (col("on_left") > 0).alias("only_left"))


def overlap(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return one row counting each side's rows, distinct and unmatched keys, and shared keys."""
    in_left = isnotnull("key") & (col("on_left") > 0)
    in_right = isnotnull("key") & (col("on_right") > 0)
    return count_keys_by_side({"on_left": left, "on_right": right}).agg(
        null_to_zero(F.sum("on_left")).alias(f"{left_name}_rows"),
        null_to_zero(F.sum("on_right")).alias(f"{right_name}_rows"),
        count_if(in_left).alias(f"{left_name}_keys"),
        count_if(in_right).alias(f"{right_name}_keys"),
        count_if(in_left & in_right).alias("both_keys"),
        count_if(in_left & ~in_right).alias(f"only_{left_name}"),
        count_if(in_right & ~in_left).alias(f"only_{right_name}"),
    )


def estimated_overlap(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return one row with exact row counts and HyperLogLog estimates of distinct key counts.

    Only sketches are shuffled. Their standard error is about 0.4%. The shared key count is derived
    by inclusion-exclusion, so its error is relative to the size of the union.
    """
    is_left, key = col("is_left"), col("key")
    keys_df = labelled({True: left.toDF("key"), False: right.toDF("key")}, "is_left")
    partial_sketches_df = keys_df.groupBy(
        spark_partition_id() % SKETCH_MERGE_PARTITIONS
    ).agg(
        count_if(is_left).alias("left_rows"),
        count_if(~is_left).alias("right_rows"),
        hll_sketch_agg(when(is_left, key), SKETCH_BITS).alias("left_sketch"),
        hll_sketch_agg(when(~is_left, key), SKETCH_BITS).alias("right_sketch"),
    )
    sketches_df = partial_sketches_df.agg(
        null_to_zero(F.sum("left_rows")).alias(f"{left_name}_rows"),
        null_to_zero(F.sum("right_rows")).alias(f"{right_name}_rows"),
        hll_union_agg("left_sketch").alias("left_sketch"),
        hll_union_agg("right_sketch").alias("right_sketch"),
    )
    left_keys, right_keys = map(hll_sketch_estimate, ("left_sketch", "right_sketch"))
    union_keys = hll_sketch_estimate(hll_union("left_sketch", "right_sketch"))
    shared_keys = least(left_keys + right_keys - union_keys, left_keys, right_keys)
    return sketches_df.select(
        f"{left_name}_rows",
        f"{right_name}_rows",
        left_keys.alias(f"{left_name}_keys"),
        right_keys.alias(f"{right_name}_keys"),
        union_keys.alias("union_keys"),
        greatest(shared_keys, lit(0)).alias("both_keys"),
    )
