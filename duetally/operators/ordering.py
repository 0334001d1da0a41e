"""Exact ranks and medians that never sort a whole group in one task."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftleft,
    timestamp_diff,
)

from duetally.functions.logic import ColumnOrName
from duetally.operators.joins import lookup
from duetally.session import materialised

HISTOGRAM_BINS = 8192


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    ranges: int | None = None,
    ties: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add a 1-based row number per key, ordered by the numeric `order_col` and then by `ties`.

    Rows are split into quantile buckets of roughly equal size, one per shuffle partition by
    default. They are numbered within each key and bucket, then offset by the key's row count in
    earlier buckets. The input is scanned three times, so cache it if it is expensive to compute.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / ranges for i in range(1, ranges + 1)]
    boundaries = sorted(
        set(df.approxQuantile(order_col, probabilities, 0.25 / ranges))
    ) or [0.0]
    bucketed_df = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol="_range",
    ).transform(df)

    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        bucketed_df.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", (cumulative_count - col("count")).alias("_offset"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(order_col, *ties)
    )
    joined_df = lookup(bucketed_df, offsets_df, [*keys, "_range"])
    return joined_df.withColumn(output_col, col("_offset") + bucket_row_number).drop(
        "_range", "_offset"
    )


def add_row_ids_by_recency(
    df: DataFrame,
    arrival_col: str,
    batch_id_col: str,
    sequence_col: str,
    part_cols: Sequence[str] = (),
) -> DataFrame:
    """Prepend a deterministic row_id to stored rows, ascending from the latest batch.

    Batches are ordered by arrival time and then id, both descending. Within a batch, rows are
    ordered by part (e.g. page) and their 32-bit sequence number. Only one row per part is ranked.
    """
    part_keys = [batch_id_col, *part_cols]
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    age = timestamp_diff("MICROSECOND", arrival_col, epoch).alias("_age")
    parts_df = materialised(df.select(*part_keys, age).distinct())
    ranked_df = add_row_number(
        parts_df, [], "_age", "_rank", ties=[desc(batch_id_col), *part_cols]
    )
    row_id = shiftleft("_rank", 32) + col(sequence_col)
    return lookup(df, ranked_df, part_keys).select(row_id.alias("row_id"), *df.columns)


def exact_median(
    frequency_df: DataFrame, amount_col: str, count_col: str, bins: int = HISTOGRAM_BINS
) -> Decimal | None:
    """Return the exact median of amounts weighted by `count_col`, or None if there are none.

    Spark's built-in median holds all distinct values in one task. Instead, each pass here builds a
    histogram of cents with at most `bins` bins and narrows the search to the bin containing the
    median, so five passes cover any decimal(18,2).
    """
    cents_df = frequency_df.select(
        (col(amount_col) * 100).cast("long").alias("cents"), count_col
    ).dropna()
    agg_exprs = (
        F.sum(count_col).alias("size"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )
    total_count, low, high = cents_df.agg(*agg_exprs).first()
    if not total_count:
        return None
    lower_rank = (total_count + 1) // 2
    upper_rank = total_count // 2 + 1
    while low < high:
        bin_index = expr(f"(cents - ({low})) div {(high - low) // bins + 1}")
        in_range_df = cents_df.filter(col("cents").between(low, high))
        histogram = sorted(in_range_df.groupBy(bin_index).agg(*agg_exprs).collect())
        offsets = list(accumulate((row.size for row in histogram), initial=0))
        lower_bin = bisect_left(offsets, lower_rank) - 1
        upper_bin = bisect_left(offsets, upper_rank) - 1
        if lower_bin != upper_bin:
            return Decimal(histogram[lower_bin].high + histogram[upper_bin].low) / 200
        low = histogram[lower_bin].low
        high = histogram[lower_bin].high
        lower_rank = lower_rank - offsets[lower_bin]
        upper_rank = upper_rank - offsets[lower_bin]
    return Decimal(low) / 100
