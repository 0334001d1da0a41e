"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

A text's key is a 64-bit hash, and a bucket covers the range of keys that share a prefix. The
directory maps prefixes to buckets, and doubles whenever an overfull bucket's local depth equals the
global depth. Each task owns a range of buckets. Distinct texts with the same key are chained and
compared byte for byte, so a hash collision never merges two texts.

Copies of one text cannot be split by any prefix. Their bucket gets overflow pages, each assigned
its own partition, and one row per page and text feeds a cross-page aggregation. Only DataFrame
operations are used, and the directory and pages are Parquet tables in the scratch folder.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from duetally.llm.documents import (
    MAX_BROADCAST_ROWS,
    ascii_lower,
    broadcast_if_small,
    row_key,
    get_shuffle_partitions,
    stored,
    filter_kept_documents,
    sanitise_text,
)
from duetally.operators.joins import lookup, add_key_aggregates

# Maximum global depth: four million buckets, or 256 TB before any needs a second page.
MAX_DEPTH = 22
MAX_PAGE_BYTES = 64 << 20
MIN_PAGE_BYTES = 64 << 10
PAGES_PER_TASK = 4
ROW_OVERHEAD_BYTES = 64

_PAGE_KEYS = ["owner", "bucket", "page"]
_CHAIN_LINK_KEYS = [*_PAGE_KEYS, "key", "link"]


def find_exact_duplicates(
    docs: DataFrame, page_bytes: int | None = None, key_bits: int = 64
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for each input row.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty.
    Exactly one row per duplicate group is kept, the one with the largest doc_id, even if that row
    is repeated. A null doc_id ranks lowest. Texts of any length are compared in full. Other columns
    are ignored. Empty input gives empty output.

    page_bytes is the bucket capacity, by default sized for a few buckets per task and capped at
    64 MB. Reducing key_bits lengthens the collision chains but never changes the result.
    """
    normalised = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        ascii_lower(sanitise_text()).cast("binary").alias("content"),
    )
    unused_bits = 64 - key_bits
    hash_key = shiftleft(shiftright(xxhash64("content"), unused_bits), unused_bits)
    normalised = normalised.withColumn("key", hash_key)
    pages = stored(
        _deduplicate_within_pages(
            build_directory(normalised, page_bytes).route(normalised)
        )
    )
    return (
        pages.filter("NOT overflows")
        .drop("content")
        .unionByName(_deduplicate_across_pages(pages.filter("overflows")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that find_exact_duplicates keeps, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


@dataclass(frozen=True)
class HashDirectory:
    """A directory of 2 ** depth slots, each holding a bucket, its local_depth and its page count."""

    depth: int
    slots: DataFrame

    def route(self, df: DataFrame) -> DataFrame:
        """Repartition rows by bucket and page, and flag those whose bucket overflows.

        Partitions (`owner`) cover equal key ranges, and overflow pages go to subsequent partitions.
        """
        n_slots = 1 << self.depth
        n_partitions = max(
            min(get_shuffle_partitions(df), n_slots), n_slots // (4 * PAGES_PER_TASK)
        )
        slots = broadcast_if_small(
            self.slots.select("slot", "bucket", "pages"), n_slots
        )
        with_slot = df.withColumn(
            "slot", shiftright(_max_depth_prefix(), MAX_DEPTH - self.depth)
        )
        with_page = with_slot.join(slots, "slot").select(
            *df.columns,
            "bucket",
            pmod(xxhash64("row_key"), "pages").alias("page"),
            (col("pages") > 1).alias("overflows"),
        )
        partition_id = expr(
            f"int((bucket * {n_partitions} div {n_slots} + page) % {n_partitions})"
        )
        return with_page.withColumn("owner", partition_id).repartitionById(
            n_partitions, "owner"
        )


def build_directory(df: DataFrame, page_bytes: int | None = None) -> HashDirectory:
    """Split buckets, doubling the directory as needed, until the rows' keys and content fit.

    The input is scanned once to sum the bytes per maximum-depth prefix. The directory starts at the
    minimum depth that the total size requires. When deciding whether to split, a single prefix
    counts as at most half a page, because splitting could not make it smaller.
    """
    row_bytes = octet_length("content").cast("long") + ROW_OVERHEAD_BYTES
    prefix_sizes = stored(
        df.groupBy(_max_depth_prefix().alias("cell")).agg(
            F.sum(row_bytes).alias("bytes")
        )
    )
    total_bytes = prefix_sizes.agg(F.sum("bytes")).first()[0] or 0
    target_page_bytes = total_bytes // (PAGES_PER_TASK * get_shuffle_partitions(df))
    page_bytes = page_bytes or min(
        max(target_page_bytes, MIN_PAGE_BYTES), MAX_PAGE_BYTES
    )

    depth = min((total_bytes // page_bytes // 2).bit_length(), MAX_DEPTH)
    slots = df.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth"
    )
    while True:
        slots = stored(_with_bucket_sizes(slots, depth, prefix_sizes, page_bytes))
        max_overfull_depth = (
            slots.filter("overfull").agg(F.max("local_depth")).first()[0]
        )
        if max_overfull_depth is None:
            return HashDirectory(depth, slots)
        if max_overfull_depth == depth:
            slots = slots.withColumn(
                "slot", expr("explode(array(2 * slot, 2 * slot + 1))")
            )
            depth += 1
        slots = slots.selectExpr("slot", "local_depth + int(overfull) AS local_depth")


def _max_depth_prefix() -> Column:
    """Return the top MAX_DEPTH bits of the hash key."""
    return shiftrightunsigned("key", 64 - MAX_DEPTH)


def _with_bucket_sizes(
    slots: DataFrame, depth: int, prefix_sizes: DataFrame, page_bytes: int
) -> DataFrame:
    """Add each slot's bucket ID (the bucket's first slot), page count and `overfull` flag."""
    slot_sizes = prefix_sizes.groupBy(
        shiftright("cell", MAX_DEPTH - depth).alias("slot")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.sum(least("bytes", lit(page_bytes // 2))).alias("divisible"),
    )
    bucket_id = expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    bucket_window = Window.partitionBy("bucket")
    sized_slots = (
        slots.join(slot_sizes, "slot", "left").fillna(0).withColumn("bucket", bucket_id)
    )
    return sized_slots.select(
        "slot",
        "bucket",
        "local_depth",
        greatest(ceil(F.sum("bytes").over(bucket_window) / page_bytes), lit(1)).alias(
            "pages"
        ),
        (F.sum("divisible").over(bucket_window) > page_bytes).alias("overfull"),
    ).coalesce(1 + (1 << depth) // MAX_BROADCAST_ROWS)


def _deduplicate_within_pages(partitioned: DataFrame) -> DataFrame:
    """Number each key's distinct contents within a page (`link`) and flag one row of each as kept.

    Content is retained only on a group's first row, and only if another page may also contain it.
    """
    keep_order = desc("doc_id"), desc("row_key")
    key_window = Window.partitionBy(*_PAGE_KEYS, "key").orderBy("content", *keep_order)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_kept = col("kept")
    group_window = Window.partitionBy(*_CHAIN_LINK_KEYS)
    return (
        partitioned.withColumn(
            "kept", ~col("content").eqNullSafe(lag("content").over(key_window))
        )
        .withColumn("link", count_if(is_kept).over(running_window))
        .withColumn("text_sha256", when(is_kept, sha2("content", 256)))
        .withColumn("content", when(is_kept & col("overflows"), col("content")))
        .withColumns(
            {
                "keep_id": F.max("doc_id").over(group_window),
                "group_size": count("*").over(group_window),
                "text_sha256": F.max("text_sha256").over(group_window),
            }
        )
    )


def _deduplicate_across_pages(overflow_rows: DataFrame) -> DataFrame:
    """Merge duplicate groups that have identical content in different pages of a bucket."""
    aggregates = {
        "winner": F.max(struct("doc_id", "row_key", "page")),
        "rows": F.sum("group_size"),
    }
    groups = add_key_aggregates(
        overflow_rows.filter("kept"), ["key", "content"], "page", aggregates
    ).select(
        *_CHAIN_LINK_KEYS,
        col("winner.doc_id").alias("keep_id"),
        col("rows").alias("group_size"),
        expr("page = winner.page AS link_wins"),
    )
    merged = lookup(
        overflow_rows.drop("content", "keep_id", "group_size"),
        groups,
        _CHAIN_LINK_KEYS,
        "inner",
    )
    return merged.withColumn("kept", col("kept") & col("link_wins")).drop("link_wins")
