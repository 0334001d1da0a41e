"""Document schema conventions and materialisation helpers shared by all corpus operators.

A document table has an integer doc_id and a text column. Either may be null, rows may be
duplicated, and other columns may have any name.
"""

import json
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from duetally.operators.membership import flag_list_membership
from duetally.session import PLAN_SETTINGS, borrowed_settings, materialised

# Narrow numeric tables are broadcast up to this many rows, and shuffled beyond it.
MAX_BROADCAST_ROWS = 1 << 20

STEP_SETTINGS = PLAN_SETTINGS | {
    # Once a step is materialised, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each are held in memory, off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lower case, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_key() -> Column:
    """Build a non-null row key that distinguishes different texts with the same doc_id."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept`, with all columns, deduplicated by row key.

    keep_flags has a row_key and `kept` for every document. Only dropped or duplicated keys are
    looked up, by broadcast or else through a Bloom filter, so the other texts are not shuffled.
    Copies of a row are deduplicated within each task first, however many there are.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        expr("any(kept) AS kept"), expr("count(*) AS n")
    )
    lookup_keys = stored(key_stats.filter("NOT kept OR n > 1"))
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    kept_docs = flag_list_membership(
        keyed_docs, lookup_keys.select("row_key"), "listed", "row_key"
    ).filter("NOT listed")
    duplicate_keys = lookup_keys.filter("kept").select("row_key")
    if not duplicate_keys.isEmpty():
        duplicates = flag_list_membership(
            keyed_docs, duplicate_keys, "listed", "row_key"
        ).filter("listed")
        kept_docs = kept_docs.unionByName(duplicates.dropDuplicates(["row_key"]))
    return kept_docs.select("row.*")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if row_count is within MAX_BROADCAST_ROWS."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a small lookup table of lists and dicts to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with borrowed_settings(df.sparkSession, STEP_SETTINGS):
        return materialised(df)
