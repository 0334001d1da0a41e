"""Read plain or zipped CSV files from rows of file_name and binary content.

Reading takes two steps. unpack_files splits files into blocks of records, each with its member's
header. The caller validates headers and resolves column positions with ordinary column expressions,
once per block, and read_records extracts the requested fields. A compressed member can be
decompressed by only one task, but its blocks are distributed across many.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from duetally.functions.logic import ColumnOrName
from duetally.functions.text import matches_any, single_spaced, unaccented
from duetally.sources import unpacking, zip_cipher
from duetally.sources.text_lines import split_delimited
from duetally.sources.unpacking import MemberSelector, Dialect

cloudpickle.register_pickle_by_value(unpacking)
cloudpickle.register_pickle_by_value(zip_cipher)

DEFAULT_DIALECT = Dialect()


def has_extension(name: ColumnOrName, *extensions: str) -> Column:
    """Check whether the lower-cased name ends in a given lower-case extension; false for null."""
    return matches_any(lower(name), extensions, "suffix")


def filter_files_by_name(
    files_df: DataFrame, prefix: str, *extensions: str
) -> DataFrame:
    """Filter files by name prefix and extension, ignoring case. Pass both in lower case."""
    is_match = lower("file_name").startswith(prefix) & has_extension(
        "file_name", *extensions
    )
    return files_df.where(is_match)


def unpack_files(
    files_df: DataFrame,
    passthrough_cols: Sequence[str],
    choose: MemberSelector,
    dialect: Dialect = DEFAULT_DIALECT,
    with_records: bool = True,
) -> DataFrame:
    """Return each block's passthrough columns, member, problem, header, first_no and records.

    Each selected member has exactly one block whose first_no is 0, as does a file that is corrupt,
    null or has no selected member. If problem is set, the header is null and there are no records.
    """
    is_zip = has_extension("file_name", ".zip")
    input_df = files_df.select(*passthrough_cols, "content", is_zip.alias("zipped"))
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    # A scan of many files is already partitioned by size, but a few files may hold a whole mailbox.
    if len(files_df.inputFiles()) < parallelism:
        input_df = input_df.repartition(parallelism, *passthrough_cols)
    schema = StructType(
        [
            *input_df.schema[: len(passthrough_cols)],
            *from_arrow_schema(unpacking.BLOCK_SCHEMA),
        ]
    )
    unpack = partial(
        unpacking.block_batches,
        choose=choose,
        dialect=dialect,
        with_records=with_records,
    )
    return input_df.mapInArrow(unpack, schema).hint("rebalance")


def members(blocks_df: DataFrame) -> DataFrame:
    """Return one row per selected member, or per file that has none."""
    return blocks_df.where("first_no = 0").drop("first_no", "records")


def header_fields() -> Column:
    """Split a block's header into field names; null if its problem column is set."""
    return split_delimited(col("header"), col("separator"))


def position_of(names: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the first header name matching the predicate, or 0 if none."""
    return array_position(transform(names, predicate), True).cast("int")


def header_name(header: ColumnOrName) -> Column:
    """Normalise a header for matching: upper case, no accents, and '*', '/' and '_' as spaces."""
    return upper(single_spaced(translate(unaccented(header), "*/_", "   ")))


def positions_by_name(field_aliases: Iterable[Sequence[str]]) -> Column:
    """Return the header position of each field, given the accepted header names for each."""
    alias_arrays = array(*[array(*map(lit, names)) for names in field_aliases])
    # Bind the normalised names through a one-element array so they are evaluated once per header.
    return flatten(
        transform(
            array(transform(header_fields(), header_name)),
            lambda names: transform(
                alias_arrays,
                lambda aliases: position_of(
                    names, lambda name: array_contains(aliases, name)
                ),
            ),
        )
    )


def record_count() -> Column:
    """Build an aggregate counting the non-header records in one readable member's blocks."""
    return greatest(F.sum(size("records")) - 1, lit(0))


def explode_raw_records(
    blocks_df: DataFrame, passthrough_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the passthrough columns with each unparsed `record` and its record_no (header is 0).

    An empty block yields one row in which both are null, so its file still appears in counts.
    """
    explode_expr = posexplode_outer("records").alias("record_no", "record")
    records_df = blocks_df.select(*passthrough_cols, "first_no", "records").select(
        "*", explode_expr
    )
    numbered_df = records_df.withColumn("record_no", expr("first_no + record_no"))
    return numbered_df.drop("first_no", "records")


def read_records(
    blocks_df: DataFrame,
    positions: Column,
    passthrough_cols: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Return the passthrough columns, 1-based record_no and named fields at the given positions.

    A field is null if its position is 0 or out of range, and null positions skip a block. Every
    member also yields a row with null record_no and fields, so that it appears in counts.
    """
    df = blocks_df.withColumn("_at", positions)
    df = df.withColumn("records", when(isnotnull("_at"), col("records")))
    is_data = col("record_no") > 0
    parsed_df = explode_raw_records(df, [*passthrough_cols, "_at", "separator"]).select(
        *passthrough_cols,
        "_at",
        when(is_data, col("record_no")).alias("record_no"),
        when(is_data, split_delimited(col("record"), col("separator"))).alias(
            "_fields"
        ),
    )
    values = [
        get("_fields", get("_at", i) - 1).alias(name) for i, name in enumerate(fields)
    ]
    return parsed_df.select(*passthrough_cols, "record_no", *values)
