"""Write import files and partitioned tables. Each task writes its own part files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    regexp_replace,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from duetally.functions.text import null_to_empty, unaccented
from duetally.operators.columns import named, plain_name
from duetally.sinks.layouts import Layout, layout_columns

# Quotes are doubled and nothing is trimmed, so any string round-trips unchanged.
IMPORT_DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

SEGMENT_FOLDER = "lote"


def write_import_files(
    rows: DataFrame,
    path: str,
    layout: Layout | None = None,
    split_by: str | None = None,
    byte_order_mark: bool = False,
) -> None:
    """Write rows as ';'-delimited CSV, partitioned into lote=<value> folders if split_by is set.

    A byte-order mark lets spreadsheets detect that a file is UTF-8. It is written as the first
    character of the header, so every part file has one.
    """
    (first_header, source), *rest = (
        layout or {column: column for column in rows.columns}
    ).items()
    bom = "\N{BYTE ORDER MARK}" if byte_order_mark else ""
    columns = layout_columns(rows, {bom + first_header: source, **dict(rest)})
    if split_by is None:
        writer = rows.select(columns).write
    else:
        output_df = rows.select(
            *columns, safe_folder_name(split_by).alias(SEGMENT_FOLDER)
        )
        writer = output_df.write.partitionBy(SEGMENT_FOLDER)
    writer.options(**IMPORT_DIALECT).csv(path)


def read_import_files(
    spark: SparkSession, path: str, layout: Layout, split_by: str | None = None
) -> DataFrame:
    """Read import files as strings with normalised column names, failing on a header mismatch."""
    headers = [*layout, SEGMENT_FOLDER] if split_by else [*layout]
    schema = StructType([StructField(header, StringType()) for header in headers])
    reader = spark.read.schema(schema).options(**IMPORT_DIALECT)
    raw_df = reader.csv(path, multiLine=True, enforceSchema=False)
    df = raw_df.select(
        [null_to_empty(named(header)).alias(plain_name(header)) for header in headers]
    )
    return df.withColumnRenamed(SEGMENT_FOLDER, split_by) if split_by else df


def write_table(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write all columns as Parquet, partitioned into lote=<value> folders if split_by is set."""
    if split_by is None:
        rows.write.parquet(path)
    else:
        output_df = rows.withColumn(SEGMENT_FOLDER, safe_folder_name(split_by))
        output_df.write.partitionBy(SEGMENT_FOLDER).parquet(path)


def read_written_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by write_table, even if it is empty."""
    return spark.read.schema(schema).parquet(path).drop(SEGMENT_FOLDER)


def safe_folder_name(partition_col: str) -> Column:
    """Sanitise partition values for any file system; changed ones get a hash against collisions."""
    value = null_to_empty(col(partition_col).cast("string"))
    slug = substring(regexp_replace(unaccented(value), "[^A-Za-z0-9_ -]+", "_"), 1, 80)
    slug_with_hash = concat_ws("-", slug, F.hex(xxhash64(value)))
    return when(value.rlike(r"\A[A-Za-z0-9_ -]{1,80}\z"), value).otherwise(
        slug_with_hash
    )
