"""Read ledgers stored in a folder as CSV or ZIP files.

Ledgers are returned as string columns with normalized names and a row_id that increases in file
order, so deduplication keeps the same first row per key however the files are split across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    expr,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from duetally.errors import MissingInputError
from duetally.functions.text import or_null
from duetally.operators.columns import are_synonyms, make_unique_column_names
from duetally.operators.joins import lookup
from duetally.session import materialised
from duetally.sources import archives, large_csv
from duetally.sources.archives import DEFAULT_DIALECT
from duetally.sources.unpacking import Dialect, first_csv

AUTO_SEPARATOR_DIALECT = Dialect(separator=None)

# Archives with more distinct headers than this are assumed not to belong to a single ledger.
MAX_LAYOUTS = 1000

# Above this size, reading a CSV file in parallel is worth the extra scan it requires.
WHOLE_CSV_BYTES = 64 << 20


def read_folder(spark: SparkSession, path: str, load_large: bool = True) -> DataFrame:
    """Read the files in a folder or glob pattern as attachments; see skip_large_file_contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return as_attachments(files if load_large else skip_large_file_contents(files))


def skip_large_file_contents(
    files: DataFrame, max_csv_bytes: int = WHOLE_CSV_BYTES
) -> DataFrame:
    """Flag large files in a binaryFile scan or stream as `_large` and skip reading their content.

    Content is null for CSV files above max_csv_bytes and any file too big for a single Spark value.
    """
    max_bytes = int(
        files.sparkSession.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    is_csv = archives.has_extension("_metadata.file_name", ".csv")
    # Metadata-only predicates are pushed down to the file listing, before any file is opened.
    is_large = col("_metadata.file_size") > when(
        is_csv, min(max_csv_bytes, max_bytes)
    ).otherwise(max_bytes)
    flagged_df = files.withColumn("_large", is_large)
    large_df = flagged_df.filter("_large").withColumn(
        "content", lit(None).cast("binary")
    )
    return flagged_df.filter("NOT _large").unionByName(large_df)


def as_attachments(files: DataFrame, id_pattern: str | None = None) -> DataFrame:
    """Map binary files to the mail_files schema, plus path and size_bytes.

    attachment_id is the number captured from the path by the first group of id_pattern, falling
    back to a hash of the path. The sender is the parent folder name; the subject is the file name.
    """
    file_name = substring_index("path", "/", -1)
    attachment_id = xxhash64("path")
    if id_pattern:
        attachment_id = coalesce(
            regexp_extract("path", id_pattern, 1).try_cast("bigint"), attachment_id
        )
    attachments = files.select(
        attachment_id.alias("attachment_id"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        element_at(split("path", "/"), -2).alias("sender"),
        file_name.alias("subject"),
        file_name.alias("file_name"),
        "*",
    )
    return attachments.drop("modificationTime").withColumnRenamed(
        "length", "size_bytes"
    )


def newest_file(spark: SparkSession, pattern: str) -> str:
    """Return the path of the most recently modified file in a folder or glob pattern."""
    files = read_folder(spark, pattern)
    path = files.agg(max_by("path", struct("received_at", "path"))).first()[0]
    if path is None:
        raise MissingInputError(f"no file matches {pattern}")
    return path


def read_document_sheets(
    spark: SparkSession, path: str, dialect: Dialect = AUTO_SEPARATOR_DIALECT
) -> DataFrame:
    """Read document numbers from a folder of manually maintained CSVs, as arquivo and documento.

    Each file has its own header and separator. The first column whose name contains CPF, CNPJ or
    DOCUMENTO is read. A file without one fails the read, as skipping it would unblock its debtors.
    """
    csv_files = archives.filter_files_by_name(read_folder(spark, path), "", ".csv")
    blocks = archives.unpack_files(csv_files, ["path", "file_name"], first_csv, dialect)
    position = archives.position_of(
        archives.header_fields(), lambda name: name.rlike("(?i)CPF|CNPJ|DOCUMENTO")
    )
    missing_column_error = raise_error(
        concat(lit("no readable document column in "), "path")
    )
    positions = array(when(position > 0, position).otherwise(missing_column_error))
    records = archives.read_records(blocks, positions, ["file_name"], ["documento"])
    return records.filter("record_no IS NOT NULL").selectExpr(
        "file_name AS arquivo", "documento"
    )


def read_ledger_files(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    multiline: bool = True,
) -> DataFrame:
    """Read a ledger from a file, folder or glob pattern: ZIP archives if it ends in .zip, else CSV.

    An existing row_id column is preserved. See read_csv_records for multiline.
    """
    if path.lower().endswith(".zip"):
        df = _read_archives(spark, path, dialect)
    else:
        df = read_csv_records(spark, path, dialect, multiline)
    row_number_col = df.columns[0]
    if "row_id" in df.columns:
        return df.withColumn("row_id", col("row_id").cast("bigint")).drop(
            row_number_col
        )
    return df.withColumnRenamed(row_number_col, "row_id")


def read_csv_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    multiline: bool = True,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read CSV records with a leading 1-based record_no, materialised in scratch space by default.

    Large files are read in parallel. Set multiline to False to save a scan if no field contains a
    line break. Otherwise each UTF-16 file is read by one task, as the encoding is not splittable.
    """
    if multiline and large_csv.can_split(dialect):
        return large_csv.read_large_csv(spark, path, dialect, store or materialised)
    df = spark.read.csv(
        path,
        sep=dialect.separator,
        encoding=dialect.encoding.removesuffix("-sig"),
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
    )
    indexed_df = df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_block": col("_metadata.file_block_start"),
            "_serial": monotonically_increasing_id(),
        }
    )
    columns = [
        *make_unique_column_names(df.columns, taken=["record_no"]),
        "_file",
        "_block",
        "_serial",
    ]
    records = _add_row_numbers(
        indexed_df.toDF(*columns), ["_file", "_block"], "record_no"
    )
    return store(records) if store else records


def _read_archives(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read each archive's first CSV member, merging schemas; fail if it is missing or unreadable."""
    files = archives.filter_files_by_name(read_folder(spark, path), "", ".zip")
    files = files.withColumnRenamed("path", "_file")
    blocks = materialised(
        archives.unpack_files(files, ["_file", "received_at"], first_csv, dialect)
    )
    layouts = (
        archives.members(blocks)
        .groupBy("header", archives.header_fields().alias("fields"))
        .agg(F.max("received_at").alias("newest"), F.min("_file").alias("example"))
        .orderBy(desc("newest"), "example")
        .take(MAX_LAYOUTS + 1)
    )
    if not 0 < len(layouts) <= MAX_LAYOUTS:
        raise MissingInputError(
            f"{path} must match archives with 1 to {MAX_LAYOUTS} headers"
        )
    if unreadable_paths := [
        layout.example for layout in layouts if layout.header is None
    ]:
        raise MissingInputError(f"no readable CSV member in {unreadable_paths[0]}")
    columns, positions = _merge_layouts(
        [make_unique_column_names(layout.fields) for layout in layouts]
    )
    positions_by_header = map_from_arrays(
        lit([layout.header for layout in layouts]), lit(positions)
    )
    records = archives.read_records(
        blocks, positions_by_header[col("header")], ["_file"], columns
    )
    value_cols = [or_null(name).alias(name) for name in columns]
    indexed_df = records.select(*value_cols, "_file", col("record_no").alias("_serial"))
    return _add_row_numbers(
        indexed_df.filter("_serial IS NOT NULL"), ["_file"], "_number"
    )


def _merge_layouts(
    layouts: Sequence[Sequence[str]],
) -> tuple[list[str], list[list[int]]]:
    """Return the merged column names and their 1-based positions in each layout (0 if absent).

    A new name maps to a synonymous column from an earlier layout if the current layout lacks it.
    """
    columns, layout_positions = [], []
    for layout in layouts:
        positions = {}
        for position, name in enumerate(layout, 1):
            if name not in columns:
                candidates = (
                    column for column in columns if column not in (*layout, *positions)
                )
                name = next(
                    (column for column in candidates if are_synonyms(name, column)),
                    name,
                )
            positions[name] = position
        columns += [name for name in positions if name not in columns]
        layout_positions.append(positions)
    return columns, [
        [positions.get(name, 0) for name in columns] for positions in layout_positions
    ]


def _add_row_numbers(
    df: DataFrame, split_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers, given a _serial that is consecutive in each ordered split.

    The parsed rows are materialised first, so reusing the ledger does not re-read the files. The
    window processes only one row per file or file split.
    """
    df = materialised(df)
    split_stats = df.groupBy(*split_keys).agg(
        F.max("_serial").alias("last"), count("*").alias("size")
    )
    offset = F.sum("size").over(Window.orderBy(*split_keys)) - col("last")
    joined_df = lookup(
        df, split_stats.select(*split_keys, offset.alias("_shift")), split_keys
    )
    numbered_df = joined_df.select(expr("_serial + _shift").alias(output_col), "*")
    return numbered_df.drop(*split_keys, "_serial", "_shift")
