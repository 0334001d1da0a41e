"""Read CSV files of any size in parallel, even if quoted fields contain line breaks.

Spark splits files at line breaks, but a line alone does not show whether it continues a quoted
field, so each file is scanned twice. The first scan computes each split's final quote state and the
number of records it starts, for both initial states: outside and inside quotes. A prefix scan over
these summaries, one row per split, resolves each split's actual initial state. The second scan then
numbers and parses the records.

The text never leaves the JVM, and only the lines of multiline records are shuffled.
"""

import codecs
import csv
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby
from operator import attrgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    decode,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from duetally.errors import CheckFailedError, MissingInputError
from duetally.functions.text import null_to_empty, or_null
from duetally.operators.columns import make_unique_column_names
from duetally.session import borrowed_settings, materialised
from duetally.sources import quote_scan
from duetally.sources.quote_scan import IS_EMPTY, OPENS_QUOTE, STAYS_IN_QUOTE, ScanState
from duetally.sources.text_lines import ends_in_quote, split_delimited
from duetally.sources.unpacking import Dialect

cloudpickle.register_pickle_by_value(quote_scan)

# A quoted field longer than this is treated as an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

# Maximum lines to read for a header, including leading empty lines and embedded line breaks.
HEAD_LINES = 200

_LATIN_1 = "".join(map(chr, range(256)))


def can_split(dialect: Dialect) -> bool:
    """Return whether the encoding is splittable by line: UTF-8 or a single-byte ASCII superset."""
    charset = _decoding_table(dialect)
    return _is_utf8(dialect) or (
        len(charset) == 256 and charset[:128] == _LATIN_1[:128]
    )


def read_large_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    store: Callable[[DataFrame], DataFrame] = materialised,
) -> DataFrame:
    """Read and materialise a CSV file, folder or glob pattern, with a leading 1-based record_no.

    Files are numbered in path order, and their headers must match, ignoring case, padding and
    punctuation. Records end in LF or CRLF, and empty lines are skipped. Empty or missing fields
    become null, other values are kept verbatim, and extra fields are ignored. A quote opens a
    quoted field only at the start of the field.
    """
    with _pin_input_splits(spark):
        lines = _read_lines(spark, path, dialect)
        header = _read_header(lines, path, dialect.separator)
        records = _assemble_records(
            _assign_lines_to_records(
                lines, split_starts(_collect_split_summaries(lines))
            )
        )

        fields = split_delimited(col("record"), dialect.separator)
        is_header = _normalize_names(fields) == _normalize_names(lit(header))
        header_error = raise_error(
            concat(lit(f"{path} has differing headers: "), "record")
        )
        is_data = (
            when(col("record_no") > 0, True)
            .when(is_header, False)
            .otherwise(header_error)
        )
        columns = make_unique_column_names(header, taken=["record_no"])
        value_cols = [
            or_null(get("fields", i)).alias(name) for i, name in enumerate(columns)
        ]
        parsed_df = records.filter(is_data).select("record_no", fields.alias("fields"))
        return store(parsed_df.select("record_no", *value_cols))


def read_each_csv(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with independent headers in two shared scans, isolating malformed files.

    Paths must be fully qualified and literal, as Spark lists them. Returns two DataFrames. The
    first has one row per file: its path, a numeric `file` ID and its raw `header`, which is null if
    the file has an undecodable byte or an unclosed quote. The second is materialised and has file,
    a 1-based record_no and the raw `record`.
    """
    start_states = {}
    file_paths = {}
    unclosed_files = []
    file_key = attrgetter("file")
    with _pin_input_splits(spark):
        lines = _read_lines(
            spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths], dialect
        )
        for file_id, group in groupby(
            sorted(_collect_split_summaries(lines), key=file_key), file_key
        ):
            splits = sorted(group, key=attrgetter("start"))
            file_paths[file_id] = unquote(splits[0].path).replace(":///", ":/", 1)
            try:
                start_states |= split_starts(splits)
            except CheckFailedError:
                start_states |= {split.split: ScanState(1, 0) for split in splits}
                unclosed_files.append(file_id)
        assigned_lines = _assign_lines_to_records(lines, start_states).filter(
            ~col("file").isin(unclosed_files)
        )
        records = materialised(_assemble_records(assigned_lines))

    listing = {
        "file": pa.array(file_paths, pa.int64()),
        "path": pa.array(file_paths.values(), pa.string()),
    }
    headers = (
        records.filter("record_no < 0 OR garbled")
        .groupBy("file")
        .agg(
            min_by("record", "record_no").alias("header"),
            bool_or("garbled").alias("garbled"),
        )
    )
    is_valid = expr("garbled IS NOT TRUE") & ~col("file").isin(unclosed_files)
    files = spark.createDataFrame(pa.table(listing)).join(headers, "file", "left")
    return (
        files.select(
            "path", "file", when(is_valid, null_to_empty("header")).alias("header")
        ),
        records.filter("record_no > 0").drop("garbled"),
    )


def split_starts(summaries: Sequence[Row]) -> dict[int, ScanState]:
    """Compute each split's initial ScanState with a prefix scan over the split summaries."""
    file_paths = {split.file: split.path for split in summaries if split.start == 0}
    sorted_splits = sorted(
        summaries, key=lambda split: (file_paths[split.file], split.start)
    )
    start_states, record_offset = {}, 0
    for file_no, (file_id, splits) in enumerate(
        groupby(sorted_splits, lambda split: split.file), 1
    ):
        state = ScanState(file_no, record_offset)
        open_record_bytes = 0
        for split in splits:
            start_states[split.split], records_started = (
                state,
                split.records[state.quoted],
            )
            open_record_bytes = (
                open_record_bytes + split.length
                if state.quoted and not records_started
                else 0
            )
            if open_record_bytes > MAX_RECORD_BYTES:
                location = f"record {state.begun - 1} of {file_paths[file_id]}"
                raise CheckFailedError(f"a quote in {location} is not closed")
            state = state._replace(
                begun=state.begun + records_started,
                quoted=split.ends_quoted[state.quoted],
            )
        record_offset += max(state.begun - 1, 0)
    return start_states


def _pin_input_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context that keeps splits stable across scans, even if the executor count changes."""
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return borrowed_settings(spark, settings)


def _collect_split_summaries(lines: DataFrame) -> list[Row]:
    """Run the first scan and collect one summary row per split."""
    return (
        lines.drop("line")
        .mapInArrow(quote_scan.split_summaries, quote_scan.SUMMARY)
        .collect()
    )


def _is_utf8(dialect: Dialect) -> bool:
    return codecs.lookup(dialect.encoding).name in ("utf-8", "utf-8-sig")


def _decoding_table(dialect: Dialect) -> str:
    return bytes(range(256)).decode(dialect.encoding, "replace")


def _normalize_names(names: Column) -> Column:
    return transform(
        names, lambda name: regexp_replace(lower(name), r"[^\p{L}\p{N}]", "")
    )


def _read_header(lines: DataFrame, path: str, separator: str) -> list[str]:
    """Parse the first record of an arbitrary input file as the header."""
    first_lines = (
        f"{line}\n"
        for (line,) in lines.filter("start = 0").select("line").take(HEAD_LINES)
    )
    try:
        return next(filter(None, csv.reader(first_lines, delimiter=separator)))
    except (StopIteration, csv.Error):
        raise MissingInputError(
            f"{path} has no header that ends in LF or CRLF"
        ) from None


def _read_lines(
    spark: SparkSession, path: str | list[str], dialect: Dialect
) -> DataFrame:
    """Read physical lines with their `kind` bitmask and split metadata, keeping any trailing CR."""
    line = col("value")
    if not _is_utf8(dialect):
        line = decode(line.cast("binary"), "ISO-8859-1")
        line = translate(line, _LATIN_1[128:], _decoding_table(dialect)[128:])
    opens_quote = ends_in_quote(line, dialect.separator).cast("int") * OPENS_QUOTE
    stays_quoted = ends_in_quote(concat(lit('"'), line), dialect.separator).cast("int")
    no_quote_kind = when(line.isin("", "\r"), IS_EMPTY).otherwise(0) + STAYS_IN_QUOTE
    kind = when(
        line.contains('"'), opens_quote + stays_quoted * STAYS_IN_QUOTE
    ).otherwise(no_quote_kind)
    file_path, start, length = (
        col(f"_metadata.file_{field}")
        for field in ("path", "block_start", "block_length")
    )
    return spark.read.text(path, lineSep="\n").select(
        xxhash64(file_path, start, length).alias("split"),
        xxhash64(file_path).alias("file"),
        when(start == 0, file_path).alias("path"),
        start.alias("start"),
        length.alias("length"),
        kind.cast("tinyint").alias("kind"),
        line.alias("line"),
    )


def _assign_lines_to_records(
    lines: DataFrame, start_states: dict[int, ScanState]
) -> DataFrame:
    """Add `place` in the second scan: each line's record_no and whether it is a complete record."""
    broadcast_states = lines.sparkSession.sparkContext.broadcast(
        {split_id: tuple(state) for split_id, state in start_states.items()}
    )

    def assign_records(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return quote_scan.assign_record_numbers(batches, broadcast_states.value)

    # The UDF is stateful across lines, so Catalyst must not duplicate it or push filters below it.
    assign_records_udf = arrow_udf(
        assign_records, "record_no long, whole boolean"
    ).asNondeterministic()
    return lines.select(
        "file",
        "line",
        "start",
        monotonically_increasing_id().alias("serial"),
        assign_records_udf("split", "kind").alias("place"),
    )


def _assemble_records(assigned_lines: DataFrame) -> DataFrame:
    """Combine lines into records: file, record_no (negative for headers) and text without the EOL.

    A record is flagged as `garbled` if invalid UTF-8 bytes were replaced with U+FFFD.
    """
    sorted_lines = sort_array(collect_list(struct("start", "serial", "line")))["line"]
    multiline_records = (
        assigned_lines.filter("NOT place.whole AND place.record_no != 0")
        .groupBy("file", "place.record_no")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = (
        assigned_lines.filter("place.whole")
        .select("file", "place.record_no", "line")
        .union(multiline_records)
    )
    return records.withColumn("text", make_valid_utf8("line")).selectExpr(
        "file",
        "record_no",
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record",
        "text != line AS garbled",
    )
