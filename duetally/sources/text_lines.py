"""Split text files, given as rows of file_id, line_no and line_text, into fields.

Each line depends only on its file's header, so the lines of a large file can be parsed in any
partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from duetally.functions.text import is_blank
from duetally.operators.joins import lookup

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_delimited(line: Column, separator: Column | str = ";") -> Column:
    """Split a record into fields, handling double-quoted fields and quotes escaped by doubling.

    The separator must be a single non-alphanumeric character. Unlike from_csv, this keeps extra
    fields, so the caller can count them.
    """

    def unquote_field(field: Column) -> Column:
        pattern = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
        unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
        unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
        return when(field.startswith('"'), unquoted).otherwise(field)

    sep_pattern = concat(lit("\\"), lit(separator))
    field_pattern = concat(
        sep_pattern,
        lit(f'((?:"{_QUOTED_CONTENT_PATTERN})?[^'),
        sep_pattern,
        lit("]*+)"),
    )
    raw_fields = regexp_extract_all(concat(lit(separator), line), field_pattern, 1)
    return when(line.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split(line, sep_pattern)
    )


def ends_in_quote(line: Column, separator: str = ";") -> Column:
    """Check whether a record prefix ends inside a quoted field, and so continues on the next line."""
    closed_field_pattern = (
        f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^\\{separator}]*+\\{separator}'
    )
    return line.rlike(f'\\A(?:{closed_field_pattern})*+"{_QUOTED_CONTENT_PATTERN}\\z')


def field_boundaries(header: Column, field_names: Sequence[str]) -> Column:
    """Return each field's start and the last one's end; null if the header has ';' or lacks a name."""
    boundaries = array(
        *[instr(header, name) for name in field_names], length(header) + 1
    )
    return when(~header.contains(";") & ~array_contains(boundaries, 0), boundaries)


def with_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Drop headers and blank lines, and parse the rest into an array of untrimmed `fields`.

    Line 1 is a header if it contains the first field name. If it has all the names and no ';', the
    file is fixed-width, with each field starting where its name does; otherwise it is ';'-delimited.
    The header join is skipped if the input already has each file's field_boundaries in `edges`.
    """
    line = col("line_text")
    is_first_line = col("line_no") == 1
    if "edges" not in lines.columns:
        headers = lines.filter(is_first_line).select(
            "file_id", field_boundaries(line, field_names).alias("edges")
        )
        lines = lookup(lines, headers.dropna().distinct(), "file_id")
    starts = F.slice("edges", 1, len(field_names))
    ends = F.slice("edges", 2, len(field_names))
    fixed_width_fields = zip_with(
        starts, ends, lambda start, end: substring(line, start, end - start)
    )
    data_lines = lines.filter(
        ~(is_first_line & line.contains(field_names[0])) & ~is_blank(line)
    )
    return data_lines.withColumn(
        "fields", coalesce(fixed_width_fields, split_delimited(line))
    ).drop("edges")
