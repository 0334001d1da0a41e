"""Schema-based column helpers. None of these triggers a Spark job."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_to_date

from duetally.errors import MissingInputError
from duetally.functions.dates import parse_date
from duetally.functions.money import MONEY_TYPE, parse_amount
from duetally.functions.text import strip_accents, trimmed

# Alternative column names used by creditors.
COLUMN_SYNONYMS = {
    "cpfcnpj_cliente": ("cpf_cnpj", "cpfcnpj"),
    "status_titulo": ("status",),
    "tipo_parcela": ("tipo",),
    "empreendimento": ("coligada",),
    "documento": ("cpfcnpj_cliente", "cpf_cnpj", "cpfcnpj", "cpf", "cnpj"),
}


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def plain_name(header: str) -> str:
    """Normalise a file header: 'Nome / Razão Social' becomes 'nome_razao_social'."""
    return "_".join(re.findall(r"[^\W_]+", strip_accents(header).lower()))


def make_unique_column_names(
    headers: Iterable[str], taken: Collection[str] = ()
) -> list[str]:
    """Normalise headers, appending the position to any that is empty, duplicated or in `taken`."""
    names = []
    for position, name in enumerate(map(plain_name, headers), 1):
        while not name or name in names or name in taken:
            name = f"{name or 'column'}_{position}"
        names.append(name)
    return names


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise MissingInputError listing any required columns that are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingInputError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, skipping any that do not exist."""
    return df.select(
        [named(name) for name in dict.fromkeys(columns) if name in df.columns]
    )


def optional_text_column(df: DataFrame, column: str) -> Column:
    """Return an optional text column, or a null string literal if it is missing."""
    return named(column) if column in df.columns else lit(None).cast("string")


def are_synonyms(left: str, right: str) -> bool:
    """Return whether two normalised names belong to the same COLUMN_SYNONYMS entry."""
    return any(
        {left, right} <= {name, *synonyms} for name, synonyms in COLUMN_SYNONYMS.items()
    )


def find_first_existing_column(df: DataFrame, candidates: Iterable[str]) -> str:
    """Return the first candidate column name that exists in the DataFrame."""
    candidates = list(candidates)
    for candidate in candidates:
        if candidate in df.columns:
            return candidate
    raise MissingInputError(f"none of the columns {', '.join(candidates)} exists")


def find_column_by_keywords(df: DataFrame, *keyword_groups: Iterable[str]) -> str:
    """Return the first column whose normalised name contains every keyword in any one group."""
    for column in df.columns:
        if any(
            all(word in plain_name(column) for word in words)
            for words in keyword_groups
        ):
            return column
    expected = " or ".join("+".join(words) for words in keyword_groups)
    raise MissingInputError(f"no column is named with {expected}")


def find_phone_columns(df: DataFrame) -> list[str]:
    """Find phone columns by name, in schema order, excluding their cleaned copies."""
    return [
        c
        for c in df.columns
        if re.search("^tel|telefone", c) and not c.endswith("_limpo")
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename in one step, allowing swaps. A renamed column replaces any column of the same name."""
    targets = {renames[column] for column in df.columns if column in renames}
    retained_cols = [
        column for column in df.columns if column in renames or column not in targets
    ]
    return df.select(
        [named(column).alias(renames.get(column, column)) for column in retained_cols]
    )


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every string column."""
    return df.withColumns(
        {column: trimmed(named(column)) for column in get_string_columns(df)}
    )


def parse_columns(df: DataFrame, **parsers: Callable[[str], Column]) -> DataFrame:
    """Replace text columns with their parsed values, keeping each original as <column>_texto."""
    originals = {f"{column}_texto": col(column) for column in parsers}
    return df.withColumns(
        originals | {column: parse(column) for column, parse in parsers.items()}
    )


def parse_date_column(
    df: DataFrame, column: str, formats: Iterable[str] = ()
) -> Column:
    """Convert a column to a date. For strings, try the given Spark formats, then the defaults."""
    if column not in get_string_columns(df):
        return col(column).cast("date")
    parsed_dates = [try_to_date(trimmed(column), fmt) for fmt in formats]
    return coalesce(*parsed_dates, parse_date(column))


def parse_amount_column(df: DataFrame, column: str) -> Column:
    """Convert a column to an amount, parsing strings and casting other types."""
    return (
        parse_amount(column)
        if column in get_string_columns(df)
        else col(column).try_cast(MONEY_TYPE)
    )
