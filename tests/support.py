"""Helpers for building small test inputs and inspecting results.

All names, document numbers, phone numbers and addresses in the tests are synthetic.
"""

import csv
import io
import json
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duetally.sources.stored_pages import build_page_path
from duetally.sources.tables import SCHEMAS

_AUTO_ID_COLUMNS = (
    "row_id",
    "movimentacoes_id",
    "pasta_id",
    "response_id",
    "attachment_id",
)
_DEFAULTS = {
    "agency_titles": {
        "cod_credor": 1,
        "cod_campanha": 12,
        "cod_status": 0,
        "origem": "I",
    },
    "mail_files": {
        "sender": "branch@example.test",
        "received_at": datetime(2025, 10, 30),
    },
    "notary_mail": {
        "sender": "desk@example.test",
        "received_at": datetime(2025, 10, 30),
    },
}


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars if the schema has one column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(arrow_schema.names, row if len(arrow_schema) > 1 else [row]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an input table from partial row dicts, filling in defaults and 1-based IDs."""
    records = [
        dict.fromkeys(_AUTO_ID_COLUMNS, row_id) | _DEFAULTS.get(name, {}) | row
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name].ddl))
    )


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(path: Path, content: str | bytes) -> None:
    """Write bytes unchanged or text as UTF-8, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def csv_text(records, delimiter: str = ";") -> str:
    """Serialize records as CSV with CRLF line endings and minimal quoting."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    return buffer.getvalue()


def add_raw_files(data_dir: str) -> str:
    """Add raw files to an input folder: the builder ledger CSV, attachments and API responses."""
    folder = Path(data_dir)
    columns = list(SCHEMAS["builder_ledger"].columns)[1:]

    def read_rows(table: str) -> list[dict]:
        return pq.read_table(folder / f"{table}.parquet").to_pylist()

    records = ([row[name] for name in columns] for row in read_rows("builder_ledger"))
    write_file(folder / "builder_ledger.csv", csv_text([columns, *records]))
    for name in ("drop", "answers"):
        (folder / name).mkdir()
    for file in read_rows("mail_files"):
        path = folder / "drop" / str(file["attachment_id"]) / str(file["file_name"])
        write_file(path, file["content"] or b"")
    for response in read_rows("realty_pages"):
        write_file(
            folder / "answers" / build_page_path(response), response["body"] or ""
        )
    return data_dir


def sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, optionally selecting columns first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return [row[0] for row in sorted_tuples(df, column)]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(columns: list[str], rows, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match a DuckDB query over the inputs, ignoring row order."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        assert columns == [column[0] for column in result.description]
        actual = to_multiset(rows)
        expected = to_multiset(result.fetchall())
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def zipped(members: dict[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive containing the members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_manifests(folder: Path) -> list[dict]:
    """Read the manifests of an output folder's committed versions, oldest first."""
    return [
        json.loads(path.read_text()) for path in sorted(folder.glob("_commits/*.json"))
    ]


def current(folder: Path) -> Path:
    """Return the directory of the latest committed version."""
    return folder / read_manifests(folder)[-1]["folder"]


def metrics(folder: Path) -> dict:
    """Return the metrics of the latest committed version."""
    return read_manifests(folder)[-1]["metrics"]


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the records of all import CSVs under a folder in file order, without Spark."""
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=";")
    return records


def list_segments(folder: Path) -> list[str]:
    """Return the sorted segment names (`lote` partition values) under a folder."""
    return sorted(path.name.removeprefix("lote=") for path in folder.glob("lote=*"))


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
