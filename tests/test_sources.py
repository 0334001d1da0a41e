"""Tests for the table, file, archive, API response and text line readers."""

import csv
import io
import os
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from duetally.errors import MissingInputError
from duetally.sources import files, paged_json, text_lines, unpacking
from duetally.sources.tables import conform_to_schema, read_table
from duetally.sources.unpacking import Dialect
from tests.support import make_arrow_table, make_df, settings, sorted_tuples, zipped

BYTE_ORDER_MARK = chr(0xFEFF)
LEDGER_CSV = (
    f"{BYTE_ORDER_MARK}CPF/CNPJ;Número Contrato;Parcela;Vencimento;Valor *;Status;Tel. Celular\r\n"
    '111;"a;""b""\nc";01;01/01/2020;1,50;EM ABERTO;3130001111\r\n'
    "\r\n"
    "222;;02\r\n"
)


def test_errors_name_missing_tables_and_required_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table court_cases"):
        read_table(spark, str(tmp_path), "court_cases")
    with pytest.raises(MissingInputError, match="grupo_empresarial, numero_cnj"):
        conform_to_schema(make_df(spark, "cpf_cnpj string", []), "court_cases")


def test_conform_to_schema_casts_and_adds_missing_columns_unless_optional(spark):
    sheet_df = conform_to_schema(
        make_df(spark, "CPF long, Note string", [(12, "x")]), "blocked_docs"
    )
    assert sorted_tuples(sheet_df, "documento", "note", "consta_credor") == [
        ("12", "x", None)
    ]
    assert conform_to_schema(
        make_df(spark, "protocolo string", []), "notary_costs"
    ).columns == ["protocolo"]


@pytest.mark.parametrize("suffix", ["csv", "zip"])
def test_read_table_falls_back_to_ledger_file_without_parquet(spark, tmp_path, suffix):
    archive = zipped({"readme.txt": "hello", "out/L.CSV": LEDGER_CSV, "old.csv": "x"})
    content = archive if suffix == "zip" else LEDGER_CSV.encode()
    (tmp_path / f"builder_ledger.{suffix}").write_bytes(content)
    ledger_df = conform_to_schema(
        read_table(spark, str(tmp_path), "builder_ledger"), "builder_ledger"
    )
    columns = [
        "row_id",
        "cpfcnpj_cliente",
        "numero_contrato",
        "status_titulo",
        "tel_celular",
    ]
    assert sorted_tuples(ledger_df, *columns) == [
        (1, "111", 'a;"b"\nc', "EM ABERTO", "3130001111"),
        (2, "222", None, None, None),
    ]


def test_row_ids_follow_file_order_across_files_and_splits(spark, tmp_path):
    for name, numbers in {
        "a.csv": range(1, 20),
        "b.csv": range(20, 3000),
        "c.csv": [3000],
    }.items():
        (tmp_path / name).write_text("n\n" + "".join(f"{n}\n" for n in numbers))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        rows = sorted_tuples(
            files.read_ledger_files(spark, str(tmp_path), multiline=False)
        )
    assert rows == [(n, str(n)) for n in range(1, 3001)]


def test_reads_newest_file_with_custom_dialect(spark, tmp_path):
    for age, name in enumerate(["b new.zip", "c_old.zip"]):
        (tmp_path / name).write_bytes(
            zipped({"l.csv": f"Nome,Lote\nJoão,{age}".encode("latin-1")})
        )
        os.utime(tmp_path / name, (10**9 - age, 10**9 - age))
    newest_path = files.newest_file(spark, f"{tmp_path}/*.zip")
    ledger_df = files.read_ledger_files(spark, newest_path, Dialect(",", "latin-1"))
    assert sorted_tuples(ledger_df) == [(1, "João", "0")]


def test_detects_document_column_per_sheet(spark, tmp_path):
    (tmp_path / "a.csv").write_text("nome;Cpf do cliente\nAna;1.1\n")
    (tmp_path / "b.CSV").write_text("documento\n22\n")
    (tmp_path / "notes.txt").write_text("ignore me")
    sheets_df = files.read_document_sheets(spark, str(tmp_path))
    assert sorted_tuples(sheets_df) == [("a.csv", "1.1"), ("b.CSV", "22")]
    (tmp_path / "c.csv").write_text("nome\nBia\n")
    with pytest.raises(Exception, match="no readable document column"):
        files.read_document_sheets(spark, str(tmp_path)).collect()


def test_read_fails_on_corrupt_ledger_archive(spark, tmp_path):
    (tmp_path / "l.zip").write_bytes(zipped({"l.csv": LEDGER_CSV})[:-30])
    with pytest.raises(Exception, match="no readable CSV member"):
        files.read_ledger_files(spark, str(tmp_path / "l.zip")).collect()


def read_blocks(
    content: bytes, zipped: bool = False, **dialect
) -> list[unpacking.Block]:
    return list(
        unpacking.read_file_blocks(
            content, zipped, unpacking.first_csv, Dialect(**dialect)
        )
    )


def test_single_byte_corruption_is_harmless_or_reported_without_raising():
    archive = zipped({"l.csv": LEDGER_CSV})
    (valid_block,) = read_blocks(archive, zipped=True)
    for position in range(len(archive)):
        corrupt_archive = bytearray(archive)
        corrupt_archive[position] ^= 0x5A
        (block,) = read_blocks(bytes(corrupt_archive), zipped=True)
        assert block == valid_block or (block.problem and not block.records)


@pytest.mark.parametrize("buffered_bytes", [0, 10**9])
def test_decode_error_at_end_of_large_file_yields_no_records(
    monkeypatch, buffered_bytes
):
    monkeypatch.setattr(unpacking, "BUFFERED_BYTES", buffered_bytes)
    content = b"a;b\n" + b"1;2\n" * 500_000
    assert sum(len(block.records) for block in read_blocks(content)) == 500_001
    assert read_blocks(content + b"\xe3;3\n") == [
        unpacking.Block(None, unpacking.UNDECODABLE)
    ]


def test_decompresses_only_selected_member_once(monkeypatch):
    archive = zipped({"logo.txt": "x" * 99, "l.csv": LEDGER_CSV, "old.csv": "y"})
    opened_members = []

    def spy_open(self, entry, original_open=zipfile.ZipFile.open):
        opened_members.append(entry.filename)
        return original_open(self, entry)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    archive_with_corrupt_logo = archive[:40] + b"??" + archive[42:]
    assert [
        block.problem for block in read_blocks(archive_with_corrupt_logo, zipped=True)
    ] == [None]
    assert opened_members == ["l.csv"]


@given(
    st.lists(st.sampled_from(["a", ";", '"', '""', "\n", "\r\n"])), st.integers(1, 9)
)
@hypothesis_settings(max_examples=500, deadline=None, database=None)
def test_record_boundaries_match_csv_module_for_any_block_size(parts, block_chars):
    def parse_csv(text: str) -> list[list[str]]:
        return list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unpacking, "BLOCK_CHARS", block_chars)
        blocks = read_blocks("".join(parts).encode())
    numbered_records = [
        pair for block in blocks for pair in enumerate(block.records, block.first_no)
    ]
    expected = [
        (record_no, [fields])
        for record_no, fields in enumerate(parse_csv("".join(parts)))
    ]
    assert [
        (record_no, parse_csv(record)) for record_no, record in numbered_records
    ] == expected


def test_merging_archives_with_different_headers_preserves_all_columns(spark, tmp_path):
    csv_by_archive = {
        "a.zip": "Parcela;STATUS;Nota\n1;pago;x",
        "b.zip": "Status;Status Titulo;Parcela\nmine;aberto;2",
        "c.zip": "Status Título;Parcela\nvencido;3",
    }
    for mtime_offset, (name, text) in enumerate(csv_by_archive.items()):
        (tmp_path / name).write_bytes(zipped({"l.csv": text}))
        os.utime(tmp_path / name, (10**9 + mtime_offset, 10**9 + mtime_offset))
    assert sorted_tuples(files.read_ledger_files(spark, f"{tmp_path}/[ac].zip")) == [
        (1, "pago", "1", "x"),
        (2, "vencido", "3", None),
    ]
    merged_df = files.read_ledger_files(spark, f"{tmp_path}/[bc].zip")
    assert sorted_tuples(merged_df, "status_titulo", "status") == [
        ("aberto", "mine"),
        ("vencido", None),
    ]


def test_detects_delimiter_per_sheet(spark, tmp_path):
    for index, delimiter in enumerate(";,\t"):
        lines = [
            ['"nome; apelido"', "CPF", "telefone"],
            ['"Silva, Ana"', "111.111", "3133334444"],
        ]
        (tmp_path / f"{index}.csv").write_text("\n".join(map(delimiter.join, lines)))
    sheets_df = files.read_document_sheets(spark, str(tmp_path))
    assert sorted_tuples(sheets_df, "documento") == [("111.111",)] * 3


def build_pages_df(spark, *responses):
    """Return the parsed pages and pull outcomes for API responses with a page size of two.

    Each response is (pull_id, page_no, body), optionally followed by an HTTP status.
    """
    columns = ("pull_id", "page_no", "body", "http_status")
    defaults = {"page_size": 2, "http_status": 200, "fetched_at": datetime(2025, 1, 1)}
    rows = [defaults | dict(zip(columns, response)) for response in responses]
    responses_df = spark.createDataFrame(make_arrow_table("realty_pages", rows))
    pages_df = paged_json.parse_successful_pages(responses_df, "d")
    return pages_df, paged_json.pull_outcomes(responses_df, pages_df)


def test_pagination_ends_at_first_partial_page_and_fails_on_missing_or_invalid_pages(
    spark,
):
    full_page = '{"d": [{"N": 1}, {"N": 2}]}'
    partial_page = '{"d": {"N": "3"}}'
    pages_df, outcomes_df = build_pages_df(
        spark,
        *[
            (1, 1, "busy", 503),
            (1, 1, full_page),
            (1, 1, partial_page),
            (1, 2, partial_page),
            (1, 3, "<html>"),
        ],
        *[(2, 1, full_page), (2, 3, partial_page)],
        *[(3, 1, full_page[:-3]), (3, 2, partial_page)],
        (4, 1, full_page),
        (5, 1, partial_page, 500),
        (6, 1, '{"message": "none"}'),
        (7, 1, partial_page + " trailing"),
        (8, 1, None),
        (9, 1, "{'d': []}"),
        *[
            (10, 1, '{"d": [null, 5, {"N": "ção", "X": {"y": []}}]}'),
            (10, 2, '{"d": "[1, 2]"}'),
        ],
        (11, 1, "[1, 2]"),
        (12, 1, partial_page + ',"x":1'),
        (13, 1, '{"d": [{"N": NaN}]}'),
        (14, 1, f"{partial_page},{partial_page}"),
        (15, 1, '{"d": [{"N": 01}]}'),
        (16, 1, " "),
    )
    assert dict(sorted_tuples(outcomes_df, "pull_id", "failure")) == {
        **dict.fromkeys([1, 6, 10, 11]),
        **dict.fromkeys([2, 4, 5], "missing_page"),
        **dict.fromkeys([3, 7, 8, 9, 12, 13, 14, 15, 16], "invalid_json"),
    }
    items_df = paged_json.explode_items(pages_df, outcomes_df)
    result_df = items_df.select(
        "pull_id", "page_no", "item_no", paged_json.text_field("N")
    )
    assert sorted_tuples(result_df) == [
        *[(1, 1, 1, "1"), (1, 1, 2, "2"), (1, 2, 1, "3")],
        *[(10, 1, 1, None), (10, 1, 2, None), (10, 1, 3, "ção")],
    ]


def test_json_fields_preserve_precision_for_numbers_and_strings(spark):
    cases = [
        ("12345678.905", "12345678.905", "12345678.91"),
        ("1234567890123456.78", "1234567890123456.78", "1234567890123456.78"),
        ("-1.10", "-1.10", "-1.1"),
        ("1e3", "1e3", "1000"),
        ('"1e3"', "1e3", "13"),
        ('"1.234,50"', "1.234,50", "1234.5"),
        (r'"a \" 5 \\"', 'a " 5 \\', "5"),
        ('{"x": 2.50}', '{"x":2.50}', "2.5"),
        ("true", "true", None),
        ("null", None, None),
    ]
    responses = [
        (n, 1, f'{{"d": [{{"A": 1, "V": {raw_json}}}]}}')
        for n, (raw_json, *_) in enumerate(cases)
    ]
    items_df = paged_json.explode_items(*build_pages_df(spark, *responses))
    actual = sorted_tuples(
        items_df, "pull_id", paged_json.text_field("V"), paged_json.amount_field("V")
    )
    assert actual == [
        (n, text, amount and Decimal(amount))
        for n, (_, text, amount) in enumerate(cases)
    ]


def test_parses_each_file_using_its_own_header(spark):
    lines_by_file = {
        1: ["Id  Name  ", "7   Ana;x Surplus", "8", "  "],
        2: ["Id Name", "9  Bia"],
        3: ["Id;Name", '1;"a;""b"""', '2;c"d;', '3;"open'],
        4: ["5;no header"],
    }
    rows = [
        (file_id, n, line)
        for file_id, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    lines = make_df(spark, "file_id long, line_no int, line_text string", rows)
    assert sorted_tuples(
        text_lines.with_fields(lines, ["Id", "Name"]), "file_id", "fields"
    ) == [
        (1, ["7   ", "Ana;x "]),
        (1, ["8", ""]),
        (2, ["9  ", "Bia"]),
        (3, ["1", 'a;"b"']),
        (3, ["2", 'c"d', ""]),
        (3, ["3", "open"]),
        (4, ["5", "no header"]),
    ]
