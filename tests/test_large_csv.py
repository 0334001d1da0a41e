"""CSV reads match Python's csv module regardless of input splits. All test data is synthetic."""

import csv
import io
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from duetally.errors import CheckFailedError, MissingInputError
from duetally.plans.csv_ledgers import large_csv_ingest
from duetally.sources import large_csv, quote_scan
from duetally.sources.files import read_csv_records, read_ledger_files
from duetally.sources.unpacking import Dialect, read_file_blocks, first_csv
from tests.support import (
    csv_text,
    current,
    read_manifests,
    metrics,
    settings,
    sorted_tuples,
    write_file,
)


def build_split_config(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }


def parse_expected_rows(texts: list[str], num_columns: int) -> list[tuple]:
    readers = (
        csv.reader(io.StringIO(text, newline=""), delimiter=";") for text in texts
    )
    records = [
        record for reader in readers for record in list(filter(None, reader))[1:]
    ]
    padded = ((record + [""] * num_columns)[:num_columns] for record in records)
    return [
        (n, *[field or None for field in record]) for n, record in enumerate(padded, 1)
    ]


@pytest.fixture
def scans(monkeypatch) -> list:
    """Capture the split start states returned by each prefix scan."""
    results, scan = [], large_csv.split_starts
    monkeypatch.setattr(
        large_csv, "split_starts", lambda s: results.append(scan(s)) or results[-1]
    )
    return results


@given(st.lists(st.sampled_from([0, 1, 2, 3, 6]), min_size=1), st.booleans())
@hypothesis_settings(max_examples=300, deadline=None, database=None)
def test_vectorised_quote_scan_matches_sequential_scan(line_kinds, in_quotes):
    record_starts, end_states = quote_scan.scan_quote_state(
        np.array(line_kinds, np.int8), in_quotes
    )
    for i, kind in enumerate(line_kinds):
        assert record_starts[i] == (not in_quotes and kind != 6)
        in_quotes = bool(kind & (2 if in_quotes else 1))
        assert end_states[i] == in_quotes


@pytest.mark.parametrize("split_bytes", [11, 300, 1 << 20])
def test_handles_stray_quotes_empty_lines_and_ragged_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = ["a", "é ", ";", ";", '"', '""', ';"', '";', "\n", "\r\n", "\\"]
    texts = [
        '\r\nA;"b\n";C\n' + "".join(rng.choices(tokens, k=k))
        for k in (1500, 0, 40, 700)
    ]
    for i, text in enumerate(texts):
        write_file(tmp_path / f"part {i}.csv", text)
    with settings(spark, build_split_config(split_bytes)):
        assert sorted_tuples(
            read_csv_records(spark, str(tmp_path))
        ) == parse_expected_rows(texts, 3)


def test_parallel_read_of_single_file_preserves_all_values(spark, tmp_path, scans):
    notes = [
        "plain",
        " padded\t",
        'say "x"',
        "a;b",
        "1;2\r\n3;4\n\n" * 40,
        "cr\r",
        "nan",
        None,
    ]
    records = [[n if n % 5 else None, notes[n % 8], notes[n % 7]] for n in range(400)]
    text = csv_text(
        [[" Parcela ", "NOTA", "record no"], *records, [None] * 3, [None] * 3]
    )
    write_file(tmp_path / "builder_ledger.csv", "\N{BYTE ORDER MARK}" + text)
    with settings(spark, build_split_config(2000)):
        df = large_csv_ingest(
            spark, str(tmp_path), output_dir=tmp_path, required=["PARCELA "]
        )
    assert sorted_tuples(df) == parse_expected_rows([text], 3)
    assert len(list(current(tmp_path / "csv_ledger").glob("rows/*.parquet"))) > 3
    assert {start.quoted for start in scans[0].values()} == {False, True}
    run_metrics = metrics(tmp_path / "csv_ledger")
    assert (run_metrics["rows_out"], run_metrics["columns"]) == (
        402,
        ["parcela", "nota", "record_no_3"],
    )

    with pytest.raises(MissingInputError, match="valor"):
        large_csv_ingest(spark, str(tmp_path), output_dir=tmp_path, required=["Valor"])
    assert len(read_manifests(tmp_path / "csv_ledger")) == 1


@pytest.mark.parametrize(("encoding", "separator"), [("cp1252", "|"), ("utf-16", "\t")])
def test_reads_custom_encodings_and_separators(spark, tmp_path, encoding, separator):
    text = csv_text(
        [["Razão", "Nota"], ["João €", "two\nlines"], ["Zé", ";"]], separator
    )
    write_file(tmp_path / "l.csv", text.encode(encoding))
    df = read_ledger_files(spark, str(tmp_path), Dialect(separator, encoding))
    assert sorted_tuples(df, "row_id", "razao", "nota") == [
        (1, "João €", "two\nlines"),
        (2, "Zé", ";"),
    ]


def test_invalid_utf8_byte_does_not_corrupt_adjacent_characters(spark, tmp_path):
    write_file(tmp_path / "l.csv", "id;name\r\n1;Inês\r\n2;Zé\r\n".encode("cp1252"))
    df = read_csv_records(spark, str(tmp_path))
    assert sorted_tuples(df) == [(1, "1", "In\ufffds"), (2, "2", "Z\ufffd")]


@pytest.mark.parametrize("lengths", [(), (900, 0, 40, 400)])
def test_read_each_csv_matches_single_task_read(spark, tmp_path, lengths):
    rng, expected = random.Random(1), {}
    tokens = ["a", "é ", ";", '"', '""', ';"', '";', "\n", "\r\n"]
    for i, length in enumerate(lengths):
        content = ("".join(rng.choices(tokens, k=length)) + "z").encode()
        write_file(tmp_path / f"{i}.csv", content)
        (block,) = read_file_blocks(content, False, first_csv, Dialect())
        expected[f"file:{tmp_path}/{i}.csv"] = list(enumerate(block.records))
    with settings(spark, build_split_config(60)):
        files_df, records_df = large_csv.read_each_csv(spark, list(expected), Dialect())
    actual = {
        path: [(0, header)]
        for path, header in sorted_tuples(files_df, "path", "header")
    }
    for path, *record in sorted_tuples(
        files_df.join(records_df, "file"), "path", "record_no", "record"
    ):
        actual[path].append(tuple(record))
    assert actual == expected


def test_malformed_files_raise_descriptive_errors(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "empty.csv", "")
    with pytest.raises(MissingInputError, match="no header"):
        read_csv_records(spark, f"{tmp_path}/empty.csv")

    write_file(tmp_path / "two/a.csv", "x;y\n1;2\n")
    write_file(tmp_path / "two/b.csv", "y;x\n1;2\n")
    with pytest.raises(Exception, match="differing headers"):
        read_csv_records(spark, f"{tmp_path}/two")

    write_file(tmp_path / "open.csv", 'x;y\n1;2\n3;"4\n' + "5;6\n" * 100)
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 200)
    with settings(spark, build_split_config(50)), pytest.raises(
        CheckFailedError, match="record 2 of"
    ):
        read_csv_records(spark, f"{tmp_path}/open.csv")
