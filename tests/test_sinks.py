"""Tests for import files, segment partition directories and versioned outputs."""

from datetime import date
from decimal import Decimal

import pytest

from duetally.sinks import writers
from duetally.sinks.layouts import Constant
from duetally.sinks.versions import VersionedFolder
from tests.support import read_csv_rows, make_df, list_segments, sorted_tuples

EDGE_CASE_TEXTS = [
    " pad\t",
    "a;b",
    '"',
    'a""b',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#x",
    "ção",
    "",
]


def test_layout_uses_first_existing_column_constant_or_blank(spark, tmp_path):
    df = make_df(
        spark,
        "due date, v decimal(18,2)",
        [(date(2024, 2, 5), Decimal("-1234.50")), (None, None)],
    )
    layout = {
        "DT. X": ["absent", "due"],
        "V": "v",
        "STATUS": Constant("98"),
        "NOTE": "absent",
    }
    writers.write_import_files(df.coalesce(1), str(tmp_path / "out"), layout)
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == "DT. X;V;STATUS;NOTE\n05/02/2024;-1234,50;98;\n;;98;\n"


def test_import_files_round_trip_special_characters(spark, tmp_path):
    rows = [(text, str(n), text, "ab"[n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)]
    df = make_df(spark, "first string, n string, last string, part string", rows)
    layout = {"FIRST": "first", "N": "n", "LAST": "last"}
    path = tmp_path / "out"
    writers.write_import_files(df, str(path), layout, "part")
    assert sorted_tuples(
        writers.read_import_files(spark, str(path), layout, "part")
    ) == sorted(rows)
    assert sorted(record["LAST"] for record in read_csv_rows(path)) == sorted(
        EDGE_CASE_TEXTS
    )


def test_unsafe_segment_names_get_distinct_partition_directories(spark, tmp_path):
    df = make_df(
        spark, "s string", ["Lote 1", "SÃO", "SÂO", "../x", "y" * 900, "y" * 901, ""]
    )
    writers.write_table(df, str(tmp_path / "out"), "s")
    partition_names = list_segments(tmp_path / "out")
    assert len(partition_names) == 7
    assert "Lote 1" in partition_names
    stored_df = writers.read_written_table(spark, str(tmp_path / "out"), df.schema)
    assert sorted_tuples(stored_df) == sorted_tuples(df)


def test_only_committed_versions_are_visible_and_conflicting_commits_fail(
    spark, tmp_path
):
    versions = VersionedFolder(spark, str(tmp_path))
    first = versions.begin()
    concurrent = versions.begin()
    assert versions.latest() is None
    versions.commit(first, note="ção")
    with pytest.raises(FileExistsError):
        versions.commit(concurrent)
    assert (versions.latest().folder, versions.latest().facts) == (
        first.folder,
        {"note": "ção"},
    )
    assert versions.begin().number == 2


def test_byte_order_mark_is_written_to_every_part_file_and_skipped_on_read(
    spark, tmp_path
):
    df = spark.range(6, numPartitions=3).selectExpr("id", "id % 2 AS part")
    layout, path = {"Nº": "id"}, tmp_path / "out"
    writers.write_import_files(df, str(path), layout, "part", byte_order_mark=True)
    headers = [file.read_bytes().split(b"\n")[0] for file in path.rglob("*.csv")]
    assert headers == ["Nº".encode("utf-8-sig")] * 6
    assert (
        len(sorted_tuples(writers.read_import_files(spark, str(path), layout, "part")))
        == 6
    )
