"""Test ingestion of API responses stored as files. All responses, valid or not, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import datasource

from duetally.errors import MissingInputError
from duetally.plans.page_folders import page_folder_ingest
from duetally.sources.stored_pages import PageReader, parse_page_path, build_page_path
from tests.support import current, sorted_tuples, write_file


def page(*due_dates: str) -> str:
    return json.dumps(
        {"rows": [{"VENCIMENTO": due, "VALOR_ORIGINAL": 1.5} for due in due_dates]}
    )


def write_api_calls(folder, calls) -> None:
    """Write each (pull_id, page_no, http_status, body) call to a file, with a page size of two."""
    for i, (*metadata, body) in enumerate(calls):
        call = dict(zip(("pull_id", "page_no", "http_status"), metadata))
        call |= {
            "response_id": i,
            "page_size": 2,
            "fetched_at": datetime(2025, 1, 1, i),
        }
        write_file(folder / build_page_path(call), body)


def test_reports_all_pulls_and_stores_only_complete_ones(spark, tmp_path):
    full = page("2024-01-01", "2020-01-01")
    partial = page("2024-12-31")
    write_api_calls(
        tmp_path / "answers",
        [
            *[
                (1, 1, 503, ""),
                (1, 1, 200, full),
                (1, 1, 200, partial),
                (1, 2, 200, partial),
            ],
            *[
                (1, 3, 200, full),
                (2, 1, 200, full),
                (2, 3, 200, ""),
                (2, 2, 500, partial),
            ],
            *[
                (3, 1, 200, full),
                (3, 2, 200, ""),
                (3, 4, 200, partial),
                (4, 1, 200, full),
            ],
            *[
                (5, 2, 200, partial),
                (6, 1, 200, b'{"rows": "\xe9"}'),
                (7, 1, 200, "{}"),
            ],
        ],
    )
    write_file(tmp_path / "answers/pull_id=1/.being-written", "{")
    write_file(tmp_path / "answers/_README", "")
    due_range = {"due_from": date(2024, 1, 1), "due_to": date(2024, 12, 31)}
    df = page_folder_ingest(
        spark, str(tmp_path), item_path="rows", output_dir=tmp_path, **due_range
    )
    assert [(*row[:5], row[5].hour, *row[6:]) for row in sorted_tuples(df)] == [
        (1, "complete", 2, 5, 1, 4, 3, 2, Decimal(3)),
        (2, "missing_page", 2, 3, 1, 7, 0, 0, 0),
        (3, "invalid_json", 2, 3, 0, 10, 0, 0, 0),
        (4, "missing_page", 2, 1, 0, 11, 0, 0, 0),
        (5, "missing_page", 1, 1, 0, 12, 0, 0, 0),
        (6, "invalid_json", 1, 1, 0, 13, 0, 0, 0),
        (7, "complete", 1, 1, 0, 14, 0, 0, 0),
    ]
    stored_df = spark.read.parquet(
        str(current(tmp_path / "realty/page_folder") / "rows")
    )
    assert sorted_tuples(stored_df, "pull_id", "page_no", "item_no") == [
        (1, 1, 1),
        (1, 2, 1),
    ]


def test_pull_filter_prunes_other_partitions(spark, tmp_path):
    folder = tmp_path / "stored answers"
    write_api_calls(folder, [(pull_id, 1, 200, "{}") for pull_id in (1, 2, 3)])
    write_file(folder / "pull_id=2/unreadable.json", "{}")
    df = page_folder_ingest(spark, str(tmp_path), str(folder), pulls=[1, 3, 9])
    assert sorted_tuples(df, "pull_id", "status") == [(1, "complete"), (3, "complete")]
    with pytest.raises(Exception, match="unreadable.json does not describe a call"):
        page_folder_ingest(spark, str(tmp_path), str(folder))
    with pytest.raises(MissingInputError):
        page_folder_ingest(spark, str(tmp_path))


def test_reader_splits_large_pull_across_tasks_and_returns_unsupported_filters(
    tmp_path,
):
    write_api_calls(tmp_path, [(7 if n < 20 else n, n, 200, "") for n in range(24)])
    reader = PageReader(str(tmp_path), 4)
    status_filter = datasource.EqualTo(("http_status",), 200)
    assert [
        *reader.pushFilters([datasource.LessThan(("pull_id",), 20), status_filter])
    ] == [status_filter]
    sizes = [sum(map(len, reader.read(partition))) for partition in reader.partitions()]
    assert (len(sizes), sum(sizes)) == (4, 20) and max(sizes) <= 6


def test_page_path_round_trips_call_metadata():
    call = {
        "response_id": 2**62,
        "pull_id": -1,
        "page_no": 0,
        "page_size": 5,
        "http_status": 200,
    }
    for timestamp in (datetime(999, 1, 2), datetime(2025, 1, 2, 3, 4, 5, 60)):
        assert parse_page_path(
            build_page_path(call | {"fetched_at": timestamp})
        ) == call | {"fetched_at": timestamp}
