"""Tests that each job with a DuckDB reference query returns exactly the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from duetally.catalog import jobs
from duetally.plans import raw_runs
from tests.scrambling import write_fuzzed_copy
from tests.support import assert_matches_sql, add_raw_files, write_inputs


def get_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = jobs()
SQL_STATEMENTS = {name: sql for name, job in JOBS.items() if (sql := get_job_sql(job))}


def build_test_cases(job_names, inputs: list[str]) -> list[tuple[str, str]]:
    """Pair each job with each input. Skip empty input for raw-file jobs, which fail on it by design."""
    raw_jobs = {
        name for name, job in JOBS.items() if job.__module__ == raw_runs.__name__
    }
    return [
        (name, data)
        for data in inputs
        for name in job_names
        if data != "empty" or name not in raw_jobs
    ]


@pytest.fixture(scope="module")
def inputs(spark, small, tmp_path_factory):
    return {
        "sample": small,
        "scrambled": add_raw_files(
            write_fuzzed_copy(small, tmp_path_factory.mktemp("scrambled"))
        ),
        "empty": add_raw_files(write_inputs(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(spark, inputs, request):
    """Yield futures for the selected cases, run concurrently as jobs mostly idle on small tables."""

    def run_job(name, data):
        result_df = JOBS[name](spark, inputs[data])
        return result_df.columns, result_df.collect()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, case["name"], case["data"])
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"), build_test_cases(SQL_STATEMENTS, ["sample", "scrambled", "empty"])
)
def test_job_matches_reference_sql(results, inputs, name, data):
    columns, rows = results[name, data].result()
    assert rows or data == "empty"
    assert_matches_sql(columns, rows, SQL_STATEMENTS[name], inputs[data])


@pytest.mark.parametrize(
    ("name", "data"),
    build_test_cases(
        sorted(JOBS.keys() - SQL_STATEMENTS.keys()), ["scrambled", "empty"]
    ),
)
def test_job_without_sql_handles_fuzzed_and_empty_inputs(results, name, data):
    columns, rows = results[name, data].result()
    assert columns
    assert rows or data == "empty"
