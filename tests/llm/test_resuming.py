"""Tests for resuming interrupted pipeline stages."""

import pytest
from pyspark.errors import PySparkException

from duetally.llm.resuming import run_resumable_stages
from tests.llm.corpus import documents
from tests.support import values


@pytest.fixture
def start(spark, tmp_path):
    """Provide a runner for SQL filter stages that returns the remaining IDs and executed stages."""
    data_dir = f"{tmp_path}/a corpus"
    documents(spark, [(n, "text") for n in range(6)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def run_stages(**filters: str) -> tuple[list[int], list[str]]:
        executed = []

        def make_stage(name: str):
            return name, lambda spark, df, folder: executed.append(name) or df.filter(
                filters[name]
            )

        result_df = run_resumable_stages(
            spark, [*map(make_stage, filters)], data_dir, f"{tmp_path}/work"
        )
        return values(result_df, "doc_id"), executed

    return run_stages


def test_restart_resumes_after_last_completed_stage(start):
    with pytest.raises(PySparkException, match="stopped"):
        start(
            even="doc_id % 2 = 0", late="IF(doc_id = 4, raise_error('stopped'), true)"
        )
    assert start(even="doc_id % 2 = 0", late="doc_id > 0") == ([2, 4], ["late"])
    assert start(even="doc_id % 2 = 0", late="doc_id > 0") == ([2, 4], [])


def test_stage_reruns_when_upstream_stages_or_inputs_change(spark, start, tmp_path):
    assert start(late="doc_id > 5") == ([], ["late"])
    assert start(even="doc_id % 2 = 0", late="doc_id > 5") == ([], ["even", "late"])
    new_docs_df = documents(spark, [(8, "text")])
    new_docs_df.write.mode("append").parquet(f"{tmp_path}/a corpus/documents.parquet")
    assert start(even="doc_id % 2 = 0", late="doc_id > 5") == ([8], ["even", "late"])
