"""Tests for the pipeline on a corpus with injected defects, and for each stage on edge cases."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, spam
from tests.llm.test_packing import assert_gapless
from tests.support import to_multiset, make_df, sorted_tuples, values

CLEAN = [(n, prose(n, 80), "aa") for n in range(240)]
SPAM = [(n, spam(n, 80), "aa") for n in range(300, 360)]
INJECTED_CASES = [
    (400, prose("too short", 12), "aa"),
    (401, prose(7, 80)[0].lower() + prose(7, 80)[1:], "aa"),
    (402, prose(8, 80) + " Theing.", "aa"),
    (403, prose(8, 80) + " Theing ander.", "aa"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, CLEAN + SPAM + INJECTED_CASES).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(row[0], 1) for row in CLEAN[:200]] + [(row[0], 0) for row in SPAM[:48]]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered_df.schema == docs_df.schema
        dropped_ids[name], docs_df = (
            values(docs_df.exceptAll(filtered_df), "doc_id"),
            filtered_df,
        )
    assert dropped_ids == {
        "quality_classifier": [row[0] for row in SPAM],
        "quality_rules": [400],
        "exact_dedup": [7],
        "near_dedup": [402, 403],
    }


def test_pipeline_packs_remaining_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert values(packed_df, "doc_id") == [n for n in range(240) if n != 7] + [401]
    assert_gapless(packed_df, 4096)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_edge_case_rows(spark, folder, odd_docs, no_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, no_docs, folder).collect() == []
    result_df = stage(spark, odd_docs, folder)
    assert {4, 5, 2**62, None} <= set(values(result_df, "doc_id"))
    if name != "packing":
        assert result_df.columns == odd_docs.columns
        assert to_multiset(sorted_tuples(result_df, "doc_id", "text")) <= to_multiset(
            EDGE_CASE_ROWS
        )
        assert set(sorted_tuples(result_df, "kept", "score", "row_key")) == {
            ("mine",) * 3
        }
