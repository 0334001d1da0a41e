"""Test applying filter results to a documents DataFrame."""

import pytest
from pyspark.sql.functions import expr, lit

from duetally.llm.documents import row_key, filter_kept_documents
from duetally.session import borrowed_settings
from tests.llm.corpus import documents
from tests.support import sorted_tuples


def make_filter_results(docs):
    return docs.select(row_key().alias("row_key"), expr("doc_id % 5 != 0 AS kept"))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "1"])
def test_drops_rejected_documents_and_deduplicates_skewed_rows(spark, broadcast_bytes):
    rows = [(n, f"text {n}") for n in range(200)]
    docs = documents(spark, rows + [rows[1]] * 100 + [rows[5]] * 3)
    docs = docs.withColumns(
        dict.fromkeys(["row", "listed", "_match", "_hash"], lit("mine"))
    )
    with borrowed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        filtered_df = filter_kept_documents(docs, make_filter_results(docs))
        assert filtered_df.columns == docs.columns
        assert sorted_tuples(filtered_df, "doc_id", "text") == [
            row for row in rows if row[0] % 5
        ]


def test_text_column_is_not_shuffled(spark, tiny, capsys):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    filter_kept_documents(docs, make_filter_results(docs)).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")[1:]
    exchanges = [node for node in nodes if "Exchange" in node]
    assert (
        exchanges
        and [node for node in exchanges if "row#" in node or "text#" in node] == []
    )
