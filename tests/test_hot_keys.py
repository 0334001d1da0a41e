"""Data skew tests: with broadcasts disabled, a key with a third of the rows is split across tasks."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from duetally.operators import dedupe, joins, ordering, rules, segments
from duetally.plans import notary
from duetally.sources import text_lines
from tests.support import settings, sorted_tuples

ROW_COUNT = 120_000

# Scale down Spark's size thresholds so that the small test dataset behaves like a large table.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def rows(spark):
    with settings(spark, LARGE_SCALE_CONFIG):
        ids_df = spark.range(ROW_COUNT, numPartitions=16)
        yield ids_df.selectExpr("id", "string(if(id % 3 = 0, -1, id div 4)) AS chave")


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    tagged_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    partition_stats = (
        tagged_df.groupBy("task").agg(count("*"), F.max("content")).collect()
    )
    return max(size for _, size, _ in partition_stats) / sum(
        size for _, size, _ in partition_stats
    )


def test_plain_join_to_aggregate_remains_skewed(rows):
    assert (
        get_max_partition_share(
            rows.join(rows.groupBy("chave").count(), "chave", "left")
        )
        > 0.33
    )


def test_lookup_splits_skewed_partition(rows):
    assert (
        get_max_partition_share(
            joins.lookup(rows, rows.groupBy("chave").count(), "chave")
        )
        < 0.12
    )


def test_chained_lookups_on_same_key_both_split_skewed_partition(rows):
    flagged_df = joins.flag_matches(rows, rows.filter("id % 2 = 0"), "a")
    assert (
        get_max_partition_share(
            joins.flag_matches(flagged_df, rows.filter("id % 5 = 0"), "b")
        )
        < 0.12
    )


def test_left_join_details_splits_skewed_right_side(rows):
    titles_df = rows.select("chave").distinct()
    assert get_max_partition_share(joins.left_join_details(titles_df, rows)) < 0.12


def test_flag_all_duplicates_avoids_skew_without_aqe(spark, rows):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_share(
                dedupe.flag_all_duplicates(rows, "chave", "id", "copy")
            )
            < 0.12
        )


def test_add_row_number_distributes_hot_key_across_tasks(rows):
    assert (
        get_max_partition_share(ordering.add_row_number(rows, ["chave"], "id", "n"))
        < 0.12
    )


def test_row_number_tie_breaking_is_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id % 7 AS score", "string(id) AS chave")
    expected = [(*row, rank) for rank, row in enumerate(sorted_tuples(df), 1)]
    for num_partitions in (1, 5):
        ranked_df = ordering.add_row_number(
            df.repartition(num_partitions), [], "score", "n", ties=["chave"]
        )
        assert sorted_tuples(ranked_df) == expected


def test_salted_lookup_join_avoids_skew_without_aqe(spark, rows):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts_df = rows.groupBy("chave").count()
        assert (
            get_max_partition_share(
                joins.salted_lookup_join(rows, counts_df, "chave", "id")
            )
            < 0.12
        )


def test_document_lookups_avoid_skew_from_one_debtor(rows):
    titles_df = rows.selectExpr(
        "id", "chave AS cpfcnpj_cliente", "DATE '2020-01-01' AS vencimento"
    )
    lookup_df = rows.filter("id % 2 = 0").selectExpr("chave AS documento")
    overdue_rule = rules.OverdueDebtorRule(
        "cpfcnpj_cliente", "vencimento", date(2025, 1, 1)
    )
    for rule in (rules.MembershipRule("cpfcnpj_cliente", lookup_df), overdue_rule):
        assert get_max_partition_share(rule.judge(titles_df, "verdict")) < 0.12
    assert (
        get_max_partition_share(
            segments.add_portfolio_by_list(titles_df, lookup_df, lengths=None)
        )
        < 0.12
    )


def test_protest_reconciliation_avoids_skew_from_duplicate_protocols(spark, rows):
    string_columns = [
        "nome_razao_social",
        "cpfcnpj_cliente",
        "cnpj_credor",
        "valor",
        "vencimento",
    ]
    protests_df = rows.selectExpr(
        "id AS row_id", "id AS movimentacoes_id", "chave", "'A' AS status_titulo"
    ).withColumns(dict.fromkeys(string_columns, lit("")))
    other_df = protests_df.filter("row_id % 3000 = 1")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_share(notary.find_pending_protests(protests_df, other_df))
            < 0.12
        )
        assert (
            get_max_partition_share(notary.find_removed_protests(protests_df, other_df))
            < 0.12
        )


def test_line_parsing_avoids_skew_from_one_large_file(rows):
    lines_df = rows.selectExpr(
        "chave AS file_id",
        "int(id % 40) AS line_no",
        "concat('Id Name ', id) AS line_text",
    ).withColumn("line_text", expr("if(line_no = 1, 'Id Name', line_text)"))
    assert (
        get_max_partition_share(text_lines.with_fields(lines_df, ["Id", "Name"])) < 0.12
    )
