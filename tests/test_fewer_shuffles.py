"""Tests that bucketing and Bloom-filtered lookups match plain joins while shuffling less data."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from duetally.errors import StageFailedError
from duetally.operators import dedupe, rules, segments
from duetally.operators.joins import intersect, minus
from duetally.operators.membership import BloomFilteredList, filter_with_key_pruning
from duetally.plans import builder, builder_sql, notary, realty
from duetally.plans.common import accepted, rejected, write_cleaning_results
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, Stage
from duetally.session import materialised
from duetally.streaming.drop_folder import Standing, reconcile_files
from tests.support import (
    assert_matches_sql,
    to_multiset,
    current,
    make_df,
    metrics,
    settings,
    sorted_tuples,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "100"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_with_shuffle_bytes(df) -> tuple[list, int]:
    """Return the collected rows and the total shuffle bytes written. AQE must be disabled."""
    rows = df.collect()
    shuffle_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_bytes += node.metrics().apply("shuffleBytesWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return rows, shuffle_bytes


def test_reused_bucketed_outputs_join_without_exchange(spark, tiny, tmp_path):
    stages = [realty.payments_stage, *realty.TREATMENT]
    Run(spark, tiny, tmp_path, key_buckets=8).publish_all(stages)
    assert spark.catalog.listTables() == []
    run = Run(spark, tiny, tmp_path, reuse_outputs=True)
    baseline_run = Run(spark, tiny)
    for stage in realty.TREATMENT:
        assert to_multiset(run.rows(stage).collect()) == to_multiset(
            baseline_run.rows(stage).collect()
        )
    assert (
        metrics(tmp_path / "realty/treat")["rows_out"]
        == realty.treated_ledger(baseline_run).count()
    )

    agency_df = realty.held_titles(run)
    cleaned_df = realty.treated_ledger(run)
    rule_chain = realty.build_return_rules(
        realty.filter_open_instalments(cleaned_df), run.rows(realty.payments_stage)
    )
    with settings(spark, NO_BROADCASTS):
        anti_join_plan = get_executed_plan(minus(cleaned_df, agency_df, unique=True))
        returns_plan = get_executed_plan(
            rules.evaluate_rule_chain(agency_df, rule_chain)
        )
    assert (
        "Exchange" not in anti_join_plan and anti_join_plan.count("Bucketed: true") == 2
    )
    assert returns_plan.count("Bucketed: true") == 2
    assert not re.search("(?s)Exchange.*Bucketed: true", returns_plan)


def test_builder_run_matches_sql_with_bucketing_and_bloom_filters(spark, tiny):
    with settings(spark, TINY_BROADCASTS):
        result_df = builder.builder_full_run(spark, tiny, key_buckets=3)
    assert_matches_sql(
        result_df.columns, result_df.collect(), builder_sql.BUILDER_FULL_RUN, tiny
    )


@pytest.mark.parametrize("treated", [0, 100])
def test_rejected_rows_with_same_key_are_distributed_across_buckets(
    spark, tmp_path, treated
):
    df = spark.range(900).selectExpr(
        "id",
        f"IF(id < {treated}, string(id), '-') AS chave",
        f"IF(id < {treated}, NULL, 'blank') AS motivo",
    )
    stage = Stage(
        "treat", "a b%", lambda run, out: write_cleaning_results(out, df, unique=True)
    )
    published_df = Run(spark, tmp_path, tmp_path, key_buckets=4).publish(stage)
    assert sorted_tuples(published_df, *df.columns) == sorted_tuples(df)
    assert (accepted(published_df).count(), rejected(published_df).count()) == (
        treated,
        900 - treated,
    )
    files = (current(tmp_path / "a b%") / "rows/lote=rejected").glob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert len(row_counts) == 4 and max(row_counts) < 300


@pytest.mark.parametrize(("keys", "problem"), [("ac", "lost: c"), ("ab", "open: b")])
def test_keys_are_validated_against_unique_key_tables(spark, tmp_path, keys, problem):
    df, required_df, forbidden_df = (
        make_df(spark, "chave string", values) for values in (keys, "ab", "bz")
    )

    def build(run, out):
        out.require_keys(df, {"lost": required_df}, {"open": forbidden_df}, unique=True)

    with pytest.raises(StageFailedError, match=problem):
        Run(spark, tmp_path, tmp_path).publish(Stage("returns", "returns", build))


def test_large_list_lookup_avoids_shuffling_ledger(spark):
    titles_df = spark.range(40_000).selectExpr(
        "IF(id % 3 = 0, '123.456', nullif(string(id * 101), 101)) AS cpfcnpj_cliente",
        "sha2(string(id), 512) AS note",
    )
    lookup_df = spark.range(4000).selectExpr("string(id % 3000 * 7) AS documento")

    def run_lookups():
        flagged_df = rules.MembershipRule("cpfcnpj_cliente", lookup_df).judge(
            titles_df, "free"
        )
        return collect_with_shuffle_bytes(
            segments.add_portfolio_by_list(flagged_df, lookup_df, lengths=None)
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with settings(spark, NO_BROADCASTS):
            expected, baseline_bytes = run_lookups()
        with settings(spark, TINY_BROADCASTS):
            actual, optimised_bytes = run_lookups()
    assert to_multiset(actual) == to_multiset(expected) and not all(
        row.free for row in actual
    )
    assert optimised_bytes < baseline_bytes / 10


@pytest.mark.parametrize(("max_bytes", "let_through"), [(1 << 20, 0.02), (64, 1.0)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bytes, let_through
):
    bloom_list = BloomFilteredList(
        spark.range(5000).selectExpr("string(id)"), max_bytes
    )
    flagged_df = bloom_list.sifted(
        spark.range(50_000), col("id").cast("string"), "maybe"
    )
    rates_df = flagged_df.groupBy(col("id") < 5000).agg(avg(col("maybe").cast("int")))
    (_, false_positive_rate), (_, true_positive_rate) = sorted_tuples(rates_df)
    assert (
        true_positive_rate == 1 and let_through / 4 < false_positive_rate <= let_through
    )


def assert_shuffle_reduced(spark, build_df, broadcast_config=TINY_BROADCASTS) -> None:
    """Assert that the result matches plain shuffle joins with under a fifth of the shuffle bytes."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with settings(spark, NO_BROADCASTS):
            expected, baseline_bytes = collect_with_shuffle_bytes(build_df())
        with settings(spark, broadcast_config):
            actual, optimised_bytes = collect_with_shuffle_bytes(build_df())
    assert expected and to_multiset(actual) == to_multiset(expected)
    assert optimised_bytes < baseline_bytes / 5


@pytest.mark.parametrize(
    "mark",
    [
        lambda df: dedupe.flag_all_duplicates(df, "chave", "row_id", "copy"),
        lambda df: dedupe.flag_duplicates_after_first(
            df, "chave", "row_id", "copy", expr("aging > 0")
        ),
        lambda df: dedupe.add_duplicate_counts(df, "chave", "row_id", how="inner"),
        lambda df: notary.assign_campaign(df, 3),
    ],
    ids=["all copies", "later copies", "only copies", "mixed ages"],
)
def test_only_rows_with_duplicate_keys_are_shuffled(spark, mark):
    df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "nullif(string(IF(id < 600, id div 3, id)), '1') AS chave",
        "id % 7 AS aging",
        "sha2(string(id), 512) AS note",
    )
    assert_shuffle_reduced(spark, lambda: mark(df))


@pytest.mark.parametrize("output", ["additions", "settlements", "contacts"])
def test_only_titles_needed_by_output_are_shuffled(spark, output):
    string_columns = (
        *builder.ADDITION_COLUMNS,
        *builder.PAYMENT_COLUMNS,
        "cpfcnpj_limpo",
    )
    titles_df = spark.range(10_000).toDF("row_id")
    titles_df = titles_df.withColumns(
        dict.fromkeys(string_columns, expr("string(row_id)"))
        | dict.fromkeys(
            ["nome_razao_social", "email"], expr("sha2(string(row_id), 512) || '@'")
        )
    )
    agency_df = titles_df.selectExpr(
        "chave", "IF(row_id < 200, 'Aberto', 'Pago') AS status_titulo"
    )
    build_fns = {
        "additions": lambda: builder.find_additions(
            titles_df, agency_df.filter("chave >= '11'"), None
        ),
        "settlements": lambda: builder.find_settlements(titles_df, agency_df),
        "contacts": lambda: builder.find_contacts(
            titles_df.filter("row_id < 200"), titles_df, lit("")
        ),
    }
    assert_shuffle_reduced(spark, build_fns[output])


def test_joining_outcomes_avoids_shuffling_ingested_ledger(spark, tmp_path):
    # Synthetic ledger: two files with the same titles. The agency is missing the first 50.
    records_df = spark.range(6000, numPartitions=2).selectExpr(
        "id div 3000 AS attachment_id",
        "int(id % 3000 + 1) AS record_no",
        "TIMESTAMP_NTZ '2025-10-30' AS received_at",
        "string(record_no % 10) AS cpfcnpj_cliente",
        "sha2(string(id), 512) || sha2(string(-id), 512) AS nome_razao_social",
        "string(least(record_no, 2990)) AS numero_contrato",
        "'1' AS parcela",
        "IF(record_no = 100, NULL, '01/01/2025') AS vencimento",
        "'10,00' AS valor",
        "IF(record_no BETWEEN 51 AND 70, 'BAIXADO', 'EM ABERTO') AS status_titulo",
        "'ITBI' AS tipo_parcela",
        "'Parque' AS empreendimento",
    )
    agency_df = spark.range(51, 3000).selectExpr(
        "id || '-1' AS chave", "'Aberto' AS status_titulo"
    )
    empty_df = make_df(spark, "documento string", []).limit(0)
    out, cached_dfs = Output(spark), []
    out.cached = lambda df: cached_dfs.append(df) or materialised(df)
    with settings(spark, TINY_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        reference_data = Standing(agency_df, empty_df, empty_df)
        reconcile_files(
            Run(spark, tmp_path), out, materialised(records_df), reference_data
        )
        rows, shuffle_bytes = collect_with_shuffle_bytes(cached_dfs[-1])
    outcomes = Counter(row.outcome for row in rows)
    assert outcomes == {"added": 100, "settled": 40, "rejected": 22, "no_action": 5838}
    assert shuffle_bytes < sum(len(row.nome_razao_social) for row in rows) / 10


@pytest.mark.parametrize(
    ("choose", "kept"), [(minus, [1, 2, 4, 5]), (intersect, [3, 6])]
)
def test_key_pruning_preserves_duplicate_and_null_keys(spark, choose, kept):
    df = make_df(
        spark, "id int, chave string", enumerate(["a", "a", "b", None, None, "b"], 1)
    )
    other_df = make_df(spark, "chave string", ["b", "z", None])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            sorted(
                row.id
                for row in filter_with_key_pruning(choose, df, other_df).collect()
            )
            == kept
        )


def test_large_ledger_with_few_overdue_debtors_is_not_shuffled_by_debtor(spark):
    titles_df = spark.range(20_000).selectExpr(
        "nullif(string(id % 50), '1') AS debtor",
        "DATE '2025-01-01' - nullif(int(id % 100), 95) AS due",
        "sha2(string(id), 512) AS note",
    )
    rule = rules.OverdueDebtorRule("debtor", "due", date(2025, 1, 1))
    broadcast_config = {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    assert_shuffle_reduced(
        spark, lambda: rule.judge(titles_df, "late"), broadcast_config
    )
