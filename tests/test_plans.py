"""The plans read only what they need and stay in the JVM."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from duetally.plans import builder, configured, daily, verification
from duetally.plans.outputs import Output
from duetally.plans.runs import Run
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    def explained(rows) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            rows.explain("formatted")
        return capsys.readouterr().out

    return explained


@pytest.mark.parametrize("creditor", daily.RUNS)
def test_no_stage_needs_python_a_window_a_product_or_a_broadcast(
    spark, tiny, plan_of, creditor
):
    run = Run(spark, tiny)
    for stage in daily.RUNS[creditor].reported:
        plan = plan_of(run.rows(stage))
        unwanted = ["Python", "Window", "CartesianProduct", "Broadcast"]
        assert [operator for operator in unwanted if operator in plan] == [], stage.name


def test_the_agencys_keys_are_read_with_pushed_filters_and_five_columns(
    spark, tiny, plan_of
):
    plan = plan_of(
        builder.get_agency_titles(Run(spark, tiny)).select("chave")
    ).splitlines()
    pushed = [line for line in plan if line.startswith("PushedFilters")]
    schemas = [line for line in plan if line.startswith("ReadSchema")]
    assert pushed and all("EqualTo(cod_credor,1)" in line for line in pushed)
    assert {line.count(",") + 1 for line in schemas} == {5}


@pytest.mark.parametrize(
    "job",
    [
        builder.builder_returns,
        builder.builder_contacts,
        verification.reconcile_invariants,
        verification.realty_invariants,
        verification.run_comparison,
    ],
    ids=lambda job: job.__name__,
)
def test_a_job_treats_each_ledger_once(spark, tiny, monkeypatch, job):
    scans = Counter()

    def counting(writer, path, write=DataFrameWriter.parquet):
        leaves = (
            writer._df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
        )
        while leaves.hasNext():
            if (leaf := leaves.next()).nodeName() == "LogicalRelation":
                scans[leaf.relation().location().rootPaths().head().getName()] += 1
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counting)
    monkeypatch.setattr(Output, "cached", lambda out, rows: rows)
    job(spark, tiny)
    # A treatment scans its rows, their keys, and the one column of the reference day. The agency's
    # table is scanned for its titles, their keys, and the litigation list.
    assert 0 < scans["builder_ledger.parquet"] + scans["realty_ledger.parquet"] <= 3
    assert 0 < scans["agency_titles.parquet"] <= 3


def test_built_in_steps_store_each_side_once_and_subtract_nothing(
    spark, tiny, monkeypatch
):
    stored, store = [], configured.materialised
    monkeypatch.setattr(
        configured, "materialised", lambda rows: stored.append(1) or store(rows)
    )
    monkeypatch.delattr(configured, "_by_subtraction")
    assert (
        not configured.configured_rejects(spark, tiny)
        .filter("motivo = 'duplicate'")
        .isEmpty()
    )
    assert len(stored) == 2
