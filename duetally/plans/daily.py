"""Daily orchestration across creditors, and exports to the agency's system."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from duetally.errors import require_choice
from duetally.functions.money import total
from duetally.functions.text import digits, or_null
from duetally.operators.dedupe import repeated_keys
from duetally.operators.joins import minus
from duetally.operators.summaries import union_by_name
from duetally.plans import builder, notary, realty
from duetally.plans.outputs import read_stage_result
from duetally.plans.runs import Run
from duetally.session import run_concurrently
from duetally.sinks.layouts import RETURNS_LAYOUT
from duetally.sinks.writers import read_import_files

RUNS = {
    "builder": builder.DAILY_RUN,
    "realty": realty.DAILY_RUN,
    "notary": notary.DAILY_RUN,
}

# (creditor, action) -> (stage, segment SQL expression, amount column)
ACTIONS = {
    ("builder", "additions"): (builder.additions_stage, "carteira", "valor"),
    ("builder", "settlements"): (
        builder.settlements_stage,
        "carteira",
        "valor_parcela",
    ),
    ("builder", "returns"): (builder.returns_stage, "carteira", "valor"),
    ("realty", "additions"): (realty.additions_stage, "carteira", "valor"),
    ("realty", "settlements"): (realty.settlements_stage, "grupo", "valor_parcela"),
    ("realty", "returns"): (realty.returns_stage, "carteira", "valor"),
    ("notary", "additions"): (notary.additions_stage, "campanha", "valor"),
    ("notary", "settlements"): (
        notary.settlements_stage,
        "IF(motivo IS NULL, 'com_custas', 'checagem')",
        "valor_parcela",
    ),
}

MIRROR_FOLDER = "builder/agency_ledger"


def run_creditors(
    run: Run,
    creditors: Collection[str],
    only_stage: str | None = None,
    skip_extraction: bool = False,
) -> DataFrame:
    """Run and publish the creditors' daily pipelines concurrently, and summarise their stages.

    A failure in one creditor's pipeline does not prevent the others from being published.
    """
    for name in creditors:
        require_choice("a creditor", name, RUNS)
    pipelines = [pipeline for name, pipeline in RUNS.items() if name in creditors]
    if only_stage:
        require_choice(
            "a stage", only_stage, {name: None for p in pipelines for name in p.stages}
        )
        pipelines = [
            pipeline for pipeline in pipelines if only_stage in pipeline.stages
        ]
    tasks = [
        partial(pipeline.publish, run, only_stage, skip_extraction)
        for pipeline in pipelines
    ]
    return union_by_name(run_concurrently(run.spark, tasks))


def all_creditors_run(
    spark: SparkSession,
    data_dir: str,
    creditors: Collection[str] = tuple(RUNS),
    **options,
) -> DataFrame:
    """Run the selected creditors' pipelines and aggregate the day's actions by segment."""
    run = Run(spark, data_dir, **options)
    run_creditors(run, creditors)
    debtor = or_null(digits("cpfcnpj_cliente"))
    titles = union_by_name(
        run.rows(stage)
        .select(lit(creditor), lit(action), expr(segment_expr), debtor, amount_col)
        .toDF("creditor", "action", "segment", "debtor", "amount")
        for (creditor, action), (stage, segment_expr, amount_col) in ACTIONS.items()
        if creditor in creditors
    )
    return titles.groupBy("creditor", "action", "segment").agg(
        count("*").alias("rows_out"),
        count_distinct("debtor").alias("debtors"),
        total("amount").alias("total"),
    )


def layout_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the builder's returns as import files and read back the text the importer will get."""
    run = Run(spark, data_dir, **options)
    returns = run.rows(builder.returns_stage)
    with run.output("builder/returns_export") as out:
        out.export("import", returns, RETURNS_LAYOUT, split_by="carteira")
    exported_df = read_import_files(
        spark, f"{out.folder}/import", RETURNS_LAYOUT, split_by="carteira"
    )
    return exported_df.select(returns.columns)


def build_ledger_changes(
    additions: DataFrame, settlements: DataFrame, returns: DataFrame, run_date: date
) -> DataFrame:
    """Union additions, settlements and returns into ledger changes; only additions set `valor`."""
    run_date_col = lit(run_date)
    null_col = lit(None)
    changes = (
        additions.select("parcela", lit("incluido"), run_date_col, "valor", null_col),
        settlements.select(
            "numero_doc", lit("baixado"), "dt_pagamento", null_col, "valor_recebido"
        ),
        returns.select("parcela", lit("devolvido"), run_date_col, null_col, null_col),
    )
    columns = ["chave", "situacao", "data_evento", "valor", "valor_recebido"]
    return union_by_name(df.toDF(*columns) for df in changes)


def upsert_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the ledger by key. Both inputs must have unique keys.

    The merge is idempotent. Only additions insert rows; other unmatched changes are ignored.
    """
    joined_df = ledger.join(
        changes.select("chave", struct("*").alias("change")), "chave", "full"
    )
    joined_df = joined_df.filter("situacao IS NOT NULL OR change.situacao = 'incluido'")
    has_change = isnotnull("change")
    updates = {
        column: when(has_change, col(f"change.{column}")).otherwise(col(column))
        for column in ("situacao", "data_evento", "valor_recebido")
    }
    merged_df = joined_df.withColumns(
        updates | {"valor": coalesce("change.valor", "valor")}
    )
    return merged_df.drop("change")


def agency_ledger_merge(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge the builder's additions, settlements and returns into a mirror of the agency's ledger.

    The mirror is initialised from the agency's cleaned titles, and later runs append any new agency
    titles. Each merge writes a new version atomically, so an interrupted run leaves either the old
    ledger or the new one, never a partial update.
    """
    run = Run(spark, data_dir, **options)
    run.publish_all(builder.TREATMENT)
    agency_df = builder.get_agency_titles(run).selectExpr(
        "chave",
        "movimentacoes_id",
        "'inalterado' AS situacao",
        "CAST(NULL AS date) AS data_evento",
        "valor",
        "CAST(NULL AS decimal(18,2)) AS valor_recebido",
    )
    if version := run.latest(MIRROR_FOLDER):
        existing_df = read_stage_result(spark, version)
        ledger = existing_df.unionByName(minus(agency_df, existing_df, unique=True))
    else:
        with run.output(MIRROR_FOLDER) as out:
            ledger = out.store(agency_df)
    stages = (builder.additions_stage, builder.settlements_stage, builder.returns_stage)
    # Reuse the settlements, since the returns stage also depends on them.
    with run.holding(
        {builder.settlements_stage: ["numero_doc", "dt_pagamento", "valor_recebido"]}
    ):
        changes = build_ledger_changes(*map(run.rows, stages), run.day)
    with run.output(MIRROR_FOLDER) as out:
        merged_df = out.store(upsert_ledger_changes(ledger, changes))
        out.require_none(
            repeated_keys(merged_df, "chave"), "titles have several changes"
        )
    return merged_df
