"""Pipelines that start from a creditor's raw data: email attachments or API pages.

Each builds a ledger with deterministic row IDs and runs the creditor's standard stages on it. Output
goes to a separate subfolder because a delivery may be partial: a daily run that reused its cleaned
ledger would return every missing title to the creditor.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, max_by, struct, when

from duetally.errors import MissingInputError
from duetally.functions.logic import first_matching_label
from duetally.functions.text import trimmed
from duetally.operators.joins import flag_matches, lookup, add_key_aggregates
from duetally.operators.ordering import add_row_ids_by_recency
from duetally.plans import (
    builder,
    mailbox,
    notary,
    notary_files,
    realty,
    stored_archives,
)
from duetally.plans.agency import EXTRACT_STAGES
from duetally.plans.common import accepted, counts_by, rejected
from duetally.plans.creditors import REALTY
from duetally.plans.debtor_lists import LITIGATION_STAGES, block_list_stage
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, Stage, stage

API_OUTCOMES = ("superseded", "rejected", "excluded_kind", "at_agency", "added")


def _create_isolated_run(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    skip_extraction: bool,
    options: dict,
) -> Run:
    run = Run(spark, data_dir, **options)
    run.output_dir += f"/{folder}"
    run.reuse_outputs |= skip_extraction
    return run


def _write_ledger(out: Output, df: DataFrame) -> DataFrame:
    ledger = out.store(df, rows_out=count("*"))
    if ledger.isEmpty():
        raise MissingInputError("no ledger row is left of what was delivered")
    return ledger


def _create_builder_ledger_stage(ingest_stage: Stage) -> Stage:
    def build(run: Run, out: Output) -> DataFrame:
        ledger = add_row_ids_by_recency(
            run.rows(ingest_stage), "received_at", "attachment_id", "record_no"
        )
        return _write_ledger(out, ledger)

    return Stage("builder_mail_ledger", "builder/ledger", build)


def builder_mail_run(
    spark: SparkSession,
    data_dir: str,
    skip_extraction: bool = False,
    min_bytes: int = mailbox.MIN_LEDGER_BYTES,
    folder: str | None = None,
    **options,
) -> DataFrame:
    """Build additions and settlements from the builder's emailed ledgers, applying all block lists.

    Uses the latest valid record for each title. The files are partial, so no returns are generated.
    """
    run = _create_isolated_run(
        spark, data_dir, "builder_mail", skip_extraction, options
    )
    run.policy = replace(run.policy, builder_unites_block_lists=True)
    ingest_stage = mailbox.create_ingest_stage(min_bytes, folder)
    ledger_stage = run.tables["builder_ledger"] = _create_builder_ledger_stage(
        ingest_stage
    )
    if not skip_extraction:
        run.publish_all([ingest_stage, *builder.DAILY_RUN.extraction], [ledger_stage])
    action_stages = (builder.additions_stage, builder.settlements_stage)
    run.publish_all([block_list_stage, *builder.TREATMENT], action_stages)

    additions, settlements = map(run.rows, action_stages)
    titles = additions.selectExpr(
        "parcela AS chave", "'inclusao' AS acao", "carteira"
    ).union(settlements.selectExpr("numero_doc", "'baixa'", "carteira"))
    detail_columns = [
        "cpfcnpj_cliente",
        "vencimento",
        "valor",
        "data_base",
        "attachment_id",
        "record_no",
    ]
    return titles.join(
        builder.get_cleaned_ledger(run).select("chave", *detail_columns), "chave"
    )


def _create_notary_ledger_stage(archive_stage: Stage) -> Stage:
    def build(run: Run, out: Output) -> DataFrame:
        protests = run.rows(archive_stage)
        mail_metadata = stored_archives.get_notary_mail_metadata(
            run.table("notary_mail")
        )
        recency_key = struct("received_at", "attachment_id")
        latest_by_sender = out.cached(
            flag_matches(mail_metadata, protests, "usable", "attachment_id")
            .groupBy("sender")
            .agg(
                mailbox.latest_attachment().alias("newest_id"),
                F.max(when(col("usable"), recency_key)).alias("used"),
            )
            .select("sender", "newest_id", "used.*")
        )
        stale_senders = latest_by_sender.filter(
            "newest_id IS DISTINCT FROM attachment_id"
        )
        stale_senders = stale_senders.selectExpr(
            "sender", "newest_id", "attachment_id AS used_id"
        )
        out.export("stale_senders", stale_senders)
        out.record(stale_senders, stale_senders=count("*"))
        selected_attachments = latest_by_sender.select(
            "attachment_id", "received_at", "sender"
        )
        selected_protests = lookup(
            protests, selected_attachments, "attachment_id", "inner"
        )
        ledger = add_row_ids_by_recency(
            selected_protests, "received_at", "attachment_id", "record_no"
        )
        return _write_ledger(out, ledger)

    return Stage("notary_mail_ledger", "notary/ledger", build)


@stage("notary_text_ledger", "notary/ledger")
def text_ledger_stage(run: Run, out: Output) -> DataFrame:
    """Store the rows of all the notary's text files, numbering the latest extraction first."""
    records = run.rows(notary_files.extract_stage)
    records = records.withColumn(
        "received_at", col("dataextracao").cast("timestamp_ntz")
    )
    return _write_ledger(
        out, add_row_ids_by_recency(records, "received_at", "file_id", "line_no")
    )


def notary_mail_run(
    spark: SparkSession,
    data_dir: str,
    skip_extraction: bool = False,
    password: str | None = None,
    from_text_files: bool = False,
    **options,
) -> DataFrame:
    """Build additions, co-debtors and settlements from each notary sender's latest usable archive.

    If a sender's latest archive is unusable, report the sender and fall back to its last usable one.
    Other senders' older archives are not opened. With from_text_files, the ledger is built from the
    output of notary_extract instead.
    """
    run = _create_isolated_run(spark, data_dir, "notary_mail", skip_extraction, options)
    if from_text_files:
        extract_stage = notary_files.extract_stage
        ledger_stage = text_ledger_stage
    else:
        extract_stage = stored_archives.notary_archive_stage(
            ["notary_mail"], password, newest_first=True
        )
        ledger_stage = _create_notary_ledger_stage(extract_stage)
    run.tables["notary_ledger"] = ledger_stage
    if not skip_extraction:
        run.publish_all([extract_stage, *notary.DAILY_RUN.extraction], [ledger_stage])
    run.publish_all(*notary.DAILY_RUN.steps)

    additions, codebtors, settlements = map(run.rows, notary.ACTIONS)
    title_columns = [
        "acao",
        "chave",
        "campanha",
        "cpfcnpj_cliente",
        "vencimento",
        "valor",
    ]
    payment_columns = ["dt_pagamento", "valor_recebido"]
    added = additions.selectExpr("'inclusao'", "parcela", *title_columns[2:]).union(
        codebtors.selectExpr(
            "'codevedor'", "chave", "NULL", "cpfcnpj", "dtanuencia", "custas"
        )
    )
    settled = settlements.selectExpr(
        "IF(motivo IS NULL, 'baixa', 'checagem')",
        *[
            "numero_doc",
            "NULL",
            "cpfcnpj_cliente",
            "dt_vencimento",
            "valor_parcela",
            *payment_columns,
        ],
    )
    return added.toDF(*title_columns).unionByName(
        settled.toDF(*title_columns, *payment_columns), allowMissingColumns=True
    )


def _create_realty_ledger_stage(extract_stage: Stage) -> Stage:
    def build(run: Run, out: Output) -> DataFrame:
        responses = run.table("realty_pages", needs=["fetched_at"])
        pulls = responses.groupBy("pull_id").agg(
            F.max("fetched_at").alias("received_at")
        )
        items = out.cached(lookup(run.rows(extract_stage), pulls, "pull_id"))
        keyed = add_row_ids_by_recency(
            items, "received_at", "pull_id", "item_no", ["page_no"]
        )
        keyed = keyed.withColumn("chave", realty.ledger_key())
        aggregates = {
            "newest_pull": max_by("pull_id", struct("received_at", "pull_id"))
        }
        ledger = add_key_aggregates(keyed, ["chave"], "row_id", aggregates)
        return _write_ledger(
            out, ledger.withColumn("superseded", expr("pull_id != newest_pull"))
        )

    return Stage("realty_api_ledger", "realty/ledger", build, "valor_original")


def _create_item_outcomes_stage(ledger_stage: Stage) -> Stage:
    def build(run: Run, out: Output) -> DataFrame:
        cleaned = run.rows(realty.treat_stage)
        additions = run.rows(realty.additions_stage)
        collectable = realty.filter_collectable(accepted(cleaned), run.policy).select(
            "row_id", "chave"
        )
        with_portfolio = lookup(
            collectable, additions.selectExpr("parcela AS chave", "carteira"), "chave"
        )
        items = flag_matches(
            run.rows(ledger_stage), rejected(cleaned), "faulty", "row_id", unique=True
        )
        items = lookup(
            items,
            with_portfolio.selectExpr("row_id", "carteira", "true AS wanted"),
            "row_id",
        )
        conditions = (
            col("superseded"),
            col("faulty"),
            isnull("wanted"),
            isnull("carteira"),
        )
        outcomes = items.select(
            "pull_id",
            "page_no",
            "item_no",
            "chave",
            first_matching_label(
                dict(zip(API_OUTCOMES, conditions)), API_OUTCOMES[-1]
            ).alias("outcome"),
            "carteira",
            trimmed("cpf").alias("cpfcnpj_cliente"),
            "vencimento",
            col("valor_original").alias("valor"),
        )
        return out.store(outcomes, **counts_by("outcome", API_OUTCOMES))

    return Stage("realty_api_outcomes", "realty/outcomes", build, "valor")


def realty_api_run(
    spark: SparkSession,
    data_dir: str,
    skip_extraction: bool = False,
    item_path: str = "data.items",
    **options,
) -> DataFrame:
    """Build additions from the realty's stored API pages and report the outcome of each item.

    Each title is taken from the latest pull that contains it. Pulls have no status or contact
    fields, so settlements, returns and contact enrichment are skipped.
    """
    run = _create_isolated_run(spark, data_dir, "realty_api", skip_extraction, options)
    extract_stage = realty.create_api_stage(item_path)
    ledger_stage = _create_realty_ledger_stage(extract_stage)
    if not skip_extraction:
        run.publish_all(
            [extract_stage, EXTRACT_STAGES[REALTY], LITIGATION_STAGES[REALTY]],
            [ledger_stage],
        )
    run.tables["realty_ledger"] = run.rows(ledger_stage).filter("NOT superseded")
    run.publish_all(realty.TREATMENT, [realty.additions_stage])
    return run.publish(_create_item_outcomes_stage(ledger_stage))
