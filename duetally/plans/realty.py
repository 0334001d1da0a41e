"""The realty's daily reconciliation.

The realty's ledger contains only unpaid instalments; payments arrive in a separate feed. A title
missing from the ledger is settled; one that is no longer open and earned no fee is returned.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from duetally.functions.dates import parse_date
from duetally.functions.keys import title_key
from duetally.functions.logic import concat_matching_labels, first_matching_label
from duetally.functions.money import MONEY_TYPE, parse_amount, plain_number
from duetally.functions.text import folded, normalised_isin, is_blank, or_null
from duetally.operators import contacts, rules
from duetally.operators.columns import (
    find_first_existing_column,
    rename_columns,
    require_columns,
    parse_columns,
    optional_text_column,
    trim_string_columns,
)
from duetally.operators.dedupe import flag_all_duplicates
from duetally.operators.joins import left_join_details, intersect, minus
from duetally.operators.segments import add_portfolio_by_list
from duetally.operators.summaries import labelled
from duetally.plans.agency import EXTRACT_STAGES, agreements_stage, realty_titles_stage
from duetally.plans.common import (
    accepted,
    as_returns,
    counts_by,
    reference_day,
    build_base_return_rules,
    write_cleaning_results,
)
from duetally.plans.creditors import PORTFOLIOS, REALTY, SETTLED_STATUS
from duetally.plans.debtor_lists import LITIGATION_STAGES
from duetally.plans.outputs import Output
from duetally.plans.policy import STANDARD_POLICY, Policy
from duetally.plans.runs import DailyRun, Run, Stage, stage
from duetally.sinks.layouts import CONTACTS_LAYOUT, RETURNS_LAYOUT
from duetally.sources import paged_json

# The statuses of an unpaid instalment, and the status of a title that the agency is collecting.
OPEN_STATUSES = ("ABERTO", "EM ABERTO", "VENCIDO", "A VENCER")
BEING_COLLECTED = "ABERTO"

# The two settlement groups.
WITH_PAYMENT = "com_recebimento"
WITHOUT_PAYMENT = "sem_recebimento"

# The earliest due date eligible for collection, and the grace period before collection starts.
FIRST_DUE_DAY = date(2022, 1, 1)
GRACE = timedelta(days=6)

# Maps realty column names to agency names. The key uses the realty's id_parcela, not its parcela.
LEDGER_NAMES = {
    "codcoligada": "cod_coligada",
    "cliente": "nome_razao_social",
    "cpf": "cpf_cnpj",
    "num_venda": "contrato",
    "parcela": "n_parcela",
    "id_parcela": "parcela",
    "vencimento": "data_vencimento",
    "valor_original": "valor_parcela",
}
REQUIRED_COLUMNS = (
    "contrato",
    "parcela",
    "cpf_cnpj",
    "data_vencimento",
    "valor_parcela",
)
PAYMENT_COLUMNS = ("chave", "data_recebimento", "valor_recebido")

# The agency title columns used by settlements and returns.
HELD_COLUMNS = (
    "chave",
    "campanha",
    "status_titulo",
    "cnpj_credor",
    "cpfcnpj_cliente",
    "nome_razao_social",
    "vencimento",
    "valor",
    "tipo_parcela",
)

# The headers that the agency's importer expects for the realty's new titles.
ADDITIONS_LAYOUT = {
    "CPFCNPJ CLIENTE": "cpfcnpj_cliente",
    "NOME / RAZAO SOCIAL": "nome_razao_social",
    "NUMERO CONTRATO": "numero_contrato",
    "PARCELA": "parcela",
    "OBSERVACAO PARCELA": "observacao_parcela",
    "VENCIMENTO": "vencimento",
    "VALOR": "valor",
    "EMPREENDIMENTO": "empreendimento",
    "CNPJ EMPREENDIMENTO": "cnpj_empreendimento",
    "TIPO PARCELA": "tipo_parcela",
    "CNPJ CREDOR": "cnpj_credor",
}

# The realty's settlements use the standard headers in a different order.
SETTLEMENTS_LAYOUT = {
    "CNPJ CREDOR": "cnpj_credor",
    "CPF/CNPJ CLIENTE": "cpfcnpj_cliente",
    "NOME CLIENTE": "nome_cliente",
    "NUMERO DOC": "numero_doc",
    "DT. VENCIMENTO": "dt_vencimento",
    "VALOR DA PARCELA": "valor_parcela",
    "STATUS ACORDO": "status_acordo",
    "DT. PAGAMENTO": "dt_pagamento",
    "VALOR RECEBIDO": "valor_recebido",
}


def ledger_key() -> Column:
    """Return the title key expression for a raw ledger or payment row."""
    return title_key("num_venda", "id_parcela")


def get_payments_with_fees(feed: DataFrame) -> DataFrame:
    """Return the payments whose fee is a plain non-zero number, with title keys and parsed types."""
    require_columns(
        feed, ["num_venda", "id_parcela", "honorario_baixado"], "the payment feed"
    )
    date_column = find_first_existing_column(feed, ["data_recebimento", "data_baixa"])
    amount_column = find_first_existing_column(
        feed, ["valor_recebido", "valor_atualizado", "valor_original"]
    )
    fee = plain_number("honorario_baixado")
    return feed.filter(fee.rlike("[1-9]")).select(
        ledger_key().alias("chave"),
        parse_date(date_column).alias("data_recebimento"),
        plain_number(amount_column).try_cast(MONEY_TYPE).alias("valor_recebido"),
        fee.try_cast(MONEY_TYPE).alias("honorario_baixado"),
    )


def extract_due_instalments(
    pages: DataFrame, outcomes: DataFrame, due_from: date, due_to: date
) -> DataFrame:
    """Extract ledger rows from complete pulls, filtered to an inclusive due date range."""
    text_fields = ("NUM_VENDA", "ID_PARCELA", "CLIENTE", "CPF", "TIPO_PAGTO")
    instalments = paged_json.explode_items(pages, outcomes).select(
        "pull_id",
        "page_no",
        "item_no",
        *[paged_json.text_field(name).alias(name.lower()) for name in text_fields],
        parse_date(paged_json.text_field("VENCIMENTO")).alias("vencimento"),
        paged_json.amount_field("VALOR_ORIGINAL").alias("valor_original"),
    )
    return instalments.filter(col("vencimento").between(due_from, due_to))


def treat(ledger: DataFrame) -> DataFrame:
    """Rename, trim and key the ledger, rejecting incomplete rows and all rows with duplicate keys."""
    normalised = trim_string_columns(rename_columns(ledger, LEDGER_NAMES))
    require_columns(normalised, REQUIRED_COLUMNS, "the realty's ledger")
    keyed = normalised.withColumn("chave", title_key("contrato", "parcela"))
    rejection_conditions = {
        "CHAVE_INCOMPLETA": is_blank("contrato") | is_blank("parcela"),
        "CHAVE_DUPLICADA": col("_repeated"),
        "DOCUMENTO_VAZIO": is_blank("cpf_cnpj"),
    }
    validated = (
        flag_all_duplicates(keyed, "chave", "row_id", "_repeated")
        .withColumn(
            "motivo", or_null(concat_matching_labels(rejection_conditions, ";"))
        )
        .drop("_repeated")
    )
    return parse_columns(
        validated, data_vencimento=parse_date, valor_parcela=parse_amount
    )


def filter_collectable(
    treated: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Filter out payment types that the agency never collects, such as barters."""
    return rules.filter_by_rules(
        treated,
        {
            "kind": rules.TermsRule(
                "tipo_pagto", exclude=policy.realty_uncollected_kinds
            )
        },
    )


def find_additions(
    collectable: DataFrame, held: DataFrame, litigation: DataFrame
) -> DataFrame:
    """Return the collectable instalments missing from the agency, regardless of status or age."""
    unmatched = minus(collectable, held, unique=True)
    return add_portfolio_by_list(
        unmatched, litigation, lengths=None, document="cpf_cnpj"
    ).select(
        col("chave").alias("parcela"),
        "carteira",
        col("cpf_cnpj").alias("cpfcnpj_cliente"),
        "nome_razao_social",
        col("contrato").alias("numero_contrato"),
        col("parcela").alias("observacao_parcela"),
        col("data_vencimento").alias("vencimento"),
        col("valor_parcela").alias("valor"),
        col("nome_empreendimento").alias("empreendimento"),
        "cnpj_empreendimento",
        folded(optional_text_column(collectable, "tipo_pagto")).alias("tipo_parcela"),
        lit(REALTY.tax_id).alias("cnpj_credor"),
    )


def build_settlement_rules(
    treated: DataFrame, agreements: DataFrame, policy: Policy = STANDARD_POLICY
) -> rules.RuleChain:
    """Build the rules that an agency title must pass to be settled."""
    return {
        "campaign": rules.TermsRule("campanha", policy.realty_settlement_campaigns),
        "status": rules.TermsRule("status_titulo", [BEING_COLLECTED]),
        "ledger": rules.MembershipRule(
            "chave", treated, "chave", compare="exact", unique=True
        ),
        "agreements": rules.MembershipRule("cpfcnpj_cliente", agreements),
    }


def build_settlements(candidates: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join candidates to payments, giving one settlement per payment or one if there is none."""
    require_columns(payments, PAYMENT_COLUMNS, "the payments")
    is_paid = isnotnull("data_recebimento") & isnotnull("valor_recebido")
    return left_join_details(candidates, payments.select(*PAYMENT_COLUMNS)).select(
        col("chave").alias("numero_doc"),
        first_matching_label({WITH_PAYMENT: is_paid}, WITHOUT_PAYMENT).alias("grupo"),
        "cnpj_credor",
        "cpfcnpj_cliente",
        col("nome_razao_social").alias("nome_cliente"),
        col("vencimento").alias("dt_vencimento"),
        col("valor").alias("valor_parcela"),
        lit(SETTLED_STATUS).alias("status_acordo"),
        col("data_recebimento").alias("dt_pagamento"),
        "valor_recebido",
    )


def filter_open_instalments(treated: DataFrame) -> DataFrame:
    """Return the cleaned rows with an open status. Raises if the status column is missing."""
    require_columns(treated, ["dsc_sit_venda"], "the realty's ledger")
    return treated.filter(normalised_isin("dsc_sit_venda", *OPEN_STATUSES))


def build_return_rules(
    still_open: DataFrame, payments: DataFrame, policy: Policy = STANDARD_POLICY
) -> rules.RuleChain:
    """Build the rules that an agency title must pass to be returned."""
    paid_keys = payments.select("chave").distinct()
    return {
        **build_base_return_rules(OPEN_STATUSES, [REALTY.group], policy),
        "ledger": rules.MembershipRule(
            "chave", still_open, "chave", compare="exact", unique=True
        ),
        "payments": rules.MembershipRule(
            "chave", paid_keys, "chave", compare="exact", unique=True
        ),
    }


def treated_ledger(run: Run) -> DataFrame:
    """Return the realty's cleaned, valid ledger rows for this run, unique by key."""
    return accepted(run.rows(treat_stage))


def held_titles(run: Run) -> DataFrame:
    """Return the agency's cleaned, valid realty titles for this run, unique by key."""
    return accepted(run.rows(realty_titles_stage)).select(*HELD_COLUMNS)


@stage("realty_payments_extract", "realty/payments", amount="valor_recebido")
def payments_stage(run: Run, out: Output) -> DataFrame:
    """Store the payments that earned a fee."""
    return out.store(
        get_payments_with_fees(run.table("realty_payments")), rows_out=count("*")
    )


def create_api_stage(
    item_path: str = "data.items",
    due_from: date = FIRST_DUE_DAY,
    due_to: date | None = None,
) -> Stage:
    """Create a stage that stores the instalments from complete pulls and reports failed pulls."""

    def build(run: Run, out: Output) -> DataFrame:
        responses = run.table("realty_pages")
        pages = out.cached(paged_json.parse_successful_pages(responses, item_path))
        outcomes = out.cached(paged_json.pull_outcomes(responses, pages))
        out.export("failed_pulls", outcomes.filter("failure IS NOT NULL"))
        out.record(outcomes, pulls=count("*"), failed_pulls=count("failure"))
        instalments = extract_due_instalments(
            pages, outcomes, due_from, due_to or run.day - GRACE
        )
        return out.store(instalments, rows_out=count("*"))

    return Stage("realty_api_extract", "realty/api_extract", build, "valor_original")


@stage("realty_treat", "realty/treat", amount="valor_parcela")
def treat_stage(run: Run, out: Output) -> DataFrame:
    """Clean the realty's ledger and store the valid and rejected rows."""
    return write_cleaning_results(out, treat(run.table("realty_ledger")), unique=True)


@stage("realty_additions", "realty/additions", amount="valor")
def additions_stage(run: Run, out: Output) -> DataFrame:
    """Write the instalments to import, split by portfolio."""
    cleaned = treated_ledger(run)
    agency_keys = out.cached(held_titles(run).select("chave"))
    collectable = filter_collectable(cleaned, run.policy)
    new_titles = find_additions(
        collectable, agency_keys, run.rows(LITIGATION_STAGES[REALTY])
    )
    additions = out.store(new_titles, **counts_by("carteira", PORTFOLIOS))
    out.export("import", additions, ADDITIONS_LAYOUT, split_by="carteira")
    out.record(cleaned, creditor_rows=count("*"))
    out.record(agency_keys, agency_rows=count("*"))
    return additions


@stage("realty_settlements", "realty/settlements", amount="valor_parcela")
def settlements_stage(run: Run, out: Output) -> DataFrame:
    """Write the titles to settle, split by whether they have a known payment."""
    chain = build_settlement_rules(
        treated_ledger(run), run.rows(agreements_stage), run.policy
    )
    evaluated = out.cached(rules.evaluate_rule_chain(held_titles(run), chain))
    settlements = build_settlements(
        rules.survivors(evaluated, chain), run.rows(payments_stage)
    )
    stored = out.store(
        settlements, **counts_by("grupo", [WITH_PAYMENT, WITHOUT_PAYMENT])
    )
    out.export("import", stored, SETTLEMENTS_LAYOUT, split_by="grupo")
    excluded_count = count_if(rules.failed_step(chain) == "agreements")
    out.record(
        evaluated, spared_by_agreements=excluded_count, **rules.step_counts(chain)
    )
    return stored


@stage("realty_returns", "realty/returns", amount="valor")
def returns_stage(run: Run, out: Output) -> DataFrame:
    """Write the titles to return, split by portfolio, and validate them against both ledgers."""
    return_date = run.day
    if run.policy.returns_on_reference_day:
        return_date = reference_day(run.rows(treat_stage), run.day, run.policy)
    columns_by_stage = {
        treat_stage: ("motivo", "chave", "dsc_sit_venda"),
        realty_titles_stage: ("motivo", *HELD_COLUMNS),
    }
    with run.holding(columns_by_stage):
        open_keys = filter_open_instalments(treated_ledger(run)).select("chave")
        agency_titles = held_titles(run)
    chain = build_return_rules(open_keys, run.rows(payments_stage), run.policy)
    evaluated = add_portfolio_by_list(
        rules.evaluate_rule_chain(agency_titles, chain),
        run.rows(LITIGATION_STAGES[REALTY]),
    )
    paid_count = count_if(rules.failed_step(chain) == "payments")
    evaluated = out.observed(
        evaluated, removed_as_paid=paid_count, **rules.step_counts(chain)
    )
    returns = as_returns(rules.survivors(evaluated, chain), REALTY, return_date)
    stored = out.store(returns, **counts_by("carteira", PORTFOLIOS))
    out.require_keys(
        stored.select("parcela"),
        within={"returns are not at the agency": agency_titles.select("chave")},
        outside={"returns are still open at the realty": open_keys},
        unique=True,
    )
    out.export("import", stored, RETURNS_LAYOUT, split_by="carteira")
    return stored


@stage("realty_contacts", "realty/contacts")
def contacts_stage(run: Run, out: Output) -> DataFrame:
    """Extract, deduplicate and write the contacts from the added instalments' ledger rows."""
    additions = run.rows(additions_stage)
    added = intersect(treated_ledger(run), additions, "chave", "parcela", unique=True)
    debtor_column = "cpfcnpj_cliente"
    sources = added.withColumnRenamed("cpf_cnpj", debtor_column)
    candidates = contacts.extract_contact_candidates(
        sources, debtor_column, "nome_razao_social", ["telefone"], ["email"]
    )
    candidates = out.cached(candidates)
    reference_date = run.policy.reference_day or run.day
    note = lit(
        run.policy.ledger_label or f"Base Imobiliaria - {reference_date:%d/%m/%Y}"
    )
    formatted = contacts.format_contact_rows(
        contacts.deduplicate_contacts(candidates, debtor_column), note
    )
    stored = out.store(formatted, **contacts.contact_counts())
    out.expect_rows(candidates, "there are no additions to find contacts for")
    out.expect_rows(stored, "the additions have no contacts")
    out.export("import", contacts.sort_contacts_for_import(stored), CONTACTS_LAYOUT)
    out.record(candidates, **contacts.contact_candidate_counts(debtor_column))
    return stored


TREATMENT = (treat_stage, realty_titles_stage)
ACTIONS = (additions_stage, settlements_stage, returns_stage)
DAILY_RUN = DailyRun(
    extraction=(
        EXTRACT_STAGES[REALTY],
        LITIGATION_STAGES[REALTY],
        payments_stage,
        agreements_stage,
    ),
    steps=(TREATMENT, ACTIONS, (contacts_stage,)),
    reported=(payments_stage, agreements_stage, *TREATMENT, *ACTIONS, contacts_stage),
)


def realty_api_extract(
    spark: SparkSession,
    data_dir: str,
    item_path: str = "data.items",
    due_from: date = FIRST_DUE_DAY,
    due_to: date | None = None,
    **options,
) -> DataFrame:
    """Flatten the stored API responses into instalments and report incomplete pulls.

    By default, the due date range ends six days before the run date.
    """
    return Run(spark, data_dir, **options).publish(
        create_api_stage(item_path, due_from, due_to)
    )


def realty_payments_extract(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract the payments that earned the agency a fee, keyed by title."""
    return Run(spark, data_dir, **options).publish(payments_stage)


def realty_treat(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean and key the realty's ledger; `valido` flags the rows that can be reconciled."""
    cleaned = Run(spark, data_dir, **options).publish(treat_stage)
    return cleaned.select(
        "row_id",
        "chave",
        isnull("motivo").alias("valido"),
        "contrato",
        "parcela",
        "n_parcela",
        "cpf_cnpj",
        "nome_razao_social",
        "data_vencimento",
        "valor_parcela",
    )


def realty_additions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the realty's instalments missing from the agency and write their import files."""
    return Run(spark, data_dir, **options).publish(additions_stage)


def realty_settlements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Settle the titles no longer in the realty's ledger, unless their debtor has an agreement."""
    return Run(spark, data_dir, **options).publish(settlements_stage)


def realty_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the agency's open titles that are not open at the realty and earned no fee."""
    return Run(spark, data_dir, **options).publish(returns_stage)


def realty_contacts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the distinct phone numbers and emails from the realty's newly added instalments."""
    return Run(spark, data_dir, **options).publish(contacts_stage)


def realty_full_run(
    spark: SparkSession,
    data_dir: str,
    only: str | None = None,
    skip_extraction: bool = False,
    **options,
) -> DataFrame:
    """Publish the realty's stages, from extraction to contacts, and summarise them."""
    return DAILY_RUN.publish(Run(spark, data_dir, **options), only, skip_extraction)


def realty_bucketed_run(
    spark: SparkSession, data_dir: str, key_buckets: int | None = None, **options
) -> DataFrame:
    """List the day's additions, settlements and returns from cleaned ledgers bucketed by title key.

    Both ledgers are bucketed once, by default with one bucket per shuffle partition, so the three
    stages join them without a shuffle. `segmento` holds a title's portfolio or a settlement's group.
    """
    num_buckets = key_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = Run(spark, data_dir, key_buckets=num_buckets, **options)
    run.publish_all(DAILY_RUN.extraction, TREATMENT, ACTIONS)
    additions, settlements, returns = map(run.rows, ACTIONS)
    actions = {
        "inclusao": additions.select("parcela", "carteira", "cpfcnpj_cliente", "valor"),
        "baixa": settlements.select(
            "numero_doc", "grupo", "cpfcnpj_cliente", "valor_parcela"
        ),
        "devolucao": returns.select("parcela", "carteira", "cpfcnpj_cliente", "valor"),
    }
    output_columns = ("chave", "segmento", "cpfcnpj_cliente", "valor")
    return labelled(
        {action: df.toDF(*output_columns) for action, df in actions.items()}, "acao"
    )
