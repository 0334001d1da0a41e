"""The notary's daily reconciliation.

The agency collects protest fees (custas). A protest may name several debtors: one is imported as
the principal and the others as enrichment data. Protests no longer in the ledger are settled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from duetally.functions.dates import days_overdue, parse_date
from duetally.functions.identity import (
    DOCUMENT_DIGITS,
    document_kind,
    has_length,
    masked_document,
)
from duetally.functions.keys import title_key
from duetally.functions.logic import concat_matching_labels, first_matching_label, holds
from duetally.functions.money import MONEY_TYPE, parse_amount, parse_fee
from duetally.functions.text import (
    digits,
    normalised_isin,
    has_line_break,
    is_blank,
    or_null,
    keep_word_characters,
)
from duetally.operators.columns import (
    find_column_by_keywords,
    require_columns,
    parse_columns,
)
from duetally.operators.dedupe import (
    last_per_key,
    descending_id_key,
    add_duplicate_counts,
)
from duetally.operators.joins import (
    left_join_details,
    flag_matches,
    spread_minus,
    add_key_aggregates,
)
from duetally.operators.membership import sparse_lookup
from duetally.operators.summaries import first_value
from duetally.plans.agency import MIN_VALID_DATE, EXTRACT_STAGES, notary_titles_stage
from duetally.plans.common import accepted, counts_by, rejected, write_cleaning_results
from duetally.plans.creditors import NOTARY, SETTLED_STATUS
from duetally.plans.outputs import Output
from duetally.plans.policy import STANDARD_POLICY, Policy
from duetally.plans.runs import DailyRun, Run, stage
from duetally.sinks.layouts import SETTLEMENTS_LAYOUT

# The agency's protest campaigns, its open status values, and the reason given for manual review.
RECENT_CAMPAIGN = "Campanha 58"
REOPENED_CAMPAIGN = "Campanha 78"
OLD_CAMPAIGN = "Campanha 94"
OPEN_AT_AGENCY = ("ABERTO", "EM ABERTO", "A", "0")
NO_FEES_FOUND = "Sem match na base custas"

# A line break in any of these columns means that the notary's export corrupted the row.
SINGLE_LINE_COLUMNS = (
    "vrtitulo",
    "devedor",
    "endereco",
    "cidade",
    "cep",
    "intimado",
    "custas",
    "credor",
)

# The columns of the principal debtor's row needed to build an addition.
PRINCIPAL_COLUMNS = (
    "chave",
    "row_id",
    "cpfcnpj",
    "dtanuencia",
    "campanha",
    "devedor",
    "custas",
    "credor",
)

# The headers that the agency's importer expects for the notary's new titles.
ADDITIONS_LAYOUT = {
    "Campanha": "campanha",
    "CPFCNPJ CLIENTE": "cpfcnpj_cliente",
    "NOME / RAZAO SOCIAL": "nome_razao_social",
    "VALOR": "valor",
    "ID NEGOCIADOR": "id_negociador",
    "CNPJ CREDOR": "cnpj_credor",
    "PARCELA": "parcela",
    "VENCIMENTO": "vencimento",
    "OBSERVACAO CONTRATO": "observacao_contrato",
    "NUMERO CONTRATO": "numero_contrato",
}


def parse_paid_fees(report: DataFrame) -> DataFrame:
    """Parse the paid-fees report, normalising the protocol and adding each line's total paid."""
    fees_column = find_column_by_keywords(report, ["custas", "pago"])
    cancellation_column = find_column_by_keywords(report, ["cancelamento", "pago"])
    payments = report.select(
        keep_word_characters("protocolo").alias("protocolo"),
        parse_fee(f"`{fees_column}`").alias("custas"),
        parse_fee(f"`{cancellation_column}`").alias("cancelamento"),
    )
    return payments.withColumn(
        "valor_total_pago", expr("custas + cancelamento").try_cast(MONEY_TYPE)
    )


def treat(
    ledger: DataFrame, run_day: date, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Reject protests with an invalid consent date or a line break; assign the rest a campaign."""
    consent_date = parse_date("dtanuencia")
    date_errors = {
        "DtAnuencia vazia/nula": is_blank("dtanuencia", "NAN", "NAT", "NONE"),
        "DtAnuencia com formato invalido": consent_date.isNull(),
        "DtAnuencia anterior a 1900": consent_date < MIN_VALID_DATE,
    }
    line_break_errors = {
        f"Quebra de linha na coluna '{c}'": has_line_break(c)
        for c in SINGLE_LINE_COLUMNS
    }
    reasons = concat_ws(
        "; ",
        first_matching_label(date_errors),
        or_null(concat_matching_labels(line_break_errors, "; ")),
    )
    validated = ledger.withColumns(
        {
            "chave": title_key("protocolo"),
            "motivo": or_null(reasons),
            "cpfcnpj": masked_document("cpfcnpj"),
        }
    )
    parsed = parse_columns(validated, dtanuencia=parse_date, custas=parse_amount)
    aging = when(isnull("motivo"), days_overdue("dtanuencia", run_day))
    return assign_campaign(parsed.withColumn("aging", aging), policy.notary_recent_days)


def assign_campaign(rows: DataFrame, recent_days: int) -> DataFrame:
    """Assign campaigns by aging. A protocol with recent and old rows (`misto`) counts as recent.

    Rows with null aging get no campaign and do not affect their protocol's campaign.
    """
    is_recent = col("aging") <= recent_days
    aggregates = {"misto": F.min(is_recent) != F.max(is_recent)}
    flagged = add_key_aggregates(
        rows,
        ["chave"],
        "row_id",
        aggregates,
        lambda keys: keys.filter("misto"),
        join=sparse_lookup,
    )
    campaign_by_age = first_matching_label(
        {RECENT_CAMPAIGN: is_recent | col("misto")}, OLD_CAMPAIGN
    )
    campaign = when(isnotnull("aging"), campaign_by_age)
    return flagged.withColumns({"misto": holds("misto"), "campanha": campaign})


def _principal_debtor_order() -> list[Column]:
    """Return sort keys that put the principal last: prefer CNPJ to CPF, then the latest consent."""
    document_type = document_kind("cpfcnpj")
    return [
        document_type == "CNPJ",
        document_type == "CPF",
        col("dtanuencia"),
        descending_id_key("row_id"),
    ]


def find_pending_protests(treated: DataFrame, held: DataFrame) -> DataFrame:
    """Return the cleaned rows whose protocol matches no agency title, regardless of status."""
    return spread_minus(treated, held, "row_id")


def find_additions(pending: DataFrame, extract: DataFrame) -> DataFrame:
    """Build one import row per pending protocol.

    If a debtor has an open title in campaign 78, all their new protests are assigned to it. This
    check uses the raw extract, because a title rejected for its key is still under collection.
    """
    require_columns(extract, ["campanha"], "the agency's ledger")
    document = digits("cpfcnpj_cliente")
    reopened = extract.filter(
        col("campanha").contains("78")
        & normalised_isin("status_titulo", *OPEN_AT_AGENCY)
        & has_length(document, DOCUMENT_DIGITS)
    )
    principals = last_per_key(
        pending.select(*PRINCIPAL_COLUMNS), ["chave"], _principal_debtor_order()
    )
    flagged = flag_matches(
        principals, reopened, "reopened", digits("cpfcnpj"), document
    )
    return flagged.select(
        col("chave").alias("parcela"),
        when(col("reopened"), REOPENED_CAMPAIGN)
        .otherwise(col("campanha"))
        .alias("campanha"),
        col("cpfcnpj").alias("cpfcnpj_cliente"),
        col("devedor").alias("nome_razao_social"),
        col("custas").alias("valor"),
        lit("").alias("id_negociador"),
        lit(NOTARY.tax_id).alias("cnpj_credor"),
        col("dtanuencia").alias("vencimento"),
        col("credor").alias("observacao_contrato"),
        col("chave").alias("numero_contrato"),
    )


def find_codebtors(pending: DataFrame) -> DataFrame:
    """Return the pending co-debtor rows, each with the principal debtor's CPF/CNPJ."""
    principal = max_by(struct("row_id", "cpfcnpj"), struct(*_principal_debtor_order()))
    duplicates = add_duplicate_counts(
        pending, "chave", "row_id", how="inner", principal=principal
    )
    document_type = document_kind("cpfcnpj")
    enrichment_type = first_matching_label(
        {
            "CNPJ_DUPLICADO": document_type == "CNPJ",
            "CPF_ADICIONAL": document_type == "CPF",
        },
        "DOCUMENTO_ADICIONAL",
    )
    enrichment_columns = {
        "documento_referencia": col("principal.cpfcnpj"),
        "tipo_enriquecimento": enrichment_type,
    }
    codebtors = duplicates.filter("row_id != principal.row_id").withColumns(
        enrichment_columns
    )
    return codebtors.drop("principal", "copies", "motivo", "outcome")


def find_removed_protests(held: DataFrame, treated: DataFrame) -> DataFrame:
    """Return the agency's open titles whose protocol is not in the notary's cleaned ledger."""
    open_titles = held.filter(normalised_isin("status_titulo", *OPEN_AT_AGENCY)).select(
        "movimentacoes_id",
        "chave",
        "nome_razao_social",
        "cpfcnpj_cliente",
        "cnpj_credor",
        "valor",
        "vencimento",
    )
    return spread_minus(open_titles, treated, "movimentacoes_id")


def build_settlements(
    removed_protests: DataFrame, fees: DataFrame, treated: DataFrame
) -> DataFrame:
    """Build one settlement per title and paid-fees line, dated on the ledger's extraction date.

    A title with no paid fees appears once, with a reason (`motivo`) for manual review.
    """
    extraction_date = first_value(treated, "dataextracao").select(
        parse_date("dataextracao")
    )
    payments = fees.selectExpr(
        "protocolo AS chave", "valor_total_pago", "true AS matched"
    )
    return left_join_details(removed_protests, payments).select(
        "movimentacoes_id",
        col("chave").alias("numero_doc"),
        first_matching_label({NO_FEES_FOUND: isnull("matched")}).alias("motivo"),
        col("nome_razao_social").alias("nome_cliente"),
        "cpfcnpj_cliente",
        "cnpj_credor",
        col("valor").alias("valor_parcela"),
        col("vencimento").alias("dt_vencimento"),
        lit(SETTLED_STATUS).alias("status_acordo"),
        extraction_date.scalar().alias("dt_pagamento"),
        col("valor_total_pago").alias("valor_recebido"),
    )


def treated_ledger(run: Run) -> DataFrame:
    """Return the notary's cleaned rows for this run; a protocol may have multiple rows."""
    return accepted(run.rows(treat_stage))


def get_agency_titles(run: Run) -> DataFrame:
    """Return the agency's cleaned notary titles for this run; keys may be duplicated."""
    return accepted(run.rows(notary_titles_stage))


@stage("notary_costs_extract", "notary/costs", amount="valor_total_pago")
def costs_stage(run: Run, out: Output) -> DataFrame:
    """Store the cleaned paid-fees report."""
    return out.store(parse_paid_fees(run.table("notary_costs")), rows_out=count("*"))


@stage("notary_treat", "notary/treat", amount="custas")
def treat_stage(run: Run, out: Output) -> DataFrame:
    """Store the notary's cleaned and rejected rows."""
    return write_cleaning_results(
        out, treat(run.table("notary_ledger"), run.day, run.policy)
    )


@stage("notary_additions", "notary/additions", amount="valor")
def additions_stage(run: Run, out: Output) -> DataFrame:
    """Write the protests to import, split by campaign, and validate them against both ledgers."""
    cleaned = out.cached(treated_ledger(run).select(*PRINCIPAL_COLUMNS))
    agency_keys = out.cached(get_agency_titles(run).select("chave"))
    rows = out.store(
        find_additions(
            find_pending_protests(cleaned, agency_keys),
            run.rows(EXTRACT_STAGES[NOTARY]),
        ),
        moved_to_campaign_78=count_if(col("campanha") == REOPENED_CAMPAIGN),
        **counts_by("campanha", [RECENT_CAMPAIGN, REOPENED_CAMPAIGN, OLD_CAMPAIGN]),
    )
    out.require_keys(
        rows.select("parcela"),
        within={"additions are not at the notary": cleaned.select("chave")},
        outside={"additions are already at the agency": agency_keys},
    )
    out.export("import", rows, ADDITIONS_LAYOUT, split_by="campanha")
    return rows


@stage("notary_codebtors", "notary/codebtors", amount="custas")
def codebtors_stage(run: Run, out: Output) -> DataFrame:
    """Write the co-debtor enrichment table, with all source columns."""
    agency_keys = get_agency_titles(run).select("chave")
    pending = out.cached(find_pending_protests(treated_ledger(run), agency_keys))
    rows = out.store(find_codebtors(pending), rows_out=count("*"))
    out.require_keys(
        rows.select("chave"),
        outside={"co-debtors' protests are at the agency": agency_keys},
    )
    out.export("import", rows, split_by="campanha")
    return rows


@stage("notary_settlements", "notary/settlements", amount="valor_recebido")
def settlements_stage(run: Run, out: Output) -> DataFrame:
    """Write the protests to settle, exporting those without paid fees separately for review."""
    cleaned = out.cached(treated_ledger(run).select("row_id", "chave", "dataextracao"))
    removed_protests = out.cached(
        find_removed_protests(get_agency_titles(run), cleaned)
    )
    counts = {"rows_out": count_if(isnull("motivo")), "to_check": count("motivo")}
    rows = out.store(
        build_settlements(removed_protests, run.rows(costs_stage), cleaned), **counts
    )
    keys = rows.select("numero_doc")
    undated = rows.filter("dt_pagamento IS NULL")
    out.require_keys(
        keys, outside={"settlements are still at the notary": cleaned.select("chave")}
    )
    out.require_none(
        undated.select("numero_doc"), "the ledger has no extraction date to settle on"
    )
    out.export("import", accepted(rows), SETTLEMENTS_LAYOUT)
    out.export("to_check", rejected(rows))
    return rows


TREATMENT = (notary_titles_stage, treat_stage)
ACTIONS = (additions_stage, codebtors_stage, settlements_stage)
DAILY_RUN = DailyRun(
    extraction=(EXTRACT_STAGES[NOTARY], costs_stage),
    steps=(TREATMENT, ACTIONS),
    reported=(costs_stage, *TREATMENT, *ACTIONS),
)


def notary_costs_extract(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean the notary's paid-fees report and compute the total paid per line."""
    return Run(spark, data_dir, **options).publish(costs_stage)


def notary_treat(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean the notary's protests and assign campaigns; `motivo` holds the rejection reason."""
    rows = Run(spark, data_dir, **options).publish(treat_stage)
    return rows.select(
        "row_id",
        "chave",
        "motivo",
        "cpfcnpj",
        "dtanuencia",
        "custas",
        "aging",
        "campanha",
    )


def notary_additions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the protests missing from the agency's ledger and write their import files."""
    return Run(spark, data_dir, **options).publish(additions_stage)


def notary_codebtors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the co-debtors of each new protest, so that they can be contacted too."""
    rows = Run(spark, data_dir, **options).publish(codebtors_stage)
    return rows.select(
        "row_id",
        "chave",
        "cpfcnpj",
        "devedor",
        "dtanuencia",
        "custas",
        "documento_referencia",
        "tipo_enriquecimento",
    )


def notary_settlements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Settle the protests removed from the notary's ledger, using their paid fees."""
    return Run(spark, data_dir, **options).publish(settlements_stage)


def notary_full_run(
    spark: SparkSession,
    data_dir: str,
    only: str | None = None,
    skip_extraction: bool = False,
    **options,
) -> DataFrame:
    """Publish the notary's stages, from paid fees to settlements, and summarise them."""
    return DAILY_RUN.publish(Run(spark, data_dir, **options), only, skip_extraction)
