"""The builder's daily reconciliation.

The builder sends its full ledger, including paid titles. Collectable titles missing from the agency
are added, paid titles still open at the agency are settled, and the agency's remaining open titles
that are not collectable are returned.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from duetally.errors import require_choice
from duetally.functions.dates import format_date, days_overdue, parse_date
from duetally.functions.identity import PERSON_DIGITS, PHONE_DIGITS
from duetally.functions.keys import title_key
from duetally.functions.logic import concat_matching_labels
from duetally.functions.money import parse_amount
from duetally.functions.text import (
    digits,
    first_non_empty,
    folded,
    normalised_isin,
    is_blank,
    or_null,
    trimmed,
)
from duetally.operators import contacts, rules
from duetally.operators.columns import (
    find_phone_columns,
    select_existing_columns,
    parse_columns,
    optional_text_column,
)
from duetally.operators.dedupe import flag_duplicates_after_first, repeated_keys
from duetally.operators.joins import flag_matches, intersect, lookup, minus
from duetally.operators.membership import filter_with_key_pruning, sparse_lookup
from duetally.operators.segments import (
    LITIGATION_INDICATORS,
    find_litigation_columns,
    add_portfolio_by_list,
    add_portfolio_by_precedence,
)
from duetally.operators.summaries import labelled
from duetally.plans.agency import EXTRACT_STAGES, builder_titles_stage
from duetally.plans.common import (
    accepted,
    as_returns,
    counts_by,
    reference_day,
    build_base_return_rules,
    write_cleaning_results,
)
from duetally.plans.creditors import BUILDER, PORTFOLIOS, SETTLED_STATUS
from duetally.plans.debtor_lists import LITIGATION_STAGES, get_blocked_documents
from duetally.plans.outputs import Output
from duetally.plans.policy import BUILDER_FILTERS, STANDARD_POLICY, Policy
from duetally.plans.runs import DailyRun, Run, stage
from duetally.session import materialised
from duetally.sinks.layouts import CONTACTS_LAYOUT, RETURNS_LAYOUT, SETTLEMENTS_LAYOUT

# Status values used by the builder and the agency.
OPEN = "EM ABERTO"
PAID = "BAIXADO"
OPEN_AT_AGENCY = ("ABERTO", "EM ABERTO")

# Phone columns in priority order for choosing a debtor's primary phone.
PREFERRED_PHONES = ("tel_residencial", "tel_comercial", "tel_celular")

# Row rejection reasons.
BLANK_DUE_DATE = "VENCIMENTO_INVALIDO;"
BLANK_DOCUMENT = "CPF/CNPJ nulo ou vazio;"
REPEATED_KEY = "CHAVE_DUPLICADA"

# Cleaned ledger columns required by the filters and by every import layout.
TITLE_COLUMNS = (
    "chave",
    "cpfcnpj_cliente",
    "nome_razao_social",
    "vencimento",
    "valor",
    "status_titulo",
    "tipo_parcela",
)
ADDITION_COLUMNS = (*TITLE_COLUMNS, "numero_contrato", "parcela", "empreendimento")
PAYMENT_COLUMNS = ("cnpj_credor", "data_baixa", "valor_recebido")
SETTLEMENT_COLUMNS = (
    *TITLE_COLUMNS,
    *LITIGATION_INDICATORS,
    *PAYMENT_COLUMNS,
    "data_base",
)

# The headers that the agency's importer expects for the builder's new titles.
ADDITIONS_LAYOUT = {
    "CPFCNPJ CLIENTE": "cpfcnpj_cliente",
    "NOME / RAZAO SOCIAL": "nome_razao_social",
    "NUMERO CONTRATO": "numero_contrato",
    "PARCELA": "parcela",
    "OBSERVACAO PARCELA": "observacao_parcela",
    "VENCIMENTO": "vencimento",
    "VALOR": "valor",
    "EMPREENDIMENTO": "empreendimento",
    "TIPO PARCELA": "tipo_parcela",
    "CNPJ CREDOR": "cnpj_credor",
}


def ledger_key() -> Column:
    """Build a builder row's title key from its contract number and instalment."""
    return title_key("numero_contrato", "parcela")


def has_complete_key() -> Column:
    """Check that neither component of the title key is blank."""
    return ~is_blank("numero_contrato") & ~is_blank("parcela")


def row_rejection_reasons() -> Column:
    """Return the concatenated row-level validation errors of a raw row, or null if it is valid."""
    error_conditions = {
        BLANK_DUE_DATE: is_blank("vencimento"),
        BLANK_DOCUMENT: is_blank("cpfcnpj_cliente", "NAN", "NONE"),
    }
    return or_null(concat_matching_labels(error_conditions, ""))


def treat(
    ledger: DataFrame,
    run_day: date,
    policy: Policy = STANDARD_POLICY,
    per: str | None = None,
) -> DataFrame:
    """Clean and parse the raw ledger, add its key, and flag invalid rows and duplicates.

    Only the first valid row per key is accepted. data_base is set to the ledger's reference date
    on every row. With `per`, each value of that column is processed as a separate ledger, dated by
    received_at unless the policy sets a reference date.
    """
    keyed_df = ledger.withColumns(
        {"chave": ledger_key(), "motivo": row_rejection_reasons()}
    )
    if per:
        keyed_df = keyed_df.withColumn("_title", struct(per, "chave"))
        dedupe_key = "_title"
        reference_date = coalesce(lit(policy.reference_day), to_date("received_at"))
    else:
        dedupe_key = "chave"
        reference_date = reference_day(ledger, run_day, policy)
    flagged_df = flag_duplicates_after_first(
        keyed_df, dedupe_key, "row_id", "_copy", among=isnull("motivo")
    )
    cleaned_phones = {
        f"{c}_limpo": digits(c)
        for c in (*PREFERRED_PHONES, *find_phone_columns(ledger))
    }
    cleaned_df = flagged_df.withColumns(
        {
            "motivo": when(col("_copy"), REPEATED_KEY).otherwise(col("motivo")),
            "cpfcnpj_cliente": trimmed("cpfcnpj_cliente"),
            "cpfcnpj_limpo": digits("cpfcnpj_cliente"),
            "data_base": reference_date,
            **cleaned_phones,
        }
    ).withColumn("telefone_limpo", first_non_empty(*cleaned_phones))
    return parse_columns(
        cleaned_df.drop("_copy", "_title"), vencimento=parse_date, valor=parse_amount
    )


def ledger_label(rows: DataFrame, policy: Policy = STANDARD_POLICY) -> Column:
    """Build the label that shows agency staff the source ledger's date, unless the policy sets one."""
    if policy.ledger_label is not None:
        return lit(policy.ledger_label)
    reference_date = rows.select("data_base").limit(1).scalar()
    return concat(lit("Base Construtora - "), format_date(reference_date))


def build_inclusion_rules(
    blocked: DataFrame,
    run_day: date,
    policy: Policy = STANDARD_POLICY,
    skip: Collection[str] = (),
    per: str | None = None,
) -> rules.RuleChain:
    """Build the rules that a title must pass to be collected, omitting disabled ones.

    With `per`, each value of that column is evaluated as a separate ledger.
    """
    for rule_name in skip:
        require_choice("a filter", rule_name, BUILDER_FILTERS)
    document_column = "cpfcnpj_cliente"
    debtor_key = struct(per, document_column) if per else document_column
    chain = {
        "status": rules.TermsRule("status_titulo", [OPEN]),
        "kind": rules.TermsRule("tipo_parcela", policy.builder_kinds),
        "overdue": rules.OverdueDebtorRule(
            debtor_key, "vencimento", run_day, policy.builder_min_days
        ),
        "blocked": rules.MembershipRule(document_column, blocked),
    }
    disabled_rules = {*skip, *policy.builder_filters_off}
    return {
        rule_name: rule
        for rule_name, rule in chain.items()
        if rule_name not in disabled_rules
    }


def build_settlement_rules(
    blocked: DataFrame, policy: Policy = STANDARD_POLICY
) -> rules.RuleChain:
    """Build the rules that a title must pass to be settled, regardless of days overdue."""
    return {
        "status": rules.TermsRule("status_titulo", [PAID]),
        "kind": rules.TermsRule("tipo_parcela", policy.builder_kinds),
        "blocked": rules.MembershipRule("cpfcnpj_cliente", blocked),
    }


def filter_open_agency_titles(held: DataFrame) -> DataFrame:
    """Filter the agency's cleaned titles to those that are still open."""
    return held.filter(normalised_isin("status_titulo", *OPEN_AT_AGENCY))


def find_additions(
    eligible: DataFrame,
    held: DataFrame,
    litigation: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return eligible titles that have no agency record in any status, with their portfolio.

    Only natural persons are imported into the litigation portfolio.
    """
    missing_df = filter_with_key_pruning(minus, eligible, held)
    return add_portfolio_by_list(missing_df, litigation, [PERSON_DIGITS]).select(
        col("chave").alias("parcela"),
        "carteira",
        "cpfcnpj_cliente",
        "nome_razao_social",
        trimmed("numero_contrato").alias("numero_contrato"),
        trimmed("parcela").alias("observacao_parcela"),
        "vencimento",
        "valor",
        "empreendimento",
        folded(optional_text_column(eligible, "tipo_parcela")).alias("tipo_parcela"),
        lit(BUILDER.tax_id).alias("cnpj_credor"),
        *carry,
    )


def find_contacts(additions: DataFrame, treated: DataFrame, note: Column) -> DataFrame:
    """Return the distinct phones and e-mails across all titles of debtors who have an addition.

    Contacts are deduplicated per normalised document (CPF/CNPJ) before being joined back to its
    original formats. This avoids join fan-out for debtors with many titles and many additions.
    """
    debtors_df = additions.select("cpfcnpj_cliente").distinct()
    debtors_df = debtors_df.withColumn(
        "cpfcnpj_limpo", or_null(digits("cpfcnpj_cliente"))
    )
    documents_df = debtors_df.select("cpfcnpj_limpo").distinct()
    debtor_titles_df = sparse_lookup(treated, documents_df, "cpfcnpj_limpo", "inner")
    phone_columns = find_phone_columns(treated)
    candidates_df = contacts.extract_contact_candidates(
        debtor_titles_df,
        "cpfcnpj_limpo",
        "nome_razao_social",
        phone_columns,
        ["email"],
        PHONE_DIGITS,
    )
    deduplicated_df = contacts.deduplicate_contacts(candidates_df, "cpfcnpj_limpo")
    debtor_contacts_df = lookup(deduplicated_df, debtors_df, "cpfcnpj_limpo", "inner")
    return contacts.format_contact_rows(debtor_contacts_df, note)


def find_settlements(
    paid: DataFrame,
    held: DataFrame,
    litigation: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return paid titles that are still open at the agency, with the builder's payment data."""
    still_open_df = filter_with_key_pruning(
        intersect, paid, filter_open_agency_titles(held)
    )
    return add_portfolio_by_precedence(still_open_df, litigation).select(
        col("chave").alias("numero_doc"),
        "carteira",
        trimmed("nome_razao_social").alias("nome_cliente"),
        "cpfcnpj_cliente",
        first_non_empty(trimmed("cnpj_credor"), lit(BUILDER.tax_id)).alias(
            "cnpj_credor"
        ),
        col("valor").alias("valor_parcela"),
        col("vencimento").alias("dt_vencimento"),
        lit(SETTLED_STATUS).alias("status_acordo"),
        parse_date("data_baixa").alias("dt_pagamento"),
        parse_amount("valor_recebido").alias("valor_recebido"),
        *carry,
    )


def find_ineligible_titles(
    held: DataFrame,
    eligible: DataFrame,
    settlements: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the agency's open titles that are not eligible; `settled` flags those being settled."""
    chain = build_base_return_rules(
        OPEN_AT_AGENCY, policy.builder_return_campaigns, policy
    )
    candidates_df = rules.filter_by_rules(held, chain).select(
        "chave",
        "cpfcnpj_cliente",
        "nome_razao_social",
        "vencimento",
        "valor",
        "tipo_parcela",
    )
    ineligible_df = minus(candidates_df, eligible, unique=True)
    return flag_matches(
        ineligible_df, settlements, "settled", "chave", "numero_doc", unique=True
    )


def get_cleaned_ledger(run: Run) -> DataFrame:
    """Return the builder's cleaned rows for this run, unique by key."""
    return accepted(run.rows(treat_stage))


def get_agency_titles(run: Run) -> DataFrame:
    """Return the agency's cleaned builder titles for this run, unique by key."""
    return accepted(run.rows(builder_titles_stage))


def get_eligible_titles(run: Run, skip: Collection[str] = ()) -> DataFrame:
    """Return this run's cleaned rows that pass the inclusion rules."""
    chain = build_inclusion_rules(get_blocked_documents(run), run.day, run.policy, skip)
    return rules.filter_by_rules(get_cleaned_ledger(run), chain)


@stage("builder_treat", "builder/treat", amount="valor")
def treat_stage(run: Run, out: Output) -> DataFrame:
    """Store the builder's cleaned and rejected rows."""
    ledger_df = treat(run.table("builder_ledger"), run.day, run.policy)
    duplicate_count = count_if(col("motivo") == REPEATED_KEY)
    return write_cleaning_results(
        out, ledger_df, unique=True, duplicates=duplicate_count
    )


# Columns that additions, settlements and returns read from the two cleaning stages.
RECONCILED = {
    treat_stage: ("motivo", *ADDITION_COLUMNS, *SETTLEMENT_COLUMNS),
    builder_titles_stage: ("motivo", *TITLE_COLUMNS, "campanha"),
}


@stage("builder_additions", "builder/additions", amount="valor")
def additions_stage(run: Run, out: Output) -> DataFrame:
    """Write the titles to import, per portfolio, and verify that the agency has none of them."""
    chain = build_inclusion_rules(get_blocked_documents(run), run.day, run.policy)
    evaluated_df = out.cached(
        rules.evaluate_rule_chain(
            select_existing_columns(get_cleaned_ledger(run), *ADDITION_COLUMNS), chain
        )
    )
    agency_keys_df = out.cached(get_agency_titles(run).select("chave"))
    additions_df = find_additions(
        rules.survivors(evaluated_df, chain),
        agency_keys_df,
        run.rows(LITIGATION_STAGES[BUILDER]),
    )
    result_df = out.store(additions_df, **counts_by("carteira", PORTFOLIOS))
    out.require_none(
        repeated_keys(evaluated_df, "chave"), "the treated ledger repeats keys"
    )
    out.require_keys(
        result_df.select("parcela"),
        outside={"additions are already at the agency": agency_keys_df},
    )
    out.export("import", result_df, ADDITIONS_LAYOUT, split_by="carteira")
    out.record(evaluated_df, **rules.step_counts(chain))
    return result_df


def write_contacts(run: Run, out: Output, titles: DataFrame) -> DataFrame:
    """Store and export contacts from the builder's ledger for the debtors of the given titles."""
    debtors_df = materialised(titles.select("cpfcnpj_cliente").distinct())
    note = ledger_label(run.rows(treat_stage), run.policy)
    result_df = out.store(
        find_contacts(debtors_df, get_cleaned_ledger(run), note),
        **contacts.contact_counts(),
    )
    out.export("import", contacts.sort_contacts_for_import(result_df), CONTACTS_LAYOUT)
    return result_df


@stage("builder_contacts", "builder/contacts")
def contacts_stage(run: Run, out: Output) -> DataFrame:
    """Write the contacts of the debtors with additions in either portfolio."""
    contact_columns = (
        "row_id",
        "cpfcnpj_limpo",
        "email",
        *find_phone_columns(run.rows(treat_stage)),
    )
    with run.holding(
        {treat_stage: ("motivo", *ADDITION_COLUMNS, "data_base", *contact_columns)}
    ):
        return write_contacts(run, out, run.rows(additions_stage))


@stage("builder_settlements", "builder/settlements", amount="valor_parcela")
def settlements_stage(run: Run, out: Output) -> DataFrame:
    """Write the titles to settle, both per portfolio and combined."""
    chain = build_settlement_rules(get_blocked_documents(run), run.policy)
    evaluated_df = out.cached(
        rules.evaluate_rule_chain(
            select_existing_columns(get_cleaned_ledger(run), *SETTLEMENT_COLUMNS), chain
        )
    )
    litigation_df = (
        None
        if find_litigation_columns(evaluated_df)
        else run.rows(LITIGATION_STAGES[BUILDER])
    )
    settlements_df = find_settlements(
        rules.survivors(evaluated_df, chain), get_agency_titles(run), litigation_df
    )
    result_df = out.store(settlements_df, **counts_by("carteira", PORTFOLIOS))
    out.export("import", result_df, SETTLEMENTS_LAYOUT, split_by="carteira")
    out.export("import_all", result_df, SETTLEMENTS_LAYOUT)
    out.record(
        evaluated_df,
        label=ledger_label(evaluated_df, run.policy),
        **rules.step_counts(chain),
    )
    return result_df


def _build_returns(run: Run, out: Output, skip: Collection[str]) -> DataFrame:
    with run.holding(RECONCILED | {treat_stage: ("motivo", *SETTLEMENT_COLUMNS)}):
        eligible_df = get_eligible_titles(run, skip)
        settlements_df = run.rows(settlements_stage)
        ineligible_df = out.cached(
            find_ineligible_titles(
                get_agency_titles(run), eligible_df, settlements_df, run.policy
            )
        )
        reference_date_df = run.rows(treat_stage).agg(
            coalesce(F.max("data_base"), lit(run.day))
        )
    return_date = (
        reference_date_df.scalar() if run.policy.returns_on_reference_day else run.day
    )
    returns_df = add_portfolio_by_list(
        ineligible_df.filter("NOT settled"), run.rows(LITIGATION_STAGES[BUILDER])
    )
    result_df = out.store(
        as_returns(returns_df, BUILDER, return_date),
        **counts_by("carteira", PORTFOLIOS),
    )
    out.export("import", result_df, RETURNS_LAYOUT, split_by="carteira")
    out.export("import_all", result_df, RETURNS_LAYOUT)
    out.record(
        ineligible_df, before_settled=count("*"), removed_as_settled=count_if("settled")
    )
    return result_df


@stage("builder_returns", "builder/returns", amount="valor")
def returns_stage(run: Run, out: Output) -> DataFrame:
    """Write the titles to return, both per portfolio and combined."""
    return _build_returns(run, out, skip=())


@stage("builder_hybrid_returns", "builder/hybrid_returns", amount="valor")
def hybrid_returns_stage(run: Run, out: Output) -> DataFrame:
    """Write the titles to return, ignoring the minimum days overdue when checking eligibility."""
    return _build_returns(run, out, skip=["overdue"])


TREATMENT = (treat_stage, builder_titles_stage)
DAILY_RUN = DailyRun(
    extraction=(EXTRACT_STAGES[BUILDER], LITIGATION_STAGES[BUILDER]),
    steps=(
        TREATMENT,
        (additions_stage, settlements_stage),
        (contacts_stage, returns_stage),
    ),
    reported=(
        *TREATMENT,
        additions_stage,
        contacts_stage,
        settlements_stage,
        returns_stage,
    ),
)


def builder_treat(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean the builder's ledger and add its key; motivo holds the rejection reason, if any."""
    ledger_df = Run(spark, data_dir, **options).publish(treat_stage)
    return ledger_df.select(
        "row_id",
        "chave",
        "motivo",
        "cpfcnpj_cliente",
        "cpfcnpj_limpo",
        "vencimento",
        "valor",
        "telefone_limpo",
        "data_base",
    )


def builder_eligible_titles(
    spark: SparkSession, data_dir: str, skip: Collection[str] = (), **options
) -> DataFrame:
    """Select open titles of a valid type whose debtor is unblocked and meets the overdue threshold."""
    run = Run(spark, data_dir, **options)
    overdue_days = days_overdue("vencimento", run.day).alias("dias_atraso")
    eligible_df = get_eligible_titles(run, skip)
    return eligible_df.select(
        "chave", "cpfcnpj_cliente", "vencimento", "valor", overdue_days
    )


def builder_additions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the collectable titles missing from the agency and write their import files."""
    return Run(spark, data_dir, **options).publish(additions_stage)


def builder_contacts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the phones and e-mails of debtors with new titles."""
    return Run(spark, data_dir, **options).publish(contacts_stage)


def builder_settlements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the titles that are paid in the builder's ledger but still open at the agency."""
    return Run(spark, data_dir, **options).publish(settlements_stage)


def builder_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the agency's open titles that are no longer collectable and are not being settled."""
    return Run(spark, data_dir, **options).publish(returns_stage)


def builder_full_run(
    spark: SparkSession,
    data_dir: str,
    only: str | None = None,
    skip_extraction: bool = False,
    **options,
) -> DataFrame:
    """Publish the builder's stages and summarise them; ok is false for a stage without rows."""
    summary_df = DAILY_RUN.publish(
        Run(spark, data_dir, **options), only, skip_extraction
    )
    return summary_df.withColumn("ok", col("rows_out") > 0)


def builder_two_version_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute additions with the overdue filter and returns without it.

    A title already at the agency then stays there even if its debtor is below the overdue threshold.
    """
    run = Run(spark, data_dir, **options)
    stages_by_action = {"inclusao": additions_stage, "devolucao": hybrid_returns_stage}
    run.publish_all(TREATMENT, stages_by_action.values())
    output_columns = ["carteira", "cpfcnpj_cliente", "valor"]
    outputs = {
        action: run.rows(s).select("parcela", *output_columns)
        for action, s in stages_by_action.items()
    }
    titles_df = labelled(outputs, "acao")
    return titles_df.select(col("parcela").alias("chave"), "acao", *output_columns)
