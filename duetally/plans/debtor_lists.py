"""Litigation lists and the blocklist of debtors who must never be charged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    map_values,
    try_element_at,
)

from duetally.functions.logic import first_matching_label
from duetally.functions.money import null_to_zero, parse_amount
from duetally.functions.text import digits, folded, is_blank, trimmed
from duetally.operators.membership import BloomFilteredList
from duetally.operators.summaries import labelled
from duetally.plans.agency import CANCELLED, OPEN
from duetally.plans.creditors import BUILDER, REALTY, Creditor, get_creditor
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, Stage, stage
from duetally.sources.files import read_document_sheets

# The agency's campaign code for debtors in litigation, and the creditors that file lawsuits.
LITIGATION_CAMPAIGN = 4
LITIGATION_CREDITORS = (BUILDER, REALTY)


def find_debtors_in_litigation(
    cases: DataFrame, agency_titles: DataFrame, creditors: Sequence[Creditor]
) -> DataFrame:
    """Return one row per creditor and document with a filed case or in the litigation campaign.

    A court case applies only to its own creditor and takes precedence in `origem`; the agency's
    campaign applies to all creditors. `court_rows` and `agency_rows` count the document's
    occurrences in each source.
    """
    code_by_group = create_map(
        *[lit(value) for c in creditors for value in (c.group, c.code)]
    )
    court_df = cases.filter(~is_blank("numero_cnj", "NONE")).select(
        try_element_at(code_by_group, folded("grupo_empresarial")).alias("cod_credor"),
        "cpf_cnpj",
    )
    campaign_df = agency_titles.filter(
        col("cod_campanha") == LITIGATION_CAMPAIGN
    ).select(
        explode(map_values(code_by_group)).alias("cod_credor"),
        col("cpfcnpj_cliente").alias("cpf_cnpj"),
    )
    in_court = col("in_court")
    return (
        labelled({True: court_df, False: campaign_df}, "in_court")
        .withColumn("documento", digits("cpf_cnpj"))
        .filter("cod_credor IS NOT NULL AND documento != ''")
        .groupBy("cod_credor", "documento")
        .agg(
            first_matching_label({"COURT": F.max(in_court)}, "AGENCY").alias("origem"),
            expr(
                "coalesce(min(cpf_cnpj) FILTER (WHERE in_court), min(cpf_cnpj)) AS cpf_cnpj"
            ),
            count_if(in_court).alias("court_rows"),
            count_if(~in_court).alias("agency_rows"),
        )
    )


def create_litigation_stage(creditors: Sequence[Creditor], folder: str) -> Stage:
    """Create a stage that writes one litigation list per creditor."""

    def build(run: Run, out: Output) -> DataFrame:
        cases = run.table("court_cases")
        agency_titles = run.table("agency_titles")
        court_count = null_to_zero(F.sum("court_rows"))
        agency_count = null_to_zero(F.sum("agency_rows"))
        return out.store(
            find_debtors_in_litigation(cases, agency_titles, creditors),
            split_by="cod_credor",
            court_rows=court_count,
            agency_rows=agency_count,
            repeats_removed=court_count + agency_count - count("*"),
            rows_out=count("*"),
        )

    return Stage("litigation_list", folder, build)


LITIGATION_STAGES = {
    c: create_litigation_stage([c], f"{c.name}/litigation_list")
    for c in LITIGATION_CREDITORS
}


def union_documents(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union single-column sources into distinct digits-only documents with in_<source> flags."""
    entries = labelled(
        {name: df.toDF("entry") for name, df in sources.items()}, "source"
    )
    source_flags = [
        F.max(col("source") == name).alias(f"in_{name}") for name in sources
    ]
    documents = entries.groupBy(digits("entry").alias("documento")).agg(*source_flags)
    return documents.filter("documento != ''")


def _build_combined_blocklist(run: Run, inline: Sequence[str]) -> DataFrame:
    cancelled_df = run.table("agency_titles").filter(col("cod_status") == CANCELLED)
    return union_documents(
        {
            "inline": run.spark.tvf.explode(lit(list(inline)).cast("array<string>")),
            "sheets": run.table("blocked_docs").select("documento"),
            "query": cancelled_df.select("cpfcnpj_cliente"),
        }
    )


@stage("blocklist_union", "builder/block_list")
def block_list_stage(run: Run, out: Output) -> DataFrame:
    """Write the combined blocklist from the inline list, spreadsheets and cancelled titles."""
    return out.store(
        _build_combined_blocklist(run, run.policy.always_blocked), rows_out=count("*")
    )


def get_blocked_documents(run: Run) -> DataFrame:
    """Return the builder's blocklist: the combined list if enabled by policy, else blocked_docs."""
    if run.policy.builder_unites_block_lists:
        return run.rows(block_list_stage)
    return run.table("blocked_docs")


def litigation_list(
    spark: SparkSession,
    data_dir: str,
    creditors: Sequence[str] = ("builder", "realty"),
    **options,
) -> DataFrame:
    """Build each creditor's list of debtors in litigation, which determines a title's portfolio."""
    run = Run(spark, data_dir, **options)
    selected_creditors = [get_creditor(name) for name in dict.fromkeys(creditors)]
    debtors_df = run.publish(
        create_litigation_stage(selected_creditors, "agency/litigation_list")
    )
    return debtors_df.select("cod_credor", "documento", "origem", "cpf_cnpj")


def blocklist_union(
    spark: SparkSession,
    data_dir: str,
    inline: Sequence[str] | None = None,
    folder: str | None = None,
    **options,
) -> DataFrame:
    """Union the blocked documents from an inline list, manual spreadsheets and cancelled titles.

    `inline` defaults to the policy's list. The spreadsheet entries are read from the blocked_docs
    table, or from the CSV files under `folder` if it is given.
    """
    run = Run(spark, data_dir, **options)
    if folder:
        run.tables["blocked_docs"] = read_document_sheets(spark, folder)
    return _build_combined_blocklist(
        run, run.policy.always_blocked if inline is None else inline
    )


def blocked_open_titles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the open titles, across all creditors, whose debtor is on the blocklist.

    The combined blocklist grows with the agency's ledger, so titles are prefiltered with a Bloom
    filter and only candidate matches are shuffled for the join.
    """
    run = Run(spark, data_dir, **options)
    blocklist = BloomFilteredList(
        _build_combined_blocklist(run, run.policy.always_blocked).select("documento")
    )
    agency_titles = run.table(
        "agency_titles", needs=["cpfcnpj_cliente", "parcela", "valor"]
    )
    open_titles = agency_titles.filter(col("cod_status") == OPEN).select(
        "movimentacoes_id",
        "cod_credor",
        trimmed("parcela").alias("chave"),
        digits("cpfcnpj_cliente").alias("documento"),
        parse_amount("valor").alias("valor"),
    )
    return (
        blocklist.flagged(open_titles, "documento", "blocked")
        .filter("blocked")
        .drop("blocked")
    )
