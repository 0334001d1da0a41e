"""Jobs that split a ledger into segments for different teams, each written with all its columns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duetally.errors import require_choice
from duetally.functions.text import MATCH_MODES, normalised_isin, matches_any
from duetally.operators.segments import (
    add_portfolio_by_precedence,
    segment_by_terms,
    split_by_value,
)
from duetally.plans import builder, realty
from duetally.plans.creditors import BUILDER
from duetally.plans.debtor_lists import LITIGATION_STAGES
from duetally.plans.runs import Run

# Segment -> keywords to match in the campaign name.
CAMPAIGN_SEGMENTS = {
    "cobranca": ("COBRANCA", "COB"),
    "recuperacao": ("RECUPERACAO", "REC"),
}

# Region -> full or partial city names to match.
REGIONS = {
    "capital": ("PORTO ZEFIRA", "PZ"),
    "vilas": ("VILA QUIREMA", "VILA"),
    "interior": ("SAO DOVALDO", "SERRA", "DO SUL"),
}


def split_by_campaign(
    spark: SparkSession,
    data_dir: str,
    segments: Mapping[str, Sequence[str]] = CAMPAIGN_SEGMENTS,
    default: str = "outros",
    **options,
) -> DataFrame:
    """Split the agency's titles by campaign keyword, using the first matching segment."""
    run = Run(spark, data_dir, **options)
    segment = segment_by_terms("campanha", segments, default, "contains")
    with run.output("splits/campaign") as out:
        df = out.store(
            run.table("agency_titles").withColumn("segment", segment), "segment"
        )
    return df.select("movimentacoes_id", "segment")


def split_by_city(
    spark: SparkSession,
    data_dir: str,
    regions: Mapping[str, Sequence[str]] = REGIONS,
    mode: str = "exact",
    default: str = "outras_cidades",
    **options,
) -> DataFrame:
    """Split protests into regions by city using `mode`, and return the region under every mode."""
    require_choice("match mode", mode, MATCH_MODES)
    run = Run(spark, data_dir, **options)
    segments = {
        f"by_{m}": segment_by_terms("cidade", regions, default, m) for m in MATCH_MODES
    }
    with run.output("splits/city") as out:
        df = out.store(run.table("notary_ledger").withColumns(segments), f"by_{mode}")
    return df.select("row_id", *segments)


def split_by_development(
    spark: SparkSession, data_dir: str, max_segments: int = 100, **options
) -> DataFrame:
    """Split the builder's ledger by housing development, with one overflow segment past the limit."""
    run = Run(spark, data_dir, **options)
    ledger = run.table("builder_ledger")
    with run.output("splits/development") as out:
        segmented = split_by_value(
            ledger, "empreendimento", "row_id", "obra_", max_segments
        )
        # Rebalance to avoid one file per task per segment. Spark still splits large partitions.
        df = out.store(segmented.hint("rebalance", "segment"), "segment")
    return df.select("row_id", "segment")


def agency_working_sets(
    spark: SparkSession, data_dir: str, min_amount: Decimal = Decimal("0.01"), **options
) -> DataFrame:
    """Select the agency's builder titles to reconcile, and the subset eligible for returns."""
    run = Run(spark, data_dir, **options)
    active_titles = builder.get_agency_titles(run).filter(
        normalised_isin("status_titulo", *realty.OPEN_STATUSES)
        & (col("valor") > min_amount)
    )
    is_open = normalised_isin("status_titulo", *builder.OPEN_AT_AGENCY)
    is_returnable = is_open & matches_any("campanha", [BUILDER.group], "contains")
    titles = active_titles.select(
        "movimentacoes_id",
        "campanha",
        *builder.TITLE_COLUMNS,
        is_returnable.alias("for_returns"),
    )
    with run.output("splits/working_sets") as out:
        df = out.store(titles)
        out.table("returns_set", df.filter("for_returns"))
    return df.select("chave", "movimentacoes_id", "valor", "for_returns")


def portfolio_precedence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Derive each builder title's portfolio from its flag, its flow type and the litigation list.

    The flag takes precedence; `conflict` marks the titles on which the three sources disagree.
    """
    run = Run(spark, data_dir, **options)
    df = builder.get_cleaned_ledger(run)
    litigation = run.rows(LITIGATION_STAGES[BUILDER])
    df = add_portfolio_by_precedence(df, litigation).drop("is_judicial")
    df = add_portfolio_by_precedence(df, litigation, "by_flow").drop("tipo_fluxo")
    df = add_portfolio_by_precedence(df, litigation, "by_list")
    conflict_expr = "carteira != by_flow OR carteira != by_list AS conflict"
    return df.selectExpr("chave", "carteira", "by_flow", "by_list", conflict_expr)
