"""Batch jobs on the weekly lists that the builder's branches deliver."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from duetally.functions.dates import days_overdue, parse_date
from duetally.functions.logic import first_matching_label
from duetally.functions.money import parse_amount
from duetally.functions.text import folded, matches_pattern, trimmed
from duetally.operators.joins import lookup
from duetally.operators.summaries import explode_records
from duetally.plans import builder
from duetally.plans.runs import Run
from duetally.session import materialised


def overdue_audit(
    spark: SparkSession, data_dir: str, tolerance_days: int = 1, **options
) -> DataFrame:
    """Validate each list's reported days overdue against its due dates to detect stale exports."""
    deliveries_df = Run(spark, data_dir, **options).table("builder_drops")
    aging = trimmed("aging")
    reported_days = when(matches_pattern(aging, "[0-9]{1,9}"), aging).cast("int")
    deviation = F.abs(
        reported_days - days_overdue(parse_date("vencimento"), col("data_base"))
    )
    deviations_df = deliveries_df.select(
        "row_id", "filial", "data_base", deviation.alias("deviation")
    ).distinct()
    summary_df = deviations_df.groupBy("filial", "data_base").agg(
        count("deviation").alias("checked"),
        count_if(isnull("deviation")).alias("unchecked"),
        count_if(col("deviation") > tolerance_days).alias("off_rows"),
        F.max("deviation").alias("max_deviation"),
    )
    return summary_df.withColumn("passed", expr("checked > 0 AND off_rows = 0"))


def delivery_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the titles added, removed or changed between a branch's consecutive lists.

    Each row is exploded into two: the new state for its own list date and the old state for the
    next one. A single aggregation then selects each title's latest record and pairs the two states.
    """
    deliveries_df = (
        Run(spark, data_dir, **options)
        .table("builder_drops")
        .filter(builder.has_complete_key())
    )
    branch_window = Window.partitionBy("filial").orderBy("data_base")
    # The calendar has only one row per branch and list date. Materialising it gives Spark an
    # accurate size, so it can broadcast the calendar instead of shuffling the titles.
    calendar_df = materialised(
        deliveries_df.select("filial", "data_base")
        .distinct()
        .withColumns(
            {
                "own_day": when(row_number().over(branch_window) > 1, col("data_base")),
                "next_day": lead("data_base").over(branch_window),
            }
        )
    )
    state = struct(
        folded("status_titulo").alias("status"), parse_amount("valor").alias("valor")
    )
    titles_df = deliveries_df.select(
        "filial",
        "data_base",
        builder.ledger_key().alias("chave"),
        struct("received_at", "row_id", state.alias("state")).alias("arrival"),
    )
    comparison_sides = explode_records(
        {"day": "own_day", "is_new": lit(True)},
        {"day": "next_day", "is_new": lit(False)},
    )
    is_new = col("is_new")
    arrival = col("arrival")
    compared_df = (
        lookup(titles_df, calendar_df, ["filial", "data_base"], "inner")
        .select("filial", "chave", "arrival", comparison_sides)
        .filter("day IS NOT NULL")
        .groupBy("chave", "filial", "day")
        .agg(
            F.max(when(~is_new, arrival))["state"].alias("old"),
            F.max(when(is_new, arrival))["state"].alias("new"),
        )
    )
    change_type = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, "changed"
    )
    return compared_df.filter("old IS DISTINCT FROM new").select(
        "filial",
        col("day").alias("data_base"),
        "chave",
        change_type.alias("change"),
        col("old.status").alias("old_status"),
        col("new.status").alias("new_status"),
        col("old.valor").alias("old_valor"),
        col("new.valor").alias("new_valor"),
    )
