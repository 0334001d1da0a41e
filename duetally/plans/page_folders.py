"""Ingest the realty's API responses from a folder of files and report the status of each pull."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from duetally.functions.money import total
from duetally.plans import realty
from duetally.plans.runs import Run
from duetally.sources import paged_json


def build_pull_report(
    responses: DataFrame, pages: DataFrame, outcomes: DataFrame, instalments: DataFrame
) -> DataFrame:
    """Return one row per pull with its status, response counts, item counts and total amount."""
    response_stats = responses.groupBy("pull_id").agg(
        count("*").alias("responses"),
        count_if(col("http_status") != 200).alias("failed_calls"),
        F.max("fetched_at").alias("fetched_at"),
    )
    pages_by_pull = paged_json.filter_pages_of_successful_pulls(
        pages, outcomes
    ).groupBy("pull_id")
    item_counts = pages_by_pull.agg(F.sum(size("items")).alias("items"))
    instalment_stats = instalments.groupBy("pull_id").agg(
        count("*").alias("extracted"), total("valor_original").alias("total")
    )
    report = outcomes.selectExpr(
        "pull_id", "coalesce(failure, 'complete') AS status", "last_page"
    )
    for stats in (response_stats, item_counts, instalment_stats):
        report = report.join(stats, "pull_id", "left")
    return report.fillna(0, ["items", "extracted", "total"])


def page_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pulls: Sequence[int] | None = None,
    item_path: str = "data.items",
    due_from: date = realty.FIRST_DUE_DAY,
    due_to: date | None = None,
    **options,
) -> DataFrame:
    """Ingest instalments from a folder of API responses and report whether each pull is complete.

    The folder defaults to `answers` in the input folder; see duetally.sources.stored_pages for its
    layout. If `pulls` is given, only those pulls' files are listed and read. An incomplete pull
    writes no rows, since they would be mistaken for the full ledger, and does not block other pulls.
    """
    run = Run(spark, data_dir, **options)
    responses = paged_json.read_stored_pages(
        spark, folder or f"{data_dir}/answers", pulls
    )
    with run.output("realty/page_folder") as out:
        pages = out.cached(paged_json.parse_successful_pages(responses, item_path))
        outcomes = out.cached(paged_json.pull_outcomes(responses, pages))
        due = realty.extract_due_instalments(
            pages, outcomes, due_from, due_to or run.day - realty.GRACE
        )
        instalments = out.store(due, rows_out=count("*"))
        out.record(outcomes, pulls=count("*"), failed_pulls=count("failure"))
        out.table("pulls", build_pull_report(responses, pages, outcomes, instalments))
    return spark.read.parquet(f"{out.folder}/pulls")
