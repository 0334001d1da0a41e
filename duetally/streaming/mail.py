"""Ingest ledgers from email attachments as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when

from duetally.functions.money import total
from duetally.plans import mailbox
from duetally.plans.common import accepted, rejected
from duetally.session import run_concurrently
from duetally.streaming.drops import treat_lines
from duetally.streaming.feeds import Feed
from duetally.streaming.tables import AppendTable


def _route_batch_to_tables(
    files: DataFrame, validated: DataFrame
) -> dict[str, DataFrame]:
    """Return a batch's rows for each output table. Quarantined files retain their content."""
    records = treat_lines(mailbox.read_ledger_records(validated))
    return {
        "deliveries": mailbox.get_validation_results(validated),
        "refused": mailbox.refused_files(validated, files),
        "valid": accepted(records),
        "rejected": rejected(records),
    }


def stream_mail_ingest(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = mailbox.MIN_LEDGER_BYTES,
    **options,
) -> DataFrame:
    """Route emailed records to valid and rejected tables, and return a summary per delivery.

    An invalid file is quarantined with its validation status and never fails the stream.
    """
    feed = Feed(spark, data_dir, "mail_files", "mail_ingest", **options)
    empty_df = spark.createDataFrame([], feed.rows.schema)
    templates = _route_batch_to_tables(empty_df, mailbox.validate_deliveries(empty_df))
    tables = {
        n: AppendTable(spark, f"{feed.folder}/{n}", templates[n].schema)
        for n in templates
    }

    def process_batch(batch_id: int, files: DataFrame) -> None:
        validated = mailbox.validate_deliveries(files, min_bytes).persist()
        try:
            outputs = _route_batch_to_tables(files, validated).items()
            run_concurrently(
                spark, [partial(tables[n].append, batch_id, df) for n, df in outputs]
            )
        finally:
            validated.unpersist()

    feed.drain(mailbox.filter_ledger_attachments(feed.rows), process_batch)
    records = tables["valid"].read().unionByName(tables["rejected"].read())
    is_valid = isnull("motivo")
    counts = records.groupBy("attachment_id").agg(
        count_if(is_valid).alias("valid_rows"),
        count("motivo").alias("rejected_rows"),
        total(when(is_valid, col("valor"))).alias("total"),
    )
    statuses = tables["deliveries"].read().select("attachment_id", "verdict")
    return statuses.join(counts, "attachment_id", "left").fillna(0)
