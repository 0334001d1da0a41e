"""Maintain running payment totals for the realty's open titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from duetally.functions.logic import holds
from duetally.functions.money import total
from duetally.functions.text import normalised_isin
from duetally.plans import realty
from duetally.streaming.feeds import Feed
from duetally.streaming.tables import DeduplicationStore, MergedTable


def matched_totals(payments_df: DataFrame, open_titles: DataFrame) -> DataFrame:
    """Aggregate fee-earning payments by title and join them to the open titles."""
    totals = (
        realty.get_payments_with_fees(payments_df)
        .groupBy("chave")
        .agg(
            count("*").alias("payments"),
            total("valor_recebido").alias("total_recebido"),
            F.max("data_recebimento").alias("ultimo_recebimento"),
        )
    )
    return totals.join(open_titles, "chave")


def add_up(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per title."""
    return totals.groupBy("chave").agg(
        F.sum("payments").alias("payments"),
        total("total_recebido").alias("total_recebido"),
        F.max("ultimo_recebimento").alias("ultimo_recebimento"),
        F.max("valor").alias("valor"),
    )


def stream_payment_matches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Match incoming payments to the agency's open titles and flag fully paid titles.

    Redelivered feed rows are deduplicated, no matter how late they arrive.
    """
    feed = Feed(spark, data_dir, "realty_payments", "payment_matches", **options)
    agency_titles = realty.held_titles(feed.run)
    is_open = normalised_isin("status_titulo", realty.BEING_COLLECTED)
    open_titles = agency_titles.filter(is_open).select("chave", "valor").persist()
    dedup_store = DeduplicationStore(
        spark, f"{feed.folder}/landed", feed.rows.schema, "received_at"
    )
    schema = matched_totals(feed.rows, open_titles).schema
    totals = MergedTable(spark, f"{feed.folder}/totals", schema, add_up)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with dedup_store.admitted(batch_id, batch_df) as new_df:
            totals.upsert(batch_id, matched_totals(new_df, open_titles))

    try:
        feed.drain(feed.rows, process_batch)
    finally:
        open_titles.unpersist()
    return totals.read().withColumn("quitado", holds(expr("total_recebido >= valor")))
