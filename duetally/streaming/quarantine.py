"""Deduplicate branch snapshots with bounded state and quarantine late records.

A record stays in the state store until its snapshot's lateness window expires. That expiry is the
record's event time, but the watermark must follow arrival time, or one snapshot dated far in the
future would expire all others. The query therefore includes a second stream with the arrival day
as its event time, and Spark uses the minimum of the two watermarks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    to_date,
    unix_date,
)

from duetally.functions.dates import parse_date
from duetally.functions.logic import holds
from duetally.functions.money import parse_amount
from duetally.functions.text import digits, folded
from duetally.operators.summaries import alias_columns, labelled
from duetally.plans import builder
from duetally.streaming.feeds import Feed
from duetally.streaming.metrics import BatchCounts
from duetally.streaming.tables import AppendTable

SECONDS_PER_DAY = 24 * 60 * 60


def title_values() -> dict[str, Column]:
    """Return the normalised column expressions that form a record's deduplication key."""
    return {
        "filial": col("filial"),
        "data_base": col("data_base"),
        "chave": builder.ledger_key(),
        "cpfcnpj_limpo": digits("cpfcnpj_cliente"),
        "status_titulo": folded("status_titulo"),
        "vencimento": parse_date("vencimento"),
        "valor": parse_amount("valor"),
    }


def classify_lines(df: DataFrame, max_days: int) -> DataFrame:
    """Flag late records and union the full stream with its deduplicated on-time records.

    `line` holds the raw record and is null on the deduplicated rows. Every row has the title_values
    columns, `late`, and `arrival_day` and `last_day` as days since the Unix epoch.
    """
    flagged_df = df.select(
        *alias_columns(title_values()),
        struct(*df.columns).alias("line"),
        unix_date(to_date("received_at")).cast("long").alias("arrival_day"),
        (unix_date("data_base").cast("long") + max_days).alias("last_day"),
    ).withColumn("late", ~holds(expr("arrival_day <= last_day")))

    def add_watermark(stream_df: DataFrame, day: Column) -> DataFrame:
        events_df = stream_df.withColumn(
            "event_time", timestamp_seconds(day * SECONDS_PER_DAY)
        )
        return events_df.withWatermark("event_time", "0 days")

    # The watermark starts at the epoch, so expiry must be later or records would be dropped.
    expiry_day = greatest(col("last_day") + 1, lit(1))
    on_time_df = add_watermark(flagged_df.filter("NOT late").drop("line"), expiry_day)
    deduped_df = on_time_df.dropDuplicatesWithinWatermark(list(title_values())).drop(
        "event_time"
    )
    arrivals_df = add_watermark(flagged_df, col("arrival_day")).drop("event_time")
    return arrivals_df.unionByName(deduped_df, allowMissingColumns=True)


def stream_late_quarantine(
    spark: SparkSession, data_dir: str, max_days: int = 7, **options
) -> DataFrame:
    """Deduplicate on-time records and write all late records to a quarantine table.

    A record is late if it arrives more than max_days after its snapshot date. A snapshot resent on
    time adds only its corrected records. Files may be read out of order: an on-time record whose
    snapshot state has been evicted is deduplicated against the stored records for that date.
    """
    feed = Feed(spark, data_dir, "builder_drops", "late_quarantine", **options)
    classified_df = classify_lines(feed.rows, max_days)
    columns = list(title_values())
    on_time_table = AppendTable(
        spark, f"{feed.folder}/timely", classified_df.select(columns).schema
    )
    late_table = AppendTable(spark, f"{feed.folder}/late", feed.rows.schema)
    counts = BatchCounts(
        f"{feed.folder}/counts",
        classified_df,
        ["arrival_day"],
        rows_in=count("line"),
        late=count_if("late"),
    )

    def get_new_records(batch_id: int, batch_df: DataFrame) -> DataFrame:
        deduped_df = batch_df.filter("line IS NULL").select(columns)
        previous_batches = counts.batches().filter(col("batch_id") < batch_id)
        latest_day = previous_batches.agg(F.max("arrival_day")).first()[0]
        expired_df = batch_df.filter(
            ~col("late") & (col("last_day") < latest_day)
        ).select(columns)
        if not (
            days := [
                day for (day,) in expired_df.select("data_base").distinct().collect()
            ]
        ):
            return deduped_df
        return deduped_df.union(expired_df).subtract(
            on_time_table.read().filter(col("data_base").isin(days))
        )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with counts.counting(batch_id, batch_df):
            on_time_table.append(batch_id, get_new_records(batch_id, batch_df))
            late_table.append(batch_id, batch_df.filter("late").select("line.*"))

    feed.drain(classified_df, process_batch)
    outputs = {
        False: on_time_table.read(),
        True: late_table.read().select(alias_columns(title_values())),
    }
    return labelled(outputs, "late").select(*columns[:3], "late", *columns[3:])
