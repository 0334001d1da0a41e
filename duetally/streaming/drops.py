"""Streaming jobs that process the lists delivered by the builder's branches.

The input contains duplicate lines, late-arriving lists and resent lists. No job drops late data,
and results are independent of batch boundaries, arrival order and restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from duetally.functions.dates import parse_date
from duetally.functions.money import parse_amount
from duetally.functions.text import digits, folded, normalised_isin, trimmed
from duetally.operators.columns import parse_columns
from duetally.operators.dedupe import first_per_key, last_per_key
from duetally.operators.summaries import labelled
from duetally.plans import builder
from duetally.plans.common import accepted, rejected
from duetally.streaming.feeds import Feed
from duetally.streaming.metrics import BatchCounts, observe_row_count
from duetally.streaming.tables import AppendTable, DeduplicationStore, MergedTable


def treat_lines(lines: DataFrame) -> DataFrame:
    """Add the ledger key, parse values, and set the rejection reason (`motivo`) on invalid lines."""
    validated = lines.withColumns(
        {
            "chave": builder.ledger_key(),
            "motivo": builder.row_rejection_reasons(),
            "cpfcnpj_limpo": digits("cpfcnpj_cliente"),
        }
    )
    return parse_columns(validated, vencimento=parse_date, valor=parse_amount)


def _line_counts() -> dict[str, Column]:
    """Return count aggregates over all input lines unioned with first occurrences (`fresh`)."""
    is_new, reason = col("fresh"), col("motivo")
    return {
        "rows_in": count_if(~is_new),
        "repeated": count_if(~is_new) - count_if(is_new),
        "rejected": count_if(is_new & reason.isNotNull()),
        "kept": count_if(is_new & reason.isNull()),
        "bad_due": count_if(is_new & reason.contains(builder.BLANK_DUE_DATE)),
        "bad_document": count_if(is_new & reason.contains(builder.BLANK_DOCUMENT)),
    }


def _treat_landed_lines(
    spark: SparkSession, data_dir: str, options: dict
) -> tuple[DataFrame, BatchCounts]:
    """Run the cleaning stream; return the union of valid and rejected lines, and per-list counts."""
    feed = Feed(spark, data_dir, "builder_drops", "drop_treat", **options)
    dedup_store = DeduplicationStore(
        spark, f"{feed.folder}/landed", feed.rows.schema, "received_at", ["row_id"]
    )
    template = treat_lines(feed.rows)
    valid_table = AppendTable(spark, f"{feed.folder}/valid", template.schema)
    rejected_table = AppendTable(spark, f"{feed.folder}/rejected", template.schema)
    flagged = labelled({True: template}, "fresh")
    counts = BatchCounts(
        f"{feed.folder}/counts", flagged, ["filial", "data_base"], **_line_counts()
    )

    def process_batch(batch_id: int, lines: DataFrame) -> None:
        with dedup_store.admitted(batch_id, lines) as new_lines:
            cleaned = treat_lines(new_lines)
            combined = labelled({False: treat_lines(lines), True: cleaned}, "fresh")
            with counts.counting(batch_id, combined):
                valid_table.append(batch_id, accepted(cleaned))
                rejected_table.append(batch_id, rejected(cleaned))

    feed.drain(feed.rows, process_batch)
    return valid_table.read().unionByName(rejected_table.read()), counts


def stream_run_metrics(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count input, duplicate, rejected and valid lines per branch and list.

    This job shares its stream and checkpoint with stream_drop_treat, so either one resumes where
    the other stopped. The totals are the sums of the stored per-batch counts.
    """
    _, counts = _treat_landed_lines(spark, data_dir, options)
    return counts.totals().withColumn("usage_pct", expr("100 * kept / rows_in"))


def stream_drop_treat(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean incoming lines, route them to valid and rejected tables, and return the union."""
    lines, _ = _treat_landed_lines(spark, data_dir, options)
    return lines.select(
        "row_id",
        "filial",
        "data_base",
        "chave",
        "motivo",
        "cpfcnpj_limpo",
        "vencimento",
        "valor",
    )


def stream_new_titles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append incoming open titles that are missing from the agency's ledger as of job start.

    Runs as one streaming query: a stream-static anti join, stateful deduplication and a file sink.
    A duplicate can arrive at any time, so the state store retains the id of every appended line.
    """
    feed = Feed(spark, data_dir, "builder_drops", "new_titles", **options)
    is_open = builder.has_complete_key() & normalised_isin(
        "status_titulo", builder.OPEN
    )
    incoming = feed.rows.filter(is_open).select(
        "row_id",
        builder.ledger_key().alias("chave"),
        "received_at",
        "data_base",
        trimmed("cpfcnpj_cliente").alias("cpfcnpj_cliente"),
        parse_amount("valor").alias("valor"),
    )
    # Repartition the agency's titles by the join key once to avoid shuffling them in every batch.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    existing = (
        builder.get_agency_titles(feed.run)
        .select("chave")
        .repartition(num_partitions, "chave")
    )
    existing = existing.sortWithinPartitions("chave").persist()
    try:
        existing.count()
        missing = observe_row_count(
            incoming.join(existing, "chave", "left_anti"), "rows_lacking"
        )
        return feed.append(
            missing.dropDuplicates(["row_id"]).select(incoming.columns), "titles"
        )
    finally:
        existing.unpersist()


def _first_arrivals(titles: DataFrame) -> DataFrame:
    return first_per_key(titles, ["chave", "data_base"], ["received_at", "row_id"])


def stream_first_arrival(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Keep the earliest record per title and list date, so that resent lists have no effect.

    Records are ordered by received_at, regardless of the order in which files are read.
    """
    feed = Feed(spark, data_dir, "builder_drops", "first_arrival", **options)
    titles = feed.rows.filter(builder.has_complete_key()).select(
        builder.ledger_key().alias("chave"),
        "data_base",
        "row_id",
        "received_at",
        folded("status_titulo").alias("status_titulo"),
        parse_amount("valor").alias("valor"),
    )
    target = MergedTable(spark, f"{feed.folder}/titles", titles.schema, _first_arrivals)
    feed.drain(titles, target.upsert)
    return target.read()


def _latest_title_states(titles: DataFrame) -> DataFrame:
    order_by = ["data_base", "received_at", "row_id"]
    latest = last_per_key(
        titles, ["chave"], order_by, first_data_base=F.min("first_data_base")
    )
    return latest.select(titles.columns)


def stream_ledger_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert each title's latest state. Resent lists overwrite it; late, older lists do not."""
    feed = Feed(spark, data_dir, "builder_drops", "ledger_upsert", **options)
    titles = feed.rows.filter(builder.has_complete_key()).select(
        builder.ledger_key().alias("chave"),
        "row_id",
        "received_at",
        "filial",
        "data_base",
        col("data_base").alias("first_data_base"),
        folded("status_titulo").alias("status_titulo"),
        parse_date("vencimento").alias("vencimento"),
        parse_amount("valor").alias("valor"),
    )
    ledger = MergedTable(
        spark, f"{feed.folder}/titles", titles.schema, _latest_title_states
    )
    feed.drain(titles, ledger.upsert)
    return ledger.read().drop("received_at")
