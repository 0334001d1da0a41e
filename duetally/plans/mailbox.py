"""Validate and ingest the ledgers that the builder sends by email.

Each job reads the mail_files table, or the files under `folder` if one is given.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    lower,
    max_by,
    octet_length,
    struct,
    when,
)

from duetally.errors import MissingInputError
from duetally.functions.dates import subject_date
from duetally.functions.logic import first_matching_label
from duetally.functions.money import null_to_zero, parse_amount, total
from duetally.functions.text import or_null, trimmed
from duetally.operators.columns import COLUMN_SYNONYMS
from duetally.operators.joins import intersect, lookup
from duetally.plans.common import counts_by
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, Stage
from duetally.session import materialised
from duetally.sources import archives, large_csv
from duetally.sources.files import read_folder
from duetally.sources.unpacking import first_csv

# A failed export still emails a valid but nearly empty file. For full ledgers pass about 1 MB.
MIN_LEDGER_BYTES = 500
VALIDATION_STATUSES = ("ok", "too_small", "unreadable", "missing_columns")

# The columns read from an emailed ledger; all except OPTIONAL_COLUMNS are required.
LEDGER_COLUMNS = (
    "cpfcnpj_cliente",
    "nome_razao_social",
    "numero_contrato",
    "parcela",
    "vencimento",
    "valor",
    "status_titulo",
    "tipo_parcela",
    "empreendimento",
)
OPTIONAL_COLUMNS = ("nome_razao_social", "tipo_parcela", "empreendimento")
REJECTED_FILE_COLUMNS = (
    "attachment_id",
    "received_at",
    "sender",
    "file_name",
    "size_bytes",
    "verdict",
)


def validate_deliveries(
    files: DataFrame, min_bytes: int = MIN_LEDGER_BYTES, with_records: bool = True
) -> DataFrame:
    """Unpack and validate ledgers, returning blocks with size_bytes, snapshot_date and verdict.

    `positions` holds the header positions of LEDGER_COLUMNS. Files under min_bytes are not opened.
    """
    size = null_to_zero(octet_length("content")).cast("bigint")
    attachments = filter_ledger_attachments(files).withColumns(
        {
            "size_bytes": size,
            "snapshot_date": subject_date("subject"),
            "content": when(size >= min_bytes, col("content")),
        }
    )
    metadata_columns = [*REJECTED_FILE_COLUMNS[:-1], "snapshot_date"]
    blocks = archives.unpack_files(
        attachments, metadata_columns, first_csv, with_records=with_records
    )
    return _add_validation_status(blocks, min_bytes)


def validate_files(
    files: DataFrame,
    min_bytes: int = MIN_LEDGER_BYTES,
    persist: Callable[[DataFrame], DataFrame] = materialised,
    with_records: bool = True,
) -> DataFrame:
    """Extend validate_deliveries with persistence and support for skip_large_file_contents."""
    is_large = col("_large") if "_large" in files.columns else lit(False)
    validated = persist(
        validate_deliveries(files.filter(~is_large), min_bytes, with_records)
    )
    if (large_files := filter_ledger_attachments(files.filter(is_large))).isEmpty():
        return validated
    return validated.unionByName(
        _validate_large_files(large_files, min_bytes), allowMissingColumns=True
    )


def _validate_large_files(files: DataFrame, min_bytes: int) -> DataFrame:
    """Return validated blocks for ledgers that have a path and size_bytes but no loaded content.

    Each CSV file is read in place by parallel tasks. Only the paths are collected, and each record
    becomes its own block. Archives are not splittable and are marked unreadable.
    """
    dialect = archives.DEFAULT_DIALECT
    csv_files = (
        files.filter(archives.has_extension("file_name", ".csv"))
        .select("path")
        .collect()
    )
    headers, records = large_csv.read_each_csv(
        files.sparkSession, [f.path for f in csv_files], dialect
    )
    files_with_headers = files.join(headers, "path", "left").select(
        *REJECTED_FILE_COLUMNS[:-1],
        subject_date("subject").alias("snapshot_date"),
        lit(dialect.separator).alias("separator"),
        "header",
        "file",
    )
    header_blocks = materialised(_add_validation_status(files_with_headers, min_bytes))
    blocks = records.selectExpr(
        "file", "int(record_no) AS first_no", "array(record) AS records"
    )
    # The filter drops nothing, but lets Catalyst skip the records when only the status is needed.
    data_blocks = lookup(blocks.filter("first_no != 0"), header_blocks, "file", "inner")
    return data_blocks.unionByName(
        header_blocks.withColumn("first_no", lit(0)), True
    ).drop("file")


def _add_validation_status(blocks: DataFrame, min_bytes: int) -> DataFrame:
    header_aliases = [
        [
            name.upper().replace("_", " ")
            for name in (column, *COLUMN_SYNONYMS.get(column, ()))
        ]
        for column in LEDGER_COLUMNS
    ]
    positions = col("positions")
    required = [
        positions[i] for i, c in enumerate(LEDGER_COLUMNS) if c not in OPTIONAL_COLUMNS
    ]
    failure_conditions = {
        "too_small": col("size_bytes") < min_bytes,
        "unreadable": isnull("header"),
        "missing_columns": least(*required) == 0,
    }
    with_positions = blocks.withColumn(
        "positions", archives.positions_by_name(header_aliases)
    )
    return with_positions.withColumn(
        "verdict", first_matching_label(failure_conditions, "ok")
    )


def get_validation_results(validated: DataFrame) -> DataFrame:
    """Return one row per file with its metadata and validation status."""
    return archives.members(validated).select(*REJECTED_FILE_COLUMNS, "snapshot_date")


def validation_status_counts() -> dict[str, Column]:
    """Return aggregate expressions that count files by validation status."""
    return {
        f"files_{status}": count_if(col("verdict") == status)
        for status in VALIDATION_STATUSES
    }


def refused_files(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their status and raw content."""
    rejected = (
        get_validation_results(validated)
        .filter("verdict != 'ok'")
        .select(*REJECTED_FILE_COLUMNS)
    )
    return rejected.join(
        filter_ledger_attachments(files).select("attachment_id", "content"),
        "attachment_id",
    )


def filter_ledger_attachments(files: DataFrame) -> DataFrame:
    """Return the attachments that match the ledger file name pattern."""
    return archives.filter_files_by_name(files, "base_", ".zip", ".csv")


def _read_records(validated: DataFrame, *metadata_columns: str) -> DataFrame:
    positions = when(col("verdict") == "ok", col("positions"))
    return archives.read_records(validated, positions, metadata_columns, LEDGER_COLUMNS)


def read_ledger_records(validated: DataFrame) -> DataFrame:
    """Read records from valid files into canonical columns as raw strings, or null if empty."""
    records = _read_records(validated, "attachment_id", "received_at").filter(
        "record_no IS NOT NULL"
    )
    return records.withColumns({column: or_null(column) for column in LEDGER_COLUMNS})


def filter_recent_ledgers(files: DataFrame, run_day: date, days_back: int) -> DataFrame:
    """Return the ledgers received on or after the date days_back days before run_day."""
    cutoff = lit(run_day - timedelta(days_back)).cast("timestamp_ntz")
    return filter_ledger_attachments(files).filter(col("received_at") >= cutoff)


def latest_attachment() -> Column:
    """Return an aggregate expression for the latest attachment ID, breaking ties by highest ID."""
    return max_by("attachment_id", struct("received_at", "attachment_id"))


def load_latest_ledger(
    candidates: DataFrame, min_bytes: int = MIN_LEDGER_BYTES
) -> DataFrame:
    """The rows of the last of the mailed ledgers to arrive, fit to stand in for builder_ledger.

    Fails if there is none or the gate refuses it; an older file is never used instead.
    """
    latest_id = candidates.agg(latest_attachment()).first()[0]
    if latest_id is None:
        raise MissingInputError("no ledger has been mailed")
    attachment = candidates.filter(col("attachment_id") == latest_id)
    validated = materialised(validate_deliveries(attachment, min_bytes))
    metadata = archives.members(validated).select(
        "file_name", "verdict", "snapshot_date", "positions"
    )
    file_name, status, snapshot_date, positions = metadata.first()
    if status != "ok":
        raise MissingInputError(
            f"the newest mailed ledger, {file_name}, is refused as {status}"
        )
    missing_columns = [
        column for column, position in zip(LEDGER_COLUMNS, positions) if not position
    ]
    records = read_ledger_records(validated).drop(
        "attachment_id", "received_at", *missing_columns
    )
    snapshot = records.withColumn("data_base", lit(snapshot_date).cast("string"))
    return materialised(snapshot.withColumnRenamed("record_no", "row_id"))


def load_attachments(
    run: Run, folder: str | None, load_large: bool = True
) -> DataFrame:
    """Load the files under `folder`, or the run's mail_files table if no folder is given."""
    return (
        read_folder(run.spark, folder, load_large)
        if folder
        else run.table("mail_files")
    )


def create_ingest_stage(
    min_bytes: int = MIN_LEDGER_BYTES, folder: str | None = None
) -> Stage:
    """Create the stage that stores records from valid ledgers and quarantines rejected files."""

    def build(run: Run, out: Output) -> DataFrame:
        files = load_attachments(run, folder, load_large=False)
        validated = validate_files(files, min_bytes)
        out.table("refused", refused_files(validated, files))
        out.record(get_validation_results(validated), **validation_status_counts())
        return out.store(read_ledger_records(validated), rows_out=count("*"))

    return Stage("mailed_ledger_ingest", "mailbox/ledgers", build)


def delivery_gate(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = MIN_LEDGER_BYTES,
    folder: str | None = None,
    **options,
) -> DataFrame:
    """Validate each emailed ledger's size, encoding and columns, and report rejected files.

    Accepting a truncated ledger would cause every missing title to be returned to the creditor.
    """
    run = Run(spark, data_dir, **options)
    with run.output("mailbox/delivery_gate") as out:
        files = load_attachments(run, folder, load_large=False)
        validated = validate_files(files, min_bytes, out.cached, with_records=False)
        rows = out.store(
            get_validation_results(validated),
            **counts_by("verdict", VALIDATION_STATUSES),
        )
        out.export("refused", rows.filter("verdict != 'ok'"))
    return rows.select("attachment_id", "size_bytes", "verdict", "snapshot_date")


def mailed_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = MIN_LEDGER_BYTES,
    folder: str | None = None,
    **options,
) -> DataFrame:
    """Read ledgers with differing headers into one table, setting the refused files aside."""
    rows = Run(spark, data_dir, **options).publish(
        create_ingest_stage(min_bytes, folder)
    )
    return rows.drop("received_at")


def latest_delivery(
    spark: SparkSession,
    data_dir: str,
    days_back: int = 7,
    min_bytes: int = MIN_LEDGER_BYTES,
    folder: str | None = None,
    **options,
) -> DataFrame:
    """Report each sender's latest ledger in the lookback window, even if it fails validation.

    The latest ledger is selected from metadata, so only one file per sender is opened.
    """
    run = Run(spark, data_dir, **options)
    recent = filter_recent_ledgers(load_attachments(run, folder), run.day, days_back)
    recent = recent.withColumn("sender", lower(trimmed("sender")))
    latest_ids = recent.groupBy("sender").agg(
        latest_attachment().alias("attachment_id")
    )
    validated = validate_deliveries(
        intersect(recent, latest_ids, "attachment_id"), min_bytes
    )
    group_columns = ["sender", "attachment_id", "received_at", "verdict"]
    return (
        _read_records(validated, *group_columns)
        .groupBy(group_columns)
        .agg(
            count("record_no").alias("records"),
            total(parse_amount("valor")).alias("total"),
        )
    )
