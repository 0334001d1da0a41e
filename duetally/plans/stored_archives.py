"""Jobs that read stored attachments: archived import batches and the notary's archives.

Each job reads the mail_files table, or the files under `folder` if one is given.
"""

import os
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    regexp_replace,
    transform,
    upper,
    when,
)

from duetally import defaults
from duetally.functions.dates import subject_date
from duetally.functions.logic import first_matching_label
from duetally.functions.money import parse_amount
from duetally.functions.text import digits, null_to_empty, trimmed
from duetally.operators.joins import minus
from duetally.operators.membership import flag_list_membership
from duetally.operators.rules import MembershipRule
from duetally.plans import builder, notary_files
from duetally.plans.common import counts_by, rejected
from duetally.plans.creditors import PORTFOLIOS
from duetally.plans.mailbox import load_attachments, latest_attachment
from duetally.plans.outputs import Output
from duetally.plans.runs import Run, Stage
from duetally.session import run_concurrently, materialised
from duetally.sources import archives, unpacking
from duetally.sources.files import read_folder
from duetally.sources.text_lines import field_boundaries
from duetally.sources.unpacking import Dialect

BATCH_HEADERS = {
    "cpfcnpj_cliente": "CPFCNPJ CLIENTE",
    "parcela": "PARCELA",
    "valor": "VALOR",
}

# Source tables that contain the notary's archives.
NOTARY_SOURCES = ("mail_files", "notary_mail")

_ARCHIVE_KEY = ("source", "attachment_id")
_PASSTHROUGH_COLUMNS = (*_ARCHIVE_KEY, "subject")

_select_notary_member = partial(unpacking.best_text, keyword="cartorio")


def _unpack_import_batches(files: DataFrame) -> DataFrame:
    batches = archives.filter_files_by_name(files, "inclusao_", ".zip")
    return archives.unpack_files(
        batches, ["attachment_id", "file_name"], unpacking.every_csv
    )


def read_batch_records(batches: DataFrame) -> DataFrame:
    """Parse each readable CSV member of the import batches, deriving its portfolio from its name."""
    header = archives.header_fields()
    member_name = lower("member")
    positions = array(
        *[array_position(header, name).cast("int") for name in BATCH_HEADERS.values()]
    )
    is_judicial = member_name.contains("judicial") & ~member_name.contains(
        "extrajudicial"
    )
    records = archives.read_records(
        batches, positions, ["attachment_id", "member"], list(BATCH_HEADERS)
    )
    return records.filter("record_no IS NOT NULL").select(
        "attachment_id",
        "member",
        "record_no",
        first_matching_label({"judicial": is_judicial}, "extrajudicial").alias(
            "carteira"
        ),
        null_to_empty("cpfcnpj_cliente").alias("cpfcnpj_cliente"),
        null_to_empty("parcela").alias("parcela"),
        parse_amount("valor").alias("valor"),
    )


def archive_portfolio_read(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Read archived import batches by portfolio, and report corrupt archives."""
    run = Run(spark, data_dir, **options)
    is_corrupt = col("problem").isin(unpacking.BROKEN, unpacking.UNDECODABLE)
    with run.output("mailbox/import_batches") as out:
        batches = materialised(_unpack_import_batches(load_attachments(run, folder)))
        report = batches.select("attachment_id", "file_name", "member", "problem")
        out.export("unreadable", report.filter(is_corrupt))
        return out.store(
            read_batch_records(batches), **counts_by("carteira", PORTFOLIOS)
        )


def archived_batch_contacts(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Refresh the contacts of debtors in archived batches from the builder's current ledger."""
    run = Run(spark, data_dir, **options)
    batch_records = read_batch_records(
        _unpack_import_batches(load_attachments(run, folder))
    )
    debtors = batch_records.select(trimmed("cpfcnpj_cliente").alias("cpfcnpj_cliente"))
    with run.output("mailbox/batch_contacts") as out:
        return builder.write_contacts(run, out, debtors)


def filter_notary_archives(files: DataFrame) -> DataFrame:
    """Return the attachments whose file names match the notary's archive naming pattern."""
    return archives.filter_files_by_name(files, "cobranca_", ".zip")


def get_notary_mail_metadata(files: DataFrame) -> DataFrame:
    """Return each notary archive's id, received time and trimmed, lowercased sender."""
    sender = lower(trimmed("sender")).alias("sender")
    return filter_notary_archives(files).select("attachment_id", "received_at", sender)


def archive_member_choice(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    password: str | None = None,
    **options,
) -> DataFrame:
    """Select the data file in each notary archive and count its records (null if unreadable)."""
    files = filter_notary_archives(
        load_attachments(Run(spark, data_dir, **options), folder)
    )
    return (
        archives.unpack_files(
            files, ["attachment_id"], _select_notary_member, Dialect(password=password)
        )
        .groupBy("attachment_id", "member", "problem")
        .agg(when(isnull("problem"), archives.record_count()).alias("records"))
        .drop("problem")
    )


def notary_archive_stage(
    sources: Sequence[str], password: str | None = None, newest_first: bool = False
) -> Stage:
    """Build the stage that ingests protests from the archives in the given attachment tables.

    With newest_first, a sender's older archives are unpacked only if its latest yields no protests.
    """
    password = password or os.environ.get(
        "NOTARY_ARCHIVE_PASSWORD", defaults.ARCHIVE_PASSWORD
    )
    dialect = Dialect(password=password, fixed_width_names=notary_files.FIELD_NAMES)
    unpack = _unpack_newest_first if newest_first else _unpack_archives

    def build(run: Run, out: Output) -> DataFrame:
        tables = (run.table(name).withColumn("source", lit(name)) for name in sources)
        unpack_tasks = [
            partial(unpack, filter_notary_archives(files), dialect) for files in tables
        ]
        blocks = reduce(
            DataFrame.unionByName, run_concurrently(run.spark, unpack_tasks)
        )
        parsed = _parse_blocks(blocks)
        rejected_files = archives.members(blocks).filter("problem IS NOT NULL")
        out.export(
            "refused_files", rejected_files.select(*_PASSTHROUGH_COLUMNS, "problem")
        )
        bad_records = rejected(parsed).select(
            "motivo", *_ARCHIVE_KEY, "record_no", "line_text"
        )
        out.export("rejected", bad_records)
        out.record(
            archives.members(blocks), archives=count("*"), refused=count("problem")
        )
        ledger = notary_files.build_ledger(parsed, *_ARCHIVE_KEY, "record_no")
        return out.store(ledger, rows_out=count("*"))

    return Stage("notary_archive_ledger", "mailbox/notary_ledgers", build)


def _unpack_archives(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Unpack each archive's data file into materialised blocks, flagging subjects with no date."""
    blocks = archives.unpack_files(
        files, _PASSTHROUGH_COLUMNS, _select_notary_member, dialect
    )
    date_error = first_matching_label({"no_date": subject_date("subject").isNull()})
    return materialised(blocks.withColumn("problem", coalesce("problem", date_error)))


def _unpack_newest_first(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Unpack each sender's latest archive, plus the older ones if it yields no protests."""

    def unpack_selected(selected: DataFrame) -> DataFrame:
        flagged = flag_list_membership(
            files, selected.select("attachment_id"), "chosen", "attachment_id"
        )
        return _unpack_archives(flagged.filter("chosen"), dialect)

    metadata = get_notary_mail_metadata(files)
    latest = metadata.groupBy("sender").agg(latest_attachment().alias("attachment_id"))
    blocks = unpack_selected(latest)
    protests = notary_files.build_ledger(_parse_blocks(blocks), "attachment_id")
    failed = minus(latest, protests, "attachment_id").toDF("desk", "tried")
    older = metadata.join(failed, expr("sender <=> desk AND attachment_id != tried"))
    return blocks.unionByName(unpack_selected(older))


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    return notary_files.parse_lines(
        _blocks_to_lines(blocks.filter("problem IS NULL"), _PASSTHROUGH_COLUMNS)
    )


def _blocks_to_lines(
    blocks: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode blocks into one text line per record. record_no is 1-based and excludes any header."""
    header = col("header")
    boundaries = field_boundaries(header, notary_files.FIELD_NAMES).alias("edges")
    headerless = (
        (~header.contains(notary_files.FIELD_NAMES[0])).cast("int").alias("headerless")
    )
    return archives.explode_raw_records(
        blocks, [*passthrough_columns, boundaries, headerless]
    ).selectExpr(
        *passthrough_columns,
        "edges",
        "record_no + 1 AS line_no",
        "record_no + headerless AS record_no",
        "record AS line_text",
    )


def notary_archive_ledger(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    password: str | None = None,
    sources: Sequence[str] = NOTARY_SOURCES,
    **options,
) -> DataFrame:
    """Parse each notary archive's data file into ledger rows, dated from the email subject.

    Data files are fixed-width or CSV, where quoted fields may span multiple lines. Unreadable
    archives, undated archives and bad records are all reported.
    """
    run = Run(spark, data_dir, **options)
    if folder:
        sources, run.tables["folder"] = ["folder"], read_folder(spark, folder)
    return run.publish(notary_archive_stage(sources, password))


def _document_position(header: Column) -> Column:
    names = transform(header, lambda h: regexp_replace(upper(h), r"[^\p{L}\p{N}]+", ""))
    debtor_position = archives.position_of(
        names, lambda name: name.rlike("^CPFCNPJ|CPFCNPJCLIENTE")
    )
    fallback_position = archives.position_of(names, lambda name: name.contains("CPF"))
    return when(debtor_position > 0, debtor_position).otherwise(fallback_position)


def archive_blocklist_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Count the records of blocklisted debtors in each stored attachment with a document column."""
    run = Run(spark, data_dir, **options)
    files = archives.filter_files_by_name(
        load_attachments(run, folder), "", ".zip", ".csv"
    )
    blocks = archives.unpack_files(files, ["attachment_id"], unpacking.every_csv)
    with_position = blocks.withColumn(
        "at", _document_position(archives.header_fields())
    )
    scannable = with_position.filter("at > 0")
    debtor_counts = (
        archives.read_records(scannable, array("at"), ["attachment_id"], ["document"])
        .groupBy("attachment_id", digits("document").alias("document"))
        .agg(count("record_no").alias("records"))
    )
    blocklist_rule = MembershipRule(
        "document", run.table("blocked_docs"), mode="include"
    )
    return (
        blocklist_rule.judge(debtor_counts, "blocked")
        .groupBy("attachment_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum(when(col("blocked"), col("records")).otherwise(0)).alias(
                "blocked_records"
            ),
            count_if("blocked").alias("blocked_debtors"),
        )
    )
