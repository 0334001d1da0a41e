"""Stream the builder's raw ledger files from a drop folder and generate import files.

Each file is processed as an independent ledger, so its outcomes do not depend on the other files
in its micro-batch.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from duetally.functions.logic import first_matching_label
from duetally.operators import rules
from duetally.operators.membership import sparse_lookup
from duetally.operators.summaries import labelled
from duetally.plans import builder, mailbox
from duetally.plans.common import accepted, counts_by, rejected
from duetally.plans.creditors import BUILDER
from duetally.plans.debtor_lists import LITIGATION_STAGES, get_blocked_documents
from duetally.plans.outputs import Output
from duetally.plans.runs import Run
from duetally.session import run_concurrently, materialised
from duetally.sinks.layouts import SETTLEMENTS_LAYOUT
from duetally.sinks.versions import VersionedFolder
from duetally.sources.files import WHOLE_CSV_BYTES, as_attachments
from duetally.streaming.feeds import FolderFeed
from duetally.streaming.tables import AppendTable

OUTCOMES = ("rejected", "added", "settled", "no_action")
RECORD_KEY = ("attachment_id", "record_no")

# Files that do not match this glob are never read.
LEDGER_FILE_GLOB = "[bB][aA][sS][eE]_*"


class Standing(NamedTuple):
    """Reference tables that every file is reconciled against, snapshotted at job start."""

    held: DataFrame
    litigation: DataFrame
    blocked: DataFrame

    @classmethod
    def of(cls, run: Run) -> "Standing":
        """Materialise the three reference tables once in scratch storage."""
        tables = (
            builder.get_agency_titles(run).select("chave", "status_titulo"),
            run.rows(LITIGATION_STAGES[BUILDER]).select("documento"),
            get_blocked_documents(run).select("documento"),
        )
        return cls(
            *run_concurrently(run.spark, [partial(materialised, df) for df in tables])
        )


def reconcile_files(
    run: Run, out: Output, records: DataFrame, snapshot: Standing
) -> DataFrame:
    """Clean each file's records, export additions and settlements, and add an outcome column."""
    ledgers = records.withColumn("row_id", col("record_no"))
    missing_columns = (*builder.PREFERRED_PHONES, *builder.PAYMENT_COLUMNS)
    ledgers = ledgers.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )
    cleaned = out.cached(
        builder.treat(ledgers, run.day, run.policy, per="attachment_id")
    )

    valid, (agency_titles, litigation, blocked) = accepted(cleaned), snapshot
    inclusion = builder.build_inclusion_rules(
        blocked, run.day, run.policy, per="attachment_id"
    )
    eligible = rules.filter_by_rules(valid, inclusion)
    paid = rules.filter_by_rules(
        valid, builder.build_settlement_rules(blocked, run.policy)
    )
    added = out.cached(
        builder.find_additions(eligible, agency_titles, litigation, carry=RECORD_KEY)
    )
    settled = out.cached(
        builder.find_settlements(paid, agency_titles, litigation, carry=RECORD_KEY)
    )
    out.export("additions", added, builder.ADDITIONS_LAYOUT, split_by="carteira")
    out.export("settlements", settled, SETTLEMENTS_LAYOUT, split_by="carteira")

    columns = [*RECORD_KEY, "carteira"]
    actions = labelled(
        {"added": added.select(columns), "settled": settled.select(columns)}, "outcome"
    )
    default_outcome = first_matching_label(
        {"rejected": isnotnull("motivo")}, "no_action"
    )
    outcomes = sparse_lookup(cleaned.drop("row_id"), actions, RECORD_KEY)
    return out.cached(
        outcomes.withColumn("outcome", coalesce("outcome", default_outcome))
    )


def stream_folder_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    min_bytes: int = mailbox.MIN_LEDGER_BYTES,
    id_pattern: str | None = None,
    whole_csv_bytes: int = WHOLE_CSV_BYTES,
    **options,
) -> DataFrame:
    """Reconcile each CSV or ZIP ledger that arrives in a folder and return every record's outcome.

    The folder defaults to `drop` under data_dir, and ledger files are named base_*. A file's
    attachment_id is the number captured from its path by the first group of id_pattern, falling
    back to a hash of the path. An invalid file is quarantined with its validation status and does
    not fail the stream. The files are partial extracts, so no title is returned to the creditor.

    A CSV file larger than whole_csv_bytes is read in parallel and has no size limit. An archive
    over 2 GB is rejected as unreadable. For large files, the `refused` table stores the validation
    status but not the content.

    Each batch appends to the deliveries, refused, treated and rejected tables. It then commits its
    import files, along with file and outcome counts, under imports/.
    """
    folder = folder or f"{data_dir}/drop"
    feed = FolderFeed(
        spark,
        data_dir,
        folder,
        LEDGER_FILE_GLOB,
        "folder_run",
        whole_csv_bytes,
        **options,
    )
    run, snapshot = feed.run, Standing.of(feed.run)

    def build_outputs(out: Output, raw_files: DataFrame) -> dict[str, DataFrame]:
        files = as_attachments(raw_files, id_pattern)
        validated = mailbox.validate_files(files, min_bytes, out.cached)
        deliveries = mailbox.get_validation_results(validated)
        records = reconcile_files(
            run, out, mailbox.read_ledger_records(validated), snapshot
        )
        out.record(deliveries, **mailbox.validation_status_counts())
        out.record(records, **counts_by("outcome", OUTCOMES))
        return {
            "deliveries": deliveries.join(
                files.select("attachment_id", "path"), "attachment_id"
            ),
            "refused": mailbox.refused_files(validated, files),
            "treated": accepted(records),
            "rejected": rejected(records),
        }

    templates = build_outputs(
        Output(spark), spark.createDataFrame([], feed.rows.schema).limit(0)
    )
    tables = {
        n: AppendTable(spark, f"{feed.folder}/{n}", templates[n].schema)
        for n in templates
    }
    imports = VersionedFolder(spark, f"{feed.folder}/imports")
    last_committed = max(imports.numbers(), default=-1)

    def process_batch(batch_id: int, files: DataFrame) -> None:
        if batch_id <= last_committed:
            return
        with run.writing(imports, batch_id) as out:
            outputs = build_outputs(out, feed.with_empty_files(batch_id, files))
            appends = [
                partial(tables[name].append, batch_id, outputs[name]) for name in tables
            ]
            run_concurrently(spark, [out.finish, *appends])

    feed.drain(feed.rows, process_batch)
    records = tables["treated"].read().unionByName(tables["rejected"].read())
    return records.select(
        *RECORD_KEY, "chave", "outcome", "motivo", "carteira", "vencimento", "valor"
    )
