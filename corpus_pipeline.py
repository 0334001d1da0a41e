"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory, which
contains the `documents` and `labels` tables. Every stage but the last only filters rows and
preserves the input schema. All stages treat null text as empty, pass through nulls in other
columns, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from duetally.llm.documents import stored
from duetally.llm.exact_dedup import drop_exact_duplicates
from duetally.llm.jaccard_join import drop_near_duplicates
from duetally.llm.jobs import SEQUENCE_TOKENS, checksummed_pieces, quality_model
from duetally.llm.labels import filter_labelled_documents
from duetally.llm.packing import assemble_sequences, pack_pieces
from duetally.llm.quality_classifier import drop_low_quality
from duetally.llm.quality_rules import calibrate, drop_rule_failures
from duetally.llm.resuming import run_resumable_stages
from duetally.llm.text_statistics import measure
from duetally.session import build_session
from duetally.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored 0.5 or higher by a classifier trained on sf_dir's labelled documents.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, calibrated on the labelled subset of docs.

    Calibration is stratified by lang, with a single stratum if that column is missing. Duplicate
    rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    return drop_rule_failures(
        docs, calibrate(measure(filter_labelled_documents(docs, labels)), labels)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest doc_id, even if that row repeats."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and assign each chunk of token ids a position in a 4,096-token sequence."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materialising each output as temporary Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def resume_pipeline(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like run, but checkpoint each stage's output in work_dir and skip completed stages."""
    return run_resumable_stages(spark, STAGES, sf_dir, work_dir, side_tables=["labels"])


def main() -> None:
    """Run the pipeline and write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="shared folder from which a stopped run can go on"
    )
    args, spark = parser.parse_args(), build_session()
    packed_df = (
        resume_pipeline(spark, args.input, args.work)
        if args.work
        else run(spark, args.input)
    )
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
