"""Helpers for quality labels, which cover only a subset of the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetally.llm.documents import broadcast_if_small


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return doc_id and quality for documents labelled 0 or 1, dropping conflicting labels."""
    valid_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    label_ranges = valid_by_doc.agg(
        F.min("quality").alias("quality"), F.max("quality").alias("best")
    )
    return label_ranges.filter("quality = best").drop("best")


def filter_labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents whose doc_id appears in `labels`, leaving their columns unchanged."""
    return docs.join(
        broadcast_if_small(labels.select("doc_id"), labels.count()), "doc_id", "semi"
    )
