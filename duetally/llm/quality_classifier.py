"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit, octet_length, xxhash64

from duetally.llm.batches import with_arrow_columns
from duetally.llm.documents import (
    broadcast_if_small,
    typed_literal,
    stored,
    sanitise_text,
    temp_column_name,
)
from duetally.llm.labels import clean_quality_labels
from duetally.llm.quality_network import Network, chunk_texts, trained


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8000,
    max_bytes: int = 64 << 20,
    steps: int = 400,
    seed: int = 0,
) -> Network:
    """Train the network on labelled documents, using their full text as the only feature.

    Training uses a deterministic random sample of up to max_texts documents. Any document that
    exceeds the remaining max_bytes budget is skipped, never truncated. Labels without a matching
    document are ignored. With fewer than two classes, every text scores the smoothed label mean.
    """
    labels_df = clean_quality_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    id_hash = xxhash64("doc_id", lit(seed))
    sampled_labels_df = broadcast_if_small(
        labels_df.orderBy(id_hash, "doc_id").limit(max_texts), max_texts
    )
    texts_df = docs.select("doc_id", sanitise_text().alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    examples_df = stored(
        texts_df.withColumn("lot", xxhash64(id_hash, "text")).distinct()
    )

    # A doc_id may have several texts, so apply the max_texts limit again.
    selected_keys = []
    for sample_key, n_bytes in (
        examples_df.select("lot", octet_length("text")).sort("lot").take(max_texts)
    ):
        if n_bytes <= max_bytes:
            selected_keys.append(sample_key)
            max_bytes -= n_bytes
    train_df = examples_df.filter(
        array_contains(typed_literal(selected_keys, "array<long>"), col("lot"))
    )
    sample = train_df.toArrow().sort_by("lot")
    return trained(
        *chunk_texts(sample["text"]), sample["quality"].to_numpy(), steps, seed
    )


def score_quality(
    docs: DataFrame, network: Network, column: str = "score"
) -> DataFrame:
    """Add the probability that each full text is high quality, rounded to six decimal places.

    Null text is scored as an empty string. Rows are scored independently, regardless of doc_id,
    and empty input gives empty output. An existing column with the same name is overwritten.
    """

    def score_batch(texts: pa.Array) -> list:
        return [np.round(network.probabilities(*chunk_texts(texts)), 6)]

    return with_arrow_columns(docs, sanitise_text(), score_batch, f"`{column}` double")


def drop_low_quality(
    docs: DataFrame, network: Network, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, network, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )
