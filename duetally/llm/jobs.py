"""Jobs that run each corpus operator on a folder of documents, labels, pages and conversations."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from duetally.errors import SpecError
from duetally.filesystem import FileSystem
from duetally.llm import bpe, quality_rules
from duetally.llm.conversations import repaired_turns
from duetally.llm.documents import stored
from duetally.llm.exact_dedup import find_exact_duplicates
from duetally.llm.filter_audit import audit_filter_orders, compute_failure_masks
from duetally.llm.html_extraction import extract_main_text
from duetally.llm.jaccard_join import find_near_duplicate_groups
from duetally.llm.language_id import fit_languages, identify_languages
from duetally.llm.license_scan import scan_licenses
from duetally.llm.line_dedup import drop_repeated_blocks
from duetally.llm.packing import pack_pieces
from duetally.llm.quality_classifier import fit_quality, score_quality
from duetally.llm.quality_network import Network
from duetally.llm.text_statistics import STATISTICS, measure
from duetally.llm.token_pieces import tokenise_into_pieces
from duetally.llm.url_filter import (
    BLOCKED_URL_PATTERNS,
    drop_blocked_urls,
    classify_urls,
    create_rules_df,
)
from duetally.llm.url_lists import read_rules
from duetally.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Allow and block rules for sites and path prefixes. These take priority over the general patterns.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document and group size for each document's exact duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and hashes of its ids and decoded text."""
    ranks = bpe.read_ranks(_tokenizer_path(tokenizer_dir, RANKS_FILE))
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, ranks, offsets=False, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return their positions."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces for 4,096-token sequences, with their ids and ids_crc32."""
    path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER_FILE)
    pieces = tokenise_into_pieces(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality network on the labels in `data_dir`, holding out a third for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using five-word shingles and a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and apply quality rules calibrated per language."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = stored(measure(docs).select("doc_id", "lang", *STATISTICS))
    calibration = quality_rules.calibrate(
        doc_stats, read_table(spark, data_dir, "labels")
    )
    verdicts = quality_rules.judge(doc_stats, calibration)
    base_cols = STATISTICS[:5]
    extra_cols = STATISTICS[5:]
    return verdicts.select(
        "doc_id", *base_cols, "base_failed", "kept", "failed_rules", *extra_cols
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and report what was removed."""
    docs = drop_repeated_blocks(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "n_removed_lines", "removed_blocks")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences stated in each document and the category of the most restrictive one."""
    docs = scan_licenses(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make it well formed."""
    return repaired_turns(read_table(spark, data_dir, "conversations"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and losses per filter and language for all 120 orderings of five filters."""
    masks = compute_failure_masks(read_table(spark, data_dir, "documents"))
    return audit_filter_orders(masks, read_table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its matching site `rule`, falling back to a general `pattern`."""
    site_rules = [(site, verdict, 1) for site, verdict in SITE_RULES.items()]
    pattern_rules = [(pattern, "block", 0) for pattern in BLOCKED_URL_PATTERNS]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, create_rules_df(spark, site_rules + pattern_rules)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(priority = 1, rule, NULL) AS rule",
        "verdict",
        "IF(priority = 0, rule, NULL) AS pattern",
    )


def allowed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pages by the general URL patterns and any blocklists and allowlists in `data_dir`.

    The lists are text files under url_lists/block and url_lists/allow. Allowlists always take
    priority.
    """
    rules = create_rules_df(
        spark, [(pattern, "block", 0) for pattern in BLOCKED_URL_PATTERNS]
    )
    for priority, verdict in enumerate(("block", "allow")):
        list_dir = f"{data_dir}/url_lists/{verdict}"
        if FileSystem(spark, data_dir).exists(list_dir):
            rules = rules.unionByName(read_rules(spark, list_dir, verdict, priority))
    return drop_blocked_urls(read_table(spark, data_dir, "pages"), rules)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the doc_id string's CRC32 modulo `folds` is `fold`; false for a null doc_id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(1, folds=3)


def _tokenizer_path(folder: str | None, name: str) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise SpecError(
            f"give tokenizer_dir or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(folder, name)
