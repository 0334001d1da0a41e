"""Rank the builder's titles by how anomalous their amount, dates and instalment type are.

The model is a set of histograms, based on Goldstein and Dengel, "Histogram-based Outlier Score"
(2012). A feature's score (`surprise`) is log(count of the most frequent value / count of this
value). A title's score is the sum of its feature scores, so its top contributor can be identified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    floor,
    lit,
    log,
    log2,
    struct,
    year,
)

from duetally.functions.dates import parse_date
from duetally.functions.money import amount_bucket, null_to_zero
from duetally.functions.text import folded, null_to_empty, or_null, trimmed
from duetally.operators.columns import optional_text_column
from duetally.operators.joins import lookup, add_key_aggregates
from duetally.operators.ordering import add_row_number
from duetally.operators.summaries import explode_records
from duetally.plans import builder
from duetally.plans.runs import Run

FREQUENCY_KEYS = ("trait", "peers", "value")

# Flag a title for review when its feature values are jointly this many times rarer than the modes.
REVIEW_RARITY_THRESHOLD = 20_000


def extract_anomaly_features(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per title and feature, with the feature's value and peer group.

    Amounts and terms are compared within an instalment type. Each amount is also compared with the
    geometric mean of its contract's instalments of that type, to catch misplaced decimal points.
    """
    titles_df = cleaned_df.select(
        "chave",
        "valor",
        "vencimento",
        or_null(trimmed("numero_contrato")).alias("contrato"),
        null_to_empty(folded(optional_text_column(cleaned_df, "tipo_parcela"))).alias(
            "kind"
        ),
        parse_date("data_cadastro").alias("entered"),
        log2("valor").alias("level"),
    )
    titles_df = add_key_aggregates(
        titles_df, ["contrato", "kind"], "chave", {"usual_level": avg("level")}
    )
    global_group = lit("")
    instalment_type = col("kind")
    features = {
        "kind": (global_group, instalment_type),
        "amount": (instalment_type, amount_bucket("valor")),
        "amount_in_contract": (global_group, floor(expr("level - usual_level + 0.49"))),
        "due_year": (global_group, year("vencimento")),
        "term_years": (instalment_type, floor(datediff("vencimento", "entered") / 365)),
    }
    records = [
        {
            "trait": lit(feature),
            "peers": peer_group,
            "value": null_to_empty(value.cast("string")),
        }
        for feature, (peer_group, value) in features.items()
    ]
    return titles_df.select("chave", explode_records(*records))


def fit(features_df: DataFrame) -> DataFrame:
    """Build a histogram per feature and peer group, with a count and score for each value."""
    counts_df = features_df.groupBy(*FREQUENCY_KEYS).agg(count("*").alias("titles"))
    max_counts_df = counts_df.groupBy("trait", "peers").agg(
        F.max("titles").alias("most")
    )
    feature_score = log(col("most") / col("titles")).alias("surprise")
    return lookup(counts_df, max_counts_df, ["trait", "peers"], "inner").select(
        *FREQUENCY_KEYS, "titles", feature_score
    )


def score(features_df: DataFrame, histograms_df: DataFrame) -> DataFrame:
    """Return each title's anomaly score, top contributing feature and review flag.

    A value unique to one title also triggers review, because no value in a small ledger can be
    rare enough to reach the threshold.
    """
    feature_score = coalesce("surprise", log(lit(REVIEW_RARITY_THRESHOLD)))
    return (
        lookup(features_df, histograms_df, FREQUENCY_KEYS)
        .withColumn("surprise", feature_score.cast("decimal(8,4)"))
        .groupBy("chave")
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            F.max(struct("surprise", "trait"))["trait"].alias("main_cause"),
            F.min(null_to_zero("titles")).alias("fewest_alike"),
        )
        .withColumn(
            "review",
            (exp("score") >= REVIEW_RARITY_THRESHOLD) | (col("fewest_alike") <= 1),
        )
        .drop("fewest_alike")
    )


def title_anomaly_scores(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score and rank the builder's cleaned titles for review, most anomalous first."""
    run = Run(spark, data_dir, **options)
    with run.output("models/anomalies") as out:
        features_df = out.cached(
            extract_anomaly_features(builder.get_cleaned_ledger(run))
        )
        histograms_df = out.cached(fit(features_df))
        out.table("histograms", histograms_df)
        # Many titles share a score. Break ties by key hash to avoid skewed ranges when ranking.
        sort_key = expr(
            "pmod(xxhash64(chave), 1L << 32) - (bigint(score * 10000) << 32)"
        )
        scored_df = out.cached(
            score(features_df, histograms_df).withColumn("order", sort_key)
        )
        return out.store(
            add_row_number(scored_df, [], "order", "rank", ties=["chave"]).drop("order")
        )
