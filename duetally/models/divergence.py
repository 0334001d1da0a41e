"""Predict which titles have a different amount at the agency, using only the builder's ledger.

Amounts diverge when instalments are re-indexed, which depends on the instalment type and housing
development. The model is a logistic regression on hashed categorical features, so its size does not
grow with the ledger.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from duetally.errors import MissingInputError
from duetally.functions.money import amount_bucket
from duetally.functions.text import folded, null_to_empty
from duetally.operators.columns import optional_text_column
from duetally.plans import builder
from duetally.plans.audit import ONE_CENT
from duetally.plans.runs import Run
from duetally.sinks.versions import VersionedFolder

MODEL_FOLDER = "models/divergence"
FEATURES = ("kind", "development", "band")
NUM_HASH_FEATURES = 1 << 14
DEFAULT_SCORE = 0.5


def features(cleaned_df: DataFrame) -> DataFrame:
    """Select the key, amount, due date and model features from the builder's cleaned ledger."""
    return cleaned_df.select(
        "chave",
        "valor",
        "vencimento",
        null_to_empty(folded(optional_text_column(cleaned_df, "tipo_parcela"))).alias(
            "kind"
        ),
        null_to_empty(folded("empreendimento")).alias("development"),
        amount_bucket("valor").alias("band"),
    )


def examples(cleaned_df: DataFrame, agency_df: DataFrame) -> DataFrame:
    """Build examples labelled by `diverges` from titles with a due date and both sides' amounts."""
    joined_df = features(cleaned_df).join(
        agency_df.selectExpr("chave", "valor AS valor_agencia"), "chave"
    )
    diverges = F.abs(col("valor") - col("valor_agencia")) > ONE_CENT
    labelled_df = joined_df.select(
        "chave", "vencimento", *FEATURES, diverges.alias("diverges")
    )
    return labelled_df.dropna(subset=["vencimento", "diverges"])


def fit(training_df: DataFrame, path: str) -> PipelineModel | None:
    """Train the model and save it to a new path. Return None if there are no examples.

    Identical examples are aggregated into weighted rows, so the optimiser iterates over distinct
    combinations instead of titles. The L2 penalty is a standard normal prior on each coefficient,
    which shrinks rare developments towards the average.
    """
    label = col("diverges").cast("double").alias("label")
    weighted_df = (
        training_df.groupBy(*FEATURES, label).agg(count("*").alias("weight")).persist()
    )
    try:
        n_examples = weighted_df.agg(F.sum("weight")).first()[0]
        if not n_examples:
            return None
        hasher = FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="weight",
            family="binomial",
            regParam=1 / n_examples,
            standardization=False,
            maxIter=30,
            tol=1e-5,
        )
        Pipeline(stages=[hasher, regression]).fit(weighted_df).save(path)
    finally:
        weighted_df.unpersist()
    # Reload because a freshly fitted model references its session, which is not always
    # serialisable for tasks.
    return PipelineModel.load(path)


def add_divergence_score(
    features_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add the probability of a diverging amount as `score`, or DEFAULT_SCORE without a model."""
    if model is None:
        return features_df.withColumn("score", lit(DEFAULT_SCORE))
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(features_df).select(*features_df.columns, score)


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model saved by divergence_prediction, for scoring new ledgers."""
    version = VersionedFolder(spark, f"{output_dir}/{MODEL_FOLDER}").latest()
    if version is None or version.facts["metrics"].get("errors"):
        raise MissingInputError(f"{output_dir} holds no divergence model")
    return PipelineModel.load(f"{version.folder}/model")


def divergence_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1), **options
) -> DataFrame:
    """Train on the titles due before the cutoff, save the model, and score the remaining titles."""
    run = Run(spark, data_dir, **options)
    with run.output(MODEL_FOLDER) as out:
        labelled_df = out.cached(
            examples(builder.get_cleaned_ledger(run), builder.get_agency_titles(run))
        )
        is_before_cutoff = col("vencimento") < cutoff
        model = fit(labelled_df.filter(is_before_cutoff), f"{out.folder}/model")
        if model is None:
            out.report("there are no older titles to learn from")
        scored_df = add_divergence_score(labelled_df.filter(~is_before_cutoff), model)
        return out.store(scored_df.select("chave", "diverges", "score"))
