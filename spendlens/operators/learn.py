"""Model features, encoders and the three scorers of next year's top spenders.

Encoders and the scaler are fitted once, on train rows only, and shared by
both learned models. Model fitting starts Spark jobs (iterative ones for
the trees); everything else here is lazy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_FEATURES = ("total_claims", "total_cost", "cost_per_claim", "brand_claims", "brand_cost", "distinct_drugs")
SHARE_FEATURES = ("brand_claim_share", "brand_cost_share")
NUMERIC_FEATURES = tuple(f"log_{c}" for c in LOG_FEATURES) + SHARE_FEATURES
UNKNOWN_CATEGORY = "Unknown"

LOGISTIC_PARAMS = {"maxIter": 100, "regParam": 0.01}
TREE_PARAMS = {"maxIter": 50, "maxDepth": 5, "seed": 42}


def log_and_impute(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the six ``log_*`` features (natural log of 1 + x) and fill gaps.

    The eight model features get 0.0 for nulls and specialty gets
    ``'Unknown'``; ``cost_per_claim`` itself keeps its nulls. Columns in
    ``keep`` follow as they are.
    """
    logs = {f"log_{c}": F.coalesce(F.log1p(F.col(c).cast("double")), F.lit(0.0)) for c in LOG_FEATURES}
    shares = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SHARE_FEATURES}
    return labelled.select(
        "npi",
        F.coalesce(F.col("specialty"), F.lit(UNKNOWN_CATEGORY)).alias("specialty"),
        F.col("label").cast("int").alias("label"),
        F.col("cost_per_claim").cast("double").alias("cost_per_claim"),
        F.col("brand_cost").cast("double").alias("brand_cost"),
        *[expr.alias(name) for name, expr in logs.items()],
        *[expr.alias(name) for name, expr in shares.items()],
        *keep,
    )


def feature_pipeline() -> Pipeline:
    """Index specialty by training frequency (ties alphabetical), one-hot it
    (an unseen specialty gets all zeros), assemble, and scale by the training
    standard deviation without centring."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="specialty", outputCol="specialty_index", handleInvalid="keep",
                          stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=["specialty_index"], outputCols=["specialty_onehot"]),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "specialty_onehot"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        ]
    )


@dataclass
class FittedFeatures:
    """The feature pipeline fitted on train rows, applied to any rows."""

    model: PipelineModel

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows)


def fit_features(train: DataFrame) -> FittedFeatures:
    """Fit the encoders and scaler on train rows only (starts Spark jobs)."""
    return FittedFeatures(feature_pipeline().fit(train))


def encode_category(split: DataFrame, fitted: FittedFeatures) -> DataFrame:
    """npi, part, specialty, specialty_index and the one-hot code as a list of doubles."""
    out = fitted.transform(split)
    return out.select(
        "npi",
        "part",
        "specialty",
        F.col("specialty_index").cast("int").alias("specialty_index"),
        vector_to_array("specialty_onehot").alias("specialty_vec"),
    )


def assemble_and_scale(split: DataFrame, fitted: FittedFeatures) -> DataFrame:
    """npi, part and the scaled feature vector as a list of doubles."""
    out = fitted.transform(split)
    return out.select("npi", "part", vector_to_array("features").alias("features"))


def score_baseline(test: DataFrame) -> DataFrame:
    """Score = this year's brand cost: last year's big spenders stay big. No fitting."""
    return test.select("npi", F.col("label").cast("int").alias("label"), F.col("brand_cost").cast("double").alias("score"))


def _probability_scores(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "npi",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def fit_logistic(train_features: DataFrame, **settings):
    """L2 logistic regression (by default 100 iterations, regularisation 0.01) on scaled features."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", **(LOGISTIC_PARAMS | settings))
    return lr.fit(train_features.withColumn("label", F.col("label").cast("double")))


def fit_boosted_trees(train_features: DataFrame, **settings):
    """Gradient-boosted trees (by default 50 rounds, depth 5, seed 42, step 0.1, no subsampling)."""
    gbt = GBTClassifier(featuresCol="features", labelCol="label", **(TREE_PARAMS | settings))
    return gbt.fit(train_features.withColumn("label", F.col("label").cast("double")))


def score_with(model, test_features: DataFrame) -> DataFrame:
    """npi, label and the model's probability of label 1."""
    return _probability_scores(model, test_features)
