"""Next year's likely top spenders, scored by a model that is stored and read back.

Training and scoring are separate steps, so the newest year can be scored again
later, or another one, by exactly the model that was stored: its specialty
codes, scaling and trees are one saved pipeline.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import learn
from spendlens.operators.outcomes import cutoffs_by_year, label_next_year
from spendlens.operators.ranking import flag_top
from spendlens.plans.workspace import shared_dir
from spendlens.profile import TOP_FRACTION


def store_model(features: DataFrame, next_year: DataFrame, path: str, fraction: str = TOP_FRACTION) -> None:
    """Fit encoders, scaler and boosted trees on all labelled rows of one year and save them at ``path``."""
    shared_dir(features.sparkSession)
    rows = learn.log_and_impute(label_next_year(features, next_year, fraction)).checkpoint(eager=True)
    fitted = learn.fit_features(rows)
    trees = learn.fit_boosted_trees(fitted.transform(rows))
    PipelineModel([*fitted.model.stages, trees]).write().overwrite().save(path)


def score_year(gold: DataFrame, path: str) -> DataFrame:
    """npi, specialty, state and brand cost of a year's gold rows, with the stored model's probability of a top place next year."""
    rows = gold.select("*", F.struct("specialty", "state").alias("listed"), F.lit(0).alias("label"))
    scored = PipelineModel.load(path).transform(learn.log_and_impute(rows, keep=["listed"]))
    return scored.select("npi", "listed.*", "brand_cost", vector_to_array("probability")[1].alias("score"))


def flag_spenders(gold: DataFrame, path: str, fraction: str = TOP_FRACTION) -> DataFrame:
    """One year's prescribers with their score, whether they are in the top group now, and whether to review them."""
    shared_dir(gold.sparkSession)
    scored = score_year(gold, path).checkpoint(eager=True)
    cutoff = cutoffs_by_year(gold, fraction=fraction).select("cutoff")
    flagged = flag_top(scored, "score", F.col("npi").cast("bigint"), fraction).join(F.broadcast(cutoff))
    return flagged.select("npi", "specialty", "state", "brand_cost", (F.col("brand_cost") > F.col("cutoff")).alias("in_top_now"), "score", "flagged")
