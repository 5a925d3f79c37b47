"""Settings of the learned models, chosen by cross-validation on training prescribers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import learn, metrics
from spendlens.plans.stages import FITS, Experiment

FOLDS = 4
# The setting tried for each model, and its values.
SETTINGS = {
    "logistic_regression": ("regParam", (0.001, 0.01, 0.1)),
    "gradient_boosted_trees": ("maxDepth", (3, 5, 7)),
}
AT_ONCE = 4  # fits that run as concurrent Spark jobs


def tune_models(
    experiment: Experiment, settings: Mapping[str, tuple[str, Sequence[float]]] = SETTINGS, folds: int = FOLDS
) -> DataFrame:
    """(model, setting, cv_precision, chosen, test_precision), one row per model and setting.

    Train rows are dealt into ``folds`` by their split bucket. For each fold,
    encoders and scaler are fitted on the others and shared by all settings,
    and each setting's model is scored on the fold. A model's setting with the
    highest mean precision is refitted on all train rows and measured on the
    test rows, which take part in nothing else.
    """
    tried = [(model, name, value) for model, (name, values) in settings.items() for value in values]

    def precision(train: DataFrame, held_out: DataFrame, some: list) -> list[float | None]:
        """Precision on ``held_out`` of each model in ``some``; None if there is nothing to fit or to measure."""
        if train.isEmpty() or held_out.isEmpty():
            return [None] * len(some)
        fitted = learn.fit_features(train)
        known, new = (fitted.transform(x).select("npi", "label", "features").persist(StorageLevel.MEMORY_AND_DISK) for x in (train, held_out))

        def one(item) -> float:
            model, name, value = item
            scored = learn.score_with(FITS[model](known, **{name: value}), new)
            return metrics.precision_at_top(scored, fraction=experiment.fraction).first()["precision"]

        with ThreadPoolExecutor(AT_ONCE) as pool:
            found = list(pool.map(one, some))
        known.unpersist()
        new.unpersist()
        return found

    fold = F.col("bucket") % folds
    by_fold = [precision(experiment.train.where(fold != i), experiment.train.where(fold == i), tried) for i in range(folds)]
    means = [sum(xs) / len(xs) if (xs := [x for x in column if x is not None]) else None for column in zip(*by_fold)]
    best = {}
    for (model, name, value), mean in sorted(zip(tried, means), key=lambda x: x[0][2]):
        if mean is not None and (model not in best or mean > best[model][0]):
            best[model] = (mean, (model, name, value))
    chosen = [item for _, item in best.values()]
    tested = dict(zip(chosen, precision(experiment.train, experiment.test, chosen)))
    rows = [(model, float(value), mean, (model, name, value) in tested, tested.get((model, name, value))) for (model, name, value), mean in zip(tried, means)]
    return experiment.prepared.sparkSession.createDataFrame(
        rows, "model string, setting double, cv_precision double, chosen boolean, test_precision double"
    )
