import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import learn, outcomes
from spendlens.operators.rollup import GOLD_SCHEMA
from spendlens.plans import forecast, tuning
from spendlens.plans.stages import Experiment


def _gold_pair(spark, n=2000, seed=9):
    rnd = random.Random(seed)
    specialties = ["Cardiology", "Dentist", "Family Practice", None]
    this, nxt = [], []
    for i in range(n):
        npi = str(1000000000 + i)
        brand = round(rnd.lognormvariate(9, 2), 2)
        total = round(brand * rnd.uniform(1.0, 3.0), 2)
        claims = rnd.randint(11, 5000)
        this.append((npi, 2023, rnd.choice(specialties), "RI", claims, total, total / claims, claims // 2, brand,
                     0.5, brand / total, rnd.randint(1, 60)))
        # Next year's cost follows this year's with small deterministic noise: a planted signal.
        nb = round(brand * (0.9 + 0.2 * ((i * 7919) % 100) / 100), 2)
        nxt.append((npi, 2024, "Cardiology", "RI", claims, nb * 2, 1.0, claims // 2, nb, 0.5, 0.5, 3))
    return spark.createDataFrame(this, GOLD_SCHEMA), spark.createDataFrame(nxt, GOLD_SCHEMA)


@pytest.fixture(scope="module")
def experiment(spark):
    this, nxt = _gold_pair(spark)
    return Experiment.prepare(this, nxt, "0.10")


def test_models_learn_a_planted_signal(experiment):
    results = {r["model"]: r for r in experiment.compare()}
    assert set(results) == {"baseline", "logistic_regression", "gradient_boosted_trees"}
    for r in results.values():
        assert 0.0 <= r["auroc"] <= 1.0 and 0.0 <= r["precision_at_top_10pct"] <= 1.0
    assert results["baseline"]["auroc"] > 0.9
    assert results["logistic_regression"]["auroc"] > 0.8
    assert results["gradient_boosted_trees"]["auroc"] > 0.8


def test_log_and_impute_fills_gaps(spark):
    row = [("1", 2023, None, "RI", 0, 0.0, None, 0, 0.0, None, None, 1, 0)]
    df = spark.createDataFrame(row, GOLD_SCHEMA + ", label int")
    got = learn.log_and_impute(df).first()
    assert got["specialty"] == "Unknown" and got["cost_per_claim"] is None
    assert got["log_cost_per_claim"] == 0.0 and got["brand_cost_share"] == 0.0
    assert got["log_distinct_drugs"] == pytest.approx(0.6931471805599453)


def test_unseen_specialty_encodes_as_zeros_and_test_rows_do_not_count(spark):
    rows = [("a", "train", "X"), ("b", "train", "X"), ("c", "train", "Y"), ("d", "train", "W"),
            ("e", "test", "Z"), ("f", "test", "Z"), ("g", "test", "Z")]
    base = spark.createDataFrame(rows, "npi string, part string, specialty string")
    zeros = {c: F.lit(0.0) for c in learn.NUMERIC_FEATURES}
    df = base.withColumns(zeros).withColumn("label", F.lit(0))
    fitted = learn.fit_features(df.where("part = 'train'"))
    got = {r["npi"]: r for r in learn.encode_category(df, fitted).collect()}
    assert got["a"]["specialty_index"] == 0 and got["a"]["specialty_vec"] == [1.0, 0.0, 0.0]
    assert got["d"]["specialty_index"] == 1 and got["c"]["specialty_index"] == 2
    assert got["e"]["specialty_index"] == 3 and got["e"]["specialty_vec"] == [0.0, 0.0, 0.0]


def test_scaler_divides_by_train_sample_deviation(spark):
    rows = [("a", "train", "X", 1.0), ("b", "train", "X", 3.0), ("c", "test", "X", 10.0)]
    base = spark.createDataFrame(rows, "npi string, part string, specialty string, x double")
    cols = {c: (F.col("x") if c == "log_total_claims" else F.lit(0.0)) for c in learn.NUMERIC_FEATURES}
    df = base.withColumns(cols).withColumn("label", F.lit(0))
    fitted = learn.fit_features(df.where("part = 'train'"))
    got = {r["npi"]: r["features"] for r in learn.assemble_and_scale(df, fitted).collect()}
    sd = 2 ** 0.5
    assert got["a"][0] == pytest.approx(1.0 / sd) and got["c"][0] == pytest.approx(10.0 / sd)
    assert got["c"][1] == 0.0


def test_split_feeds_the_experiment(experiment):
    ctx = experiment.context()
    assert ctx["n_train"] + ctx["n_test"] == 2000
    assert 250 < ctx["n_test"] < 550
    parts = outcomes.split_summary(experiment.prepared).first()
    assert parts["n_test"] == ctx["n_test"]


def test_stored_model_scores_and_flags(spark, scratch_dir):
    this, nxt = _gold_pair(spark, n=600)
    path = f"{scratch_dir}/model"
    forecast.store_model(this, nxt, path)
    rows = forecast.flag_spenders(nxt, path).collect()
    assert {r["npi"]: r["score"] for r in forecast.score_year(nxt, path).collect()} == {r["npi"]: r["score"] for r in rows}
    order = sorted(rows, key=lambda r: (-r["score"], r["npi"]))
    assert len(rows) == 600 and [r["npi"] for r in order[:60]] == sorted((r["npi"] for r in rows if r["flagged"]), key=[r["npi"] for r in order].index)
    top = sorted((r["brand_cost"] for r in rows), reverse=True)
    assert all(r["in_top_now"] == (r["brand_cost"] > top[60]) for r in rows)
    assert sum(r["in_top_now"] for r in rows if r["flagged"]) > 40  # spending persists, and the model has learned it
    gaps = nxt.withColumn("specialty", F.lit(None).cast("string")).withColumn("state", F.lit(None).cast("string"))
    assert {(r["specialty"], r["state"]) for r in forecast.score_year(gaps, path).collect()} == {(None, None)}


def test_tuning_never_looks_at_test_rows(spark):
    this, nxt = _gold_pair(spark, n=800)
    settings = {"logistic_regression": ("regParam", (0.01, 50.0)), "gradient_boosted_trees": ("maxDepth", (1, 2))}
    plain = Experiment.prepare(this, nxt, "0.10")
    turned = Experiment(plain.prepared.withColumn("label", F.when(F.col("part") == "test", 1 - F.col("label")).otherwise(F.col("label"))), "0.10")
    a, b = (tuning.tune_models(x, settings).collect() for x in (plain, turned))
    assert [tuple(r)[:4] for r in a] == [tuple(r)[:4] for r in b]
    for model in settings:
        own = [r for r in a if r["model"] == model]
        (best,) = [r for r in own if r["chosen"]]
        assert best["cv_precision"] == max(r["cv_precision"] for r in own)
        assert [r["test_precision"] is None for r in own] == [not r["chosen"] for r in own]
    assert [r["test_precision"] for r in a] != [r["test_precision"] for r in b]


def test_logistic_scores_equal_another_minimiser(spark, experiment):
    """Newton's method on the same loss, over the same scaled features."""
    fitted = experiment.fitted_features()
    rows = fitted.transform(experiment.prepared).select("npi", "part", "label", "features").collect()
    x = np.array([[*r["features"].toArray(), 1.0] for r in rows])
    y, train = np.array([r["label"] for r in rows]), np.array([r["part"] == "train" for r in rows])
    penalty = np.diag([0.01] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[train] @ w))
        slope = x[train].T @ (p - y[train]) / train.sum() + penalty @ w
        bend = (x[train] * (p * (1 - p))[:, None]).T @ x[train] / train.sum() + penalty + 1e-12 * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    expected = dict(zip((r["npi"] for r in rows), 1 / (1 + np.exp(-x @ w))))
    found = experiment.model_scores("logistic_regression").collect()
    assert len(found) == (~train).sum()
    assert max(abs(r["score"] - expected[r["npi"]]) for r in found) < 0.01
