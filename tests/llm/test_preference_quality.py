"""Good documents are made-up prose; bad ones repeat words, shout or hold symbols."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.preference_quality import MEASURES, PENALTY, fit_strength, preference_scores, preference_weights, text_measures

SCHEMA = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def corpus(n=400):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    prose = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(5, 200))).capitalize() + "."
    spoilt = [
        lambda t: " ".join(w for w in t.split() for _ in range(4)),
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t.replace(" ", "### "),
    ]
    texts = [(i, prose(), int(rng.random() < 0.8)) for i in range(n)]
    return [(i, t if good else rng.choice(spoilt)(t), good) for i, t, good in texts]


def test_held_out_documents(spark):
    rows = corpus()
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], LABELS)
    out = {r.doc_id: r for r in preference_scores(docs, labels, F.col("doc_id") % 4 != 0).collect()}
    held = [(q, out[i]) for i, _, q in rows if i % 4 == 0]
    assert all(r.held_out for _, r in held) and len(out) == len(rows)
    assert sum(q == r.predicted for q, r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in out.values())


def test_weights_are_the_minimum_of_the_loss():
    rng = np.random.default_rng(2)
    better, worse = rng.normal(0.3, 1, (500, 3)), rng.normal(0, 1, (500, 3))
    loss = lambda w: np.mean([math.log1p(math.exp(-(a - b) @ w)) for a, b in zip(better, worse)]) + PENALTY * w @ w / 2
    best = preference_weights(better, worse)
    for i in range(3):
        for step in (-1e-3, 1e-3):
            assert loss(best) < loss(best + step * np.eye(3)[i])


def test_as_many_below_the_cut_as_are_bad():
    rng = np.random.default_rng(3)
    good = rng.random(1000) < 0.7
    values = rng.normal(good[:, None] * 1.0, 1, (1000, 2))
    weights, begin = fit_strength(values, good)
    assert np.count_nonzero(values @ weights < begin) == np.count_nonzero(~good)


def test_measures_by_hand():
    import pyarrow as pa

    found = dict(zip(MEASURES, text_measures(pa.array([None, "Ab ab, 12\nab!", ""]))[1]))
    assert found["log_words"] == pytest.approx(math.log10(5))
    assert found["repeats"] == 0  # "ab,", "12" and "ab!" are words of their own
    for name, count in (("capitals", 1), ("digits", 2), ("calls", 1), ("stops", 1), ("symbols", 0), ("line_ends", 1)):
        assert found[name] == pytest.approx(math.sqrt(count / 13)), name
    assert dict(zip(MEASURES, text_measures(pa.array(["a B a b c"]))[0]))["repeats"] == pytest.approx(math.sqrt(2 / 5))


def test_odd_rows(spark):
    rows = corpus(40) + [(None, "a", 1), (100, None, 1), (101, "", None), (102, " \n", 0), (3, "again", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA).withColumn("score", F.lit(1)).withColumn("measures", F.lit("x"))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], LABELS)
    out = preference_scores(docs, labels, F.when(F.col("doc_id") != 100, True)).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    alike = preference_scores(docs, labels.where("quality = 1"), F.lit(True)).collect()
    assert {(r.score, r.predicted) for r in alike} == {(1.0, 1)}
    bad = preference_scores(docs, labels.where("quality = 0"), F.lit(True)).collect()
    assert {(r.score, r.predicted) for r in bad} == {(0.0, 0)}
    unknown = preference_scores(docs, labels.limit(0), F.lit(True)).collect()
    assert {(round(r.score, 9), r.predicted) for r in unknown} == {(0.7, 1)}
    assert preference_scores(docs.limit(0), labels, F.lit(True)).count() == 0


@pytest.mark.parametrize("share", [1.0, 0.02])
def test_all_labelled_documents_count(spark, share):
    rows = [r for r in corpus(3000) if r[2] or r[0] % 100 < 100 * share]
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], LABELS)
    out = {r.doc_id: r for r in preference_scores(docs, labels, F.col("doc_id") % 4 != 0, per_part=400).collect()}
    learned = [(q, out[i].predicted) for i, _, q in rows if i % 4]
    assert sum(not p for _, p in learned) == sum(not q for q, _ in learned)
    assert sum(q == out[i].predicted for i, _, q in rows if i % 4 == 0) / sum(i % 4 == 0 for i, _, _ in rows) > 0.97
