"""Made-up words stand in for prose in these tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.katz import TOP, _add, discounts, katz_scores

SCHEMA = "doc_id long, text string, train boolean"


def by_hand(rows, order):
    """The same model over dictionaries; also checks that each context's probabilities add up to 1."""
    sequences = {i: (t or "").lower().split() + ["</s>"] for i, t, _ in rows}
    counts = [defaultdict(Counter) for _ in range(order)]
    for i, _, train in rows:
        s = ["<s>"] * (order - 1) + sequences[i]
        for at in range(order - 1, len(s)):
            for k in range(order if train else 0):
                counts[k][tuple(s[at - k : at])][s[at]] += 1
    vocabulary = {*counts[0][()], None}
    d = [discounts([sum(v == r for c in x.values() for v in c.values()) for r in range(1, TOP + 2)]) for x in counts]

    def p(w, context):
        k = len(context)
        seen = counts[k][context]
        total = sum(seen.values())
        if not total:
            return p(w, context[1:]) if k else 1.0
        kept = {x: d[k][min(c, TOP + 1)] * c for x, c in seen.items()}
        left = total - sum(kept.values())
        if k == 0:
            return kept[w] / total if w in kept else left / total
        if left < 1e-6:
            total, left = total + 1, 1.0
        if w in kept:
            return kept[w] / total
        return left / total * p(w, context[1:]) / (1 - sum(p(x, context[1:]) for x in kept))

    for k in range(order):
        for context in list(counts[k])[:20]:
            assert math.isclose(sum(p(w, context) for w in vocabulary), 1, rel_tol=1e-6)
    out = {}
    for i, s in sequences.items():
        padded = ["<s>"] * (order - 1) + s
        out[i] = sum(
            math.log10(p(w if w in vocabulary else None, tuple(padded[at : at + order - 1]))) for at, w in enumerate(s)
        )
    return out


def corpus(n=120):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(400)]
    follow = {w: [rng.choice(words) for _ in range(3)] for w in set(words)}
    rows = []
    for i in range(n):
        w = [rng.choice(words)]
        while rng.random() < 0.93:
            w.append(rng.choice(follow[w[-1]]) if rng.random() < 0.7 else rng.choice(words))
        rows.append((i, " ".join(w), i % 5 != 0))
    return rows + [(900, None, True), (901, "", False), (902, "new words only", False), (903, "W1 w1\tw1", True)]


def test_pair_model_equals_the_formula(spark):
    rows = corpus()
    expected = by_hand(rows, 2)
    out = {r.doc_id: r for r in katz_scores(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("train")).collect()}
    assert out.keys() == expected.keys()
    for i, value in expected.items():
        assert math.isclose(out[i].score, value, rel_tol=1e-4, abs_tol=1e-4), i
    counts = Counter(w for _, t, train in rows if train for w in [*(t or "").lower().split(), "\n"])
    n, v = sum(counts.values()), len(counts)
    for i, t, train in rows:
        tokens = [*(t or "").lower().split(), "\n"]
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert math.isclose(out[i].base_score, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens))
        assert out[i].held_out is (not train)
    held = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_longer_contexts(spark):
    rows = corpus(60)
    out = {r.doc_id: r.score for r in katz_scores(spark.createDataFrame(rows, SCHEMA), F.col("train"), order=3).collect()}
    for i, value in by_hand(rows, 3).items():
        assert math.isclose(out[i], value, rel_tol=1e-4, abs_tol=1e-4), i


def test_nothing_to_learn_from_and_empty_table(spark):
    out = katz_scores(spark.createDataFrame([(1, "a b", None), (None, None, False)], SCHEMA), F.col("train")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in out) == [(0, 1, 0, 0, 0.0), (1, 3, 0, 0, 0.0)]
    assert katz_scores(spark.createDataFrame([], SCHEMA), F.col("train")).count() == 0


def test_counts_beyond_32_bits_add_up():
    assert _add(np.array([3_000_000_000, 3_000_000_000, 5]), np.array([0, 2])).tolist() == [6_000_000_000, 5]
