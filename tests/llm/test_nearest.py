import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, x, query, k):
    score = (x.astype(float) * x[ids == query][0].astype(float)).sum(axis=1)
    keep = ids != query
    best = np.lexsort((ids[keep], -score[keep]))[:k]
    return ids[keep][best].tolist(), score[keep][best].tolist()


def test_recall_against_comparing_all(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(6000, 48)) + 2 * rng.normal(size=(12, 48))[rng.integers(0, 12, 6000)]) * rng.uniform(0.2, 3, (6000, 1))
    x = x.astype(np.float32)
    x[2000:2600] = x[5]  # one vector many times
    ids = rng.permutation(6000)
    df = spark.createDataFrame([(int(i), v.tolist(), "") for i, v in zip(ids, x)], SCHEMA).repartition(3)
    out = {}
    for r in nearest_vectors(df, F.col("vec_id") % 60 == 0).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(out) == list(range(0, 6000, 60))
    hits = 0
    for q, found in out.items():
        near, scores = exact(ids, x, q, 20)
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert [s for _, _, s in found] == sorted((s for _, _, s in found), reverse=True)
        hits += len({i for _, i, _ in found} & set(near))
        if np.array_equal(x[ids == q][0], x[5]):
            assert [i for _, i, _ in found] == near
    assert hits / (20 * len(out)) >= 0.9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, []), (None, [1.0, 1.0]), (20, [0.0, 0.0]), (9, [2.0, 0.0]), (9, [2.0, 0.0])]
    df = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    out = nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 2, 2.0), (0, 2, 9, 2.0), (0, 3, 1, 0.5)]


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
