"""All names are made up."""

import random

from spendlens.operators.names import misspelt_names, similar_names
from tests.rows import silver_df


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(17)
    names = {"".join(rng.choice("ABÉ ") for _ in range(rng.randrange(0, 9))) for _ in range(150)}
    names |= {"LONG NAME OF TWO DRUGS/" * 3 + end for end in ("", "X", "XYZ", "YX")}
    df = spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")
    got = {(r["a"], r["b"]): r["distance"] for r in similar_names(df).collect()}
    order = sorted(names, key=lambda n: n.encode())
    assert got == {(a, b): d for i, a in enumerate(order) for b in order[i + 1 :] if (d := edits(a, b)) <= 2}


def test_rows_and_cost_of_a_slip(spark):
    rows = [("1", 2022, "S", "RI", "SORBITREL", "SORBITREL", 1, 5.0)] * 3
    rows += [("2", 2022, "S", "RI", "SORBITRAL", "SORBITREL", 1, 7.5), ("3", 2023, "S", "RI", "VELMORA", "SORBITREL", 1, 9.0)]
    got = [tuple(r) for r in misspelt_names(silver_df(spark, rows)).collect()]
    assert got == [("SORBITRAL", "SORBITREL", 1, 1, 5, 7.5)]
