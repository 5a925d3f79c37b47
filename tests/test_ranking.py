import math
import random

import pytest
from pyspark.sql import functions as F

from spendlens.operators import outcomes, ranking
from spendlens.operators.rollup import prescriber_year_features
from tests.rows import silver_df


def _brute_kth(values, k):
    s = sorted(values)
    return s[k - 1] if 1 <= k <= len(s) else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kth_smallest_matches_sorting(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(4):
        n = rnd.choice([1, 7, 50, 400, 2500])
        pool = [rnd.choice([0.0, 0.0, 1.5, 2.25]) if rnd.random() < 0.4 else round(rnd.uniform(-50, 1e6), 2)
                for _ in range(n)]
        rows += [(g, v) for v in pool]
    df = spark.createDataFrame(rows, "g int, v double")
    res = ranking.kth_smallest(df, "v", ranking.top_fraction_rank("0.10"), by=["g"]).collect()
    for r in res:
        values = [v for g, v in rows if g == r["g"]]
        k = math.ceil(len(values) * 9 / 10)
        assert r["k"] == k
        assert r["kth"] == _brute_kth(values, k)


def test_kth_with_given_targets_and_out_of_range(spark):
    df = spark.createDataFrame([(1, float(i)) for i in range(1, 11)] + [(2, 5.0)], "g int, v double")
    targets = spark.createDataFrame([(1, 3), (2, 4)], "g int, k bigint")
    got = {r["g"]: r["kth"] for r in ranking.kth_smallest(df, "v", targets, by=["g"]).collect()}
    assert got == {1: 3.0, 2: None}


@pytest.mark.parametrize("ranges", [2, 7, 4096])
def test_histograms_match_sorting(spark, ranges):
    """Heavy ties, outliers, one value only, tiny steps between values and the widest range of all."""
    rnd = random.Random(ranges)
    draws = [
        lambda: rnd.choice([0.0, 0.0, 12.5, rnd.lognormvariate(9, 3)]),
        lambda: 3.25,
        lambda: 1.0 + rnd.randrange(5000) * 2**-52,
        lambda: rnd.choice([-1.7e308, 1.7e308, rnd.gauss(0, 1e-300), -0.5]),
    ]
    rows = [(g, draw()) for g, draw in enumerate(draws) for _ in range(rnd.choice([900, 1501]))] + [(0, None), (None, 1.0), (9, None)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    for fraction in ("0.10", "0.73"):
        got = ranking.kth_by_histograms(df, "v", ranking.top_fraction_rank(fraction), "g", ranges).collect()
        assert {r["g"] for r in got} == {0, 1, 2, 3}
        for r in got:
            values = [v for g, v in rows if g == r["g"] and v is not None]
            assert r["n"] == len(values) and r["kth"] == _brute_kth(values, r["k"])


def test_histograms_without_rows_or_rank(spark):
    df = spark.createDataFrame([(1, 2.0)], "g int, v double")
    assert ranking.kth_by_histograms(df, "v", lambda n: n + 1, "g").first()["kth"] is None
    assert ranking.kth_by_histograms(df.limit(0), "v", lambda n: n, "g").count() == 0


def test_approximate_cutoff_is_a_value_that_occurs(spark):
    df = spark.createDataFrame([(2024, 3.0 * i * i) for i in range(40)], "year int, brand_cost double")
    assert outcomes.approx_top_cutoff(df).first()["cutoff"] == 3.0 * 35 * 35


def test_one_label_year_at_a_time(spark):
    gold = _gold(spark, [("P1", year, "S", "RI", "BRAND", "GEN", 1, 5.0) for year in (2022, 2023)])
    with pytest.raises(ValueError):
        outcomes.label_next_year(gold, gold)


def test_attaching_cutoffs_shuffles_only_counts(spark):
    gold = spark.range(1000).selectExpr("2021 + id % 3 AS year", "double(id) AS brand_cost", "id AS npi")
    plan = outcomes.cutoff_report(gold)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "partial_count" in plan[shuffles[0] + 1]


def _gold(spark, rows):
    return prescriber_year_features(silver_df(spark, rows))


def test_label_next_year(spark):
    """Of 20 next-year prescribers the two biggest pass the cutoff, which the third one sets."""
    later = [(f"N{i:02}", 2022, "S", "OR", "VELMORA", "SORBITREL", 1, 50.0 * i) for i in range(20)]
    earlier = [(npi, 2021, "S", "OR", "VELMORA", "SORBITREL", 1, 5.0) for npi in ("N19", "N18", "N17", "N00", "GONE")]
    gold = _gold(spark, later + earlier)
    labelled = outcomes.label_next_year(gold.where("year = 2021"), gold.where("year = 2022"))
    assert {r["npi"] for r in labelled.collect() if r["label"]} == {"N19", "N18"}
    assert labelled.count() == 5


def test_ties_at_cutoff_and_empty_next_year(spark):
    next_rows = [(f"P{i}", 2024, "S", "RI", "BRAND", "GEN", 1, 5.0) for i in range(10)]
    this_rows = [(f"P{i}", 2023, "S", "RI", "BRAND", "GEN", 1, 1.0) for i in range(3)]
    gold = _gold(spark, next_rows + this_rows)
    labels = outcomes.label_next_year(gold.where("year = 2023"), gold.where("year = 2024")).collect()
    assert all(r["label"] == 0 for r in labels)
    empty = outcomes.label_next_year(gold.where("year = 2023"), gold.where("year = 2030")).collect()
    assert len(empty) == 3 and all(r["label"] == 0 for r in empty)


def test_all_year_pairs_agree_with_single_pairs(spark):
    rnd = random.Random(7)
    rows = [(f"P{i}", y, "S", "RI", "BRAND", "GEN", 1, float(rnd.randint(0, 30)))
            for y in (2021, 2022, 2023) for i in range(60) if rnd.random() < 0.8]
    gold = _gold(spark, rows)
    panel = {(r["npi"], r["year"]): r["label"] for r in outcomes.label_all_year_pairs(gold, [2021, 2022]).collect()}
    for year in (2021, 2022):
        single = outcomes.label_next_year(gold.where(F.col("year") == year), gold.where(F.col("year") == year + 1))
        for r in single.collect():
            assert panel[(r["npi"], year)] == r["label"]
    transitions = outcomes.top_group_transitions(gold, [2021, 2022]).collect()
    per_year = {}
    for r in transitions:
        per_year[r["year"]] = per_year.get(r["year"], 0) + r["prescribers"]
    assert per_year == {y: gold.where(F.col("year") == y).count() for y in (2021, 2022)}


@pytest.mark.parametrize("seed", [21, 22])
def test_kth_smallest_exact_with_a_coarse_sketch(spark, seed):
    """A sketch far smaller than the data still gives the exact answer."""
    rnd = random.Random(seed)
    rows = [(g, rnd.choice([0.0, 5.0]) if rnd.random() < 0.3 else float(rnd.randint(-10**6, 10**6)))
            for g in range(3) for _ in range(rnd.choice([3000, 6000]))]
    df = spark.createDataFrame(rows, "g int, v double")
    for frac in ("0.10", "0.50", "0.99"):
        res = ranking.kth_smallest(df, "v", ranking.top_fraction_rank(frac), by=["g"], grid=20, accuracy=200)
        for r in res.collect():
            values = [v for g, v in rows if g == r["g"]]
            assert r["kth"] == _brute_kth(values, r["k"])


def test_group_report_keeps_rows_without_a_group(spark):
    # eleven without a specialty: the 10th smallest of 10, 20 .. 110 is 100, and one lies above it
    rows = [(2022, None, 10.0 * i, 20.0 * i) for i in range(1, 12)] + [(2022, "Dentist", 0.0, 8.0), (2022, "Dentist", 2.0, 8.0)]
    gold = spark.createDataFrame(rows, "year int, specialty string, brand_cost double, total_cost double")
    got = {r["specialty"]: tuple(r)[2:] for r in outcomes.group_cutoff_report(gold, ["year", "specialty"]).collect()}
    assert got == {None: (11, 0.5, 100.0, 1), "Dentist": (2, 0.125, 2.0, 0)}


def test_medians_match_sorting(spark):
    """Many groups: tiny, all equal, with both signs, and one with half of all rows."""
    rnd = random.Random(12)
    rows = [(f"g{g}", rnd.choice([rnd.gauss(0, 50), 7.5, round(rnd.expovariate(0.01), 2)])) for g in range(150) for _ in range(g % 9)]
    rows += [("big", rnd.lognormvariate(3, 1)) for _ in range(len(rows))] + [("flat", 2.0)] * 40 + [("none", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r["median"] for r in ranking.median_by_group(df, ["g"], "v").collect()}
    groups = {g for g, v in rows if g and v is not None}
    assert got.keys() == groups
    for g in groups:
        values = [v for x, v in rows if x == g]
        assert got[g] == _brute_kth(values, math.ceil(len(values) / 2))


def test_flag_top_takes_exactly_k_with_ties_by_id(spark):
    rnd = random.Random(31)
    rows = [(i, rnd.choice([0.1, 0.5, 0.5, 0.9, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, s double")
    for fraction in ("0.10", "0.55", "0.001"):
        scored = sorted((-s, i) for i, s in rows if s is not None)
        k = max(1, math.ceil(round(len(scored) * float(fraction), 6)))
        got = {r["id"] for r in ranking.flag_top(df, "s", F.col("id"), fraction).collect() if r["flagged"]}
        assert got == {i for _, i in scored[:k]}
    assert ranking.flag_top(df.limit(0), "s", F.col("id"), "0.10").count() == 0
