import pytest

from spendlens.operators import rollup
from tests.rows import silver_df

# A year of three made-up prescribers: one who also writes vaccines, one with generics only, one without any cost.
ROWS = [
    ("N1", 2021, "Podiatry", "OR", "VELMORA", "SORBITREL", 3, 90.25),
    ("N1", 2021, "Podiatry", "OR", "SORBITREL", "SORBITREL", 5, 9.75),
    ("N1", 2021, "Podiatry", "WA", "FENDRIX", "MARSH FEVER VACCINE", 8, 400.0),
    ("N2", 2021, "Urology", "ID", "DULCAMIN", "DULCAMIN", 7, 35.0),
    ("N2", 2021, "Urology", "ID", "TESSAROL", "TESSAROL", 1, 0.5),
    ("N3", 2021, "Urology", "ID", "VELMORA", "SORBITREL", 2, 0.0),
]


def test_gold_row_by_hand(spark):
    out = rollup.prescriber_year_features(silver_df(spark, ROWS))
    assert tuple(out.columns) == rollup.GOLD_COLUMNS
    one = {r["npi"]: r for r in out.collect()}["N1"]
    # 3 + 5 + 8 claims for 90.25 + 9.75 + 400; only VELMORA is a brand that is no vaccine
    assert (one["total_claims"], one["total_cost"], one["cost_per_claim"]) == (16, 500.0, 31.25)
    assert (one["brand_claims"], one["brand_cost"], one["distinct_drugs"]) == (3, 90.25, 2)
    assert one["brand_claim_share"] == 3 / 16 and one["brand_cost_share"] == pytest.approx(0.1805)
    assert (one["specialty"], one["state"], one["year"]) == ("Podiatry", "OR", 2021)


def test_shares_without_brands_or_cost(spark):
    gold = {r["npi"]: r for r in rollup.prescriber_year_features(silver_df(spark, ROWS)).collect()}
    assert (gold["N2"]["brand_cost"], gold["N2"]["brand_cost_share"]) == (0.0, 0.0)
    assert (gold["N3"]["brand_claim_share"], gold["N3"]["brand_cost_share"]) == (1.0, None)


def test_fractions_of_a_cent_are_kept(spark):
    rows = [("N1", 2021, "S", "OR", f"D{i}", "G", 1, 0.004) for i in range(3)]
    assert rollup.prescriber_year_features(silver_df(spark, rows)).first()["total_cost"] == pytest.approx(0.012)


def test_modal_ties_go_to_smallest_and_nulls_are_ignored(spark):
    rows = [("A", 2022, "Z spec", "RI", "X", "X", 1, 1.0), ("A", 2022, "A spec", "RI", "Y", "Y", 1, 1.0),
            ("A", 2022, None, None, "W", "W", 1, 1.0), ("B", 2022, None, None, "W", "W", 1, 1.0)]
    got = {r["npi"]: r for r in rollup.modal_attributes(silver_df(spark, rows)).collect()}
    assert got["A"]["specialty"] == "A spec"
    assert got["A"]["state"] == "RI"
    assert got["B"]["specialty"] is None


def test_top_spenders_ranked_with_id_ties(spark):
    rows = [(f"P{i}", 2023, "S", "RI", "BRAND", "GEN", 1, float(i % 5)) for i in range(30)]
    gold = rollup.prescriber_year_features(silver_df(spark, rows))
    top = rollup.top_brand_spenders(gold, 2023, 20).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert [r["npi"] for r in top[:3]] == ["P14", "P19", "P24"]
    keys = [(-r["brand_cost"], r["npi"]) for r in top]
    assert keys == sorted(keys)
