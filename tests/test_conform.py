import pytest
from pyspark.errors import AnalysisException

from spendlens.operators import conform
from spendlens.plans.stages import REJECTED_SCHEMA, store_rejected_rows
from spendlens.sources.tables import TableStore
from tests.rows import feed_df, raw_df

SILVER_NAMES = ["npi", "last_org_name", "first_name", "city", "state", "specialty", "brand_name", "generic_name",
                "total_claims", "total_30day_fills", "total_day_supply", "total_drug_cost", "total_beneficiaries"]


def test_select_rename_order_and_drop(spark):
    out = conform.select_rename(raw_df(spark, [{}]))
    assert out.columns == SILVER_NAMES


def test_select_rename_missing_column_is_an_error(spark):
    df = raw_df(spark, [{}]).drop("tot_benes")
    with pytest.raises(AnalysisException):
        conform.select_rename(df).columns


@pytest.mark.parametrize(
    "text, claims, cost",
    [("7,003", 7003, 7003.0), ("  42 ", 42, 42.0), ("6.0", 6, 6.0), ("<11", None, None), ("$3", None, None), (None, None, None), ("Infinity", None, None)],
)
def test_parse_numbers(spark, text, claims, cost):
    df = conform.select_rename(raw_df(spark, [{"tot_clms": text, "tot_drug_cst": text}]))
    assert tuple(conform.parse_numbers(df).select("total_claims", "total_drug_cost").first()) == (claims, cost)


def test_normalize_text(spark):
    delivered = {"brnd_name": "velmora\t XR ", "prscrbr_city": " \t ", "prscrbr_state_abrvtn": "wa", "prscrbr_npi": "5550001112 "}
    row = conform.normalize_text(conform.select_rename(raw_df(spark, [delivered]))).first()
    assert (row["brand_name"], row["city"], row["state"], row["npi"]) == ("VELMORA XR", None, "WA", "5550001112")
    assert row["total_claims"] == "8"


def test_normalize_text_is_idempotent(spark):
    df = raw_df(spark, [{"prscrbr_last_org_name": " a \t b ", "gnrc_name": "x  Y"}])
    once = conform.normalize_text(conform.select_rename(df))
    twice = conform.normalize_text(once)
    assert once.collect() == twice.collect()


def test_filter_valid_rows(spark):
    good = [{"tot_benes": "junk"}, {"prscrbr_city": None}, {"tot_drug_cst": "0.00"}]
    bad = [{"prscrbr_npi": "55500011123"}, {"prscrbr_npi": "55500O1112"}, {"gnrc_name": " "}, {"tot_clms": "-1"}, {"tot_drug_cst": "-0.01"}, {"tot_clms": None}]
    rows = [{**r, "prscrbr_first_name": name} for name, some in (("keep", good), ("drop", bad)) for r in some]
    kept = conform.filter_valid_rows(conform.conform(raw_df(spark, rows))).collect()
    assert [r["first_name"] for r in kept] == ["keep"] * len(good)


def test_filter_states(spark):
    df = raw_df(spark, [{"prscrbr_state_abrvtn": s} for s in ("OR", "WA", "wa", "WA ", None, "ID")])
    counts = [conform.filter_states(df, states).count() for states in (None, [], ["WA"], ["WA", "ID"], ["XX"])]
    assert counts == [6, 6, 1, 2, 0]


def test_clean_year_drops_copies_and_keeps_key_repeats(spark):
    rows = [{}, {}, {"tot_drug_cst": "99.00"}, {"prscrbr_npi": "none"}]
    silver, typed = conform.clean_year(raw_df(spark, rows), 2022)
    got = silver.collect()
    assert typed.count() == 4
    assert len(got) == 2
    assert {r["year"] for r in got} == {2022}
    assert sorted(r["total_drug_cost"] for r in got) == [99.0, 412.8]


def test_rejected_rows_name_every_failed_column(spark):
    faults = {"prscrbr_npi": "55500011", "brnd_name": " \t", "tot_clms": "0", "tot_drug_cst": "-1,200.50"}
    rows = [{}, faults, faults, {"tot_clms": " 1,200 "}, {"gnrc_name": None}, {"tot_benes": "junk"}]
    out = conform.rejected_rows(raw_df(spark, rows)).collect()
    assert sorted(r.reasons for r in out) == [["generic_name"]] + 2 * [["npi", "brand_name", "total_claims", "total_drug_cost"]]
    assert sorted(r.tot_drug_cst for r in out) == ["-1,200.50", "-1,200.50", "412.80"]


def test_storing_a_years_rejected_rows_again_replaces_that_year(spark, scratch_dir):
    store = TableStore(scratch_dir)
    bad = {"tot_clms": "none"}
    for year, rows in ((2021, [bad, {}]), (2022, [bad, bad]), (2023, [bad]), (2022, [bad, {}]), (2023, [{}])):
        store_rejected_rows(store, raw_df(spark, rows), year)
    assert sorted(r.feed_year for r in store.read(spark, "rejected_rows", REJECTED_SCHEMA).collect()) == [2021, 2022]


def test_cleaning_fits_in_one_compiled_method(spark):
    """Java never compiles methods of over 8000 bytes, and each row would pass through one that is interpreted."""
    stages = conform.typed_with_period(feed_df(spark, [(2022, {})]))._jdf.queryExecution().debug().codegenToSeq()
    assert stages.size() == 1 and 0 < stages.head()._3().maxMethodCodeSize() <= 8000
