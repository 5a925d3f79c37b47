"""Small hand-built feed rows for the tests (all values made up)."""

from __future__ import annotations

from spendlens.profile import RAW_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)
FEED_SCHEMA = "feed_year int, " + RAW_SCHEMA

DEFAULT_RAW = {
    "prscrbr_npi": "5550001112",
    "prscrbr_last_org_name": "Quillfeather",
    "prscrbr_first_name": "Tamsin",
    "prscrbr_city": "Harbour Point",
    "prscrbr_state_abrvtn": "OR",
    "prscrbr_state_fips": "41",
    "prscrbr_type": "Podiatry",
    "prscrbr_type_src": "T",
    "brnd_name": "Velmora",
    "gnrc_name": "Sorbitrel Sodium",
    "tot_clms": "8",
    "tot_30day_fills": "9.0",
    "tot_day_suply": "240",
    "tot_drug_cst": "412.80",
    "tot_benes": None,
    "ge65_sprsn_flag": "#",
    "ge65_tot_clms": None,
    "ge65_tot_drug_cst": None,
}


def raw_row(**overrides) -> tuple:
    values = {**DEFAULT_RAW, **overrides}
    return tuple(values[c] for c in RAW_COLUMNS)


def raw_df(spark, rows: list[dict]):
    return spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA)


def feed_df(spark, rows: list[tuple[int, dict]]):
    return spark.createDataFrame([(year, *raw_row(**r)) for year, r in rows], FEED_SCHEMA)


SILVER_SCHEMA = (
    "npi string, last_org_name string, first_name string, city string, state string, specialty string, "
    "brand_name string, generic_name string, total_claims bigint, total_30day_fills double, "
    "total_day_supply bigint, total_drug_cost double, total_beneficiaries bigint, year int"
)


def silver_df(spark, rows: list[tuple]):
    """Rows of (npi, year, specialty, state, brand, generic, claims, cost)."""
    full = [
        (npi, "X", "Y", "Z", state, spec, brand, generic, claims, 1.0, 30, cost, 11, year)
        for npi, year, spec, state, brand, generic, claims, cost in rows
    ]
    return spark.createDataFrame(full, SILVER_SCHEMA)
