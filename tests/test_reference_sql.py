"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from spendlens.plans import queries as q
from spendlens.plans import reference_sql as sql

PAIRS = {
    "total_and_brand_sums": (q.total_and_brand_sums, sql.TOTAL_AND_BRAND_SUMS_SQL),
    "distinct_drugs": (q.distinct_drugs, sql.DISTINCT_DRUGS_SQL),
    "top_fraction_cutoff": (q.top_fraction_cutoff, sql.TOP_FRACTION_CUTOFF_SQL),
    "cutoff_by_year": (q.cutoff_by_year, sql.CUTOFF_BY_YEAR_SQL),
    "rows_per_year": (q.rows_per_year, sql.ROWS_PER_YEAR_SQL),
    "check_null_rates": (q.check_null_rates, sql.CHECK_NULL_RATES_SQL),
    "check_negative_cost": (q.check_negative_cost, sql.CHECK_NEGATIVE_COST_SQL),
    "check_duplicate_keys": (q.check_duplicate_keys, sql.CHECK_DUPLICATE_KEYS_SQL),
    "quality_report": (q.quality_report, sql.QUALITY_REPORT_SQL),
    "quality_report_all_years": (q.quality_report_all_years, sql.QUALITY_REPORT_ALL_YEARS_SQL),
    "vaccine_cost_summary": (q.vaccine_cost_summary, sql.VACCINE_COST_SUMMARY_SQL),
    "vaccine_heavy_spenders": (q.vaccine_heavy_spenders, sql.VACCINE_HEAVY_SPENDERS_SQL),
    "top_group_transitions": (q.top_group_transitions, sql.TOP_GROUP_TRANSITIONS_SQL),
    "duplicate_key_groups": (q.duplicate_key_groups, sql.DUPLICATE_KEY_GROUPS_SQL),
    "spend_by_state_year": (q.spend_by_state_year, sql.SPEND_BY_STATE_YEAR_SQL),
    "prescriber_year_features": (q.prescriber_year_features, sql.GOLD_2023_SQL),
    "label_next_year": (q.label_next_year, sql.LABEL_NEXT_YEAR_SQL),
    "label_all_year_pairs": (q.label_all_year_pairs, sql.LABEL_ALL_YEAR_PAIRS_SQL),
    "csv_scan_raw": (q.csv_scan_raw, sql.CSV_SCAN_RAW_SQL),
    "clean_year_silver": (q.clean_year_silver, sql.SILVER_2023_SQL),
    "revision_changes": (q.revision_changes, sql.REVISION_CHANGES_SQL),
    "top_brand_spenders": (q.top_brand_spenders, sql.TOP_BRAND_SPENDERS_SQL),
    "log_and_impute": (q.log_and_impute, sql.LOG_AND_IMPUTE_SQL),
    "hash_split": (q.hash_split, sql.HASH_SPLIT_SQL),
    "split_summary": (q.split_summary, sql.SPLIT_SUMMARY_SQL),
    "encode_category": (q.encode_category, sql.ENCODE_CATEGORY_SQL),
    "score_baseline": (q.score_baseline, sql.SCORE_BASELINE_SQL),
    "precision_at_top": (q.precision_at_top, sql.PRECISION_AT_TOP_SQL),
    "auroc": (q.auroc, sql.AUROC_SQL),
    "evaluate_baseline": (q.evaluate_baseline, sql.EVALUATE_BASELINE_SQL),
    "filter_states": (q.filter_states, sql.FILTER_STATES_SQL),
    "select_rename": (q.select_rename, sql.SELECT_RENAME_SQL),
    "parse_numbers": (q.parse_numbers, sql.PARSE_NUMBERS_SQL),
    "normalize_text": (q.normalize_text, sql.NORMALIZE_TEXT_SQL),
    "filter_valid_rows": (q.filter_valid_rows, sql.FILTER_VALID_ROWS_SQL),
    "flag_generic": (q.flag_generic, sql.FLAG_GENERIC_SQL),
    "flag_vaccine": (q.flag_vaccine, sql.FLAG_VACCINE_SQL),
    "guarded_ratio": (q.guarded_ratio, sql.GUARDED_RATIO_SQL),
    "dedupe_exact": (q.dedupe_exact, sql.SILVER_ALL_SQL),
    "modal_attributes": (q.modal_attributes, sql.MODAL_ATTRIBUTES_SQL),
    "stage_bronze": (q.stage_bronze, sql.STAGE_BRONZE_SQL),
    "stage_silver": (q.stage_silver, sql.STAGE_SILVER_SQL),
    "table_replace_year": (q.table_replace_year, sql.TABLE_REPLACE_YEAR_SQL),
    "apply_revision_year": (q.apply_revision_year, sql.APPLY_REVISION_YEAR_SQL),
    "stream_silver_append": (q.stream_silver_append, sql.SILVER_ALL_SQL),
    "stream_gold_totals": (q.stream_gold_totals, sql.STREAM_GOLD_TOTALS_SQL),
    "stream_ingest_bronze": (q.stream_ingest_bronze, sql.STREAM_INGEST_BRONZE_SQL),
    "accept_delivery": (q.accept_delivery, sql.ACCEPT_DELIVERY_SQL),
    "generic_substitution_savings": (q.generic_substitution_savings, sql.GENERIC_SUBSTITUTION_SAVINGS_SQL),
    "refresh_revised_prescribers": (q.refresh_revised_prescribers, sql.REFRESH_REVISED_PRESCRIBERS_SQL),
    "brand_cost_drivers": (q.brand_cost_drivers, sql.BRAND_COST_DRIVERS_SQL),
    "quarantine_rejected_rows": (q.quarantine_rejected_rows, sql.QUARANTINE_REJECTED_ROWS_SQL),
    "specialty_cutoffs": (q.specialty_cutoffs, sql.SPECIALTY_CUTOFFS_SQL),
}

TABLES = ("rx_drug_rows", "rx_revision_lines", "rx_state_codes")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is not None and not isinstance(v, (int, str, bool)) and hasattr(v, "as_integer_ratio"):
        return float(f"{float(v):.10g}")
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    func, text = PAIRS[name]
    df = func(spark, path)
    expected = con.sql(text)
    assert df.columns == expected.columns
    assert _rows(df.collect()) == _rows(expected.fetchall())
