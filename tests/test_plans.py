"""Physical-plan checks: filters reach the scan, partitions are pruned, no Python UDFs run."""

import os
import re

import pytest

from spendlens.plans import datasets as ds
from spendlens.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def test_year_filter_reaches_the_scan(spark, sample):
    plan = _plan(ds.silver_year(spark, sample, 2023))
    assert "PushedFilters: [IsNotNull(feed_year), EqualTo(feed_year,2023)]" in plan


def test_scan_reads_only_needed_columns(spark, sample):
    plan = _plan(q.total_and_brand_sums(spark, sample))
    assert "ge65_tot_drug_cst" not in plan and "prscrbr_state_fips" not in plan


def test_gold_has_one_exchange_on_its_key(spark, sample):
    plan = _plan(ds.gold_all(spark, sample))
    keyed = re.findall(r"Exchange hashpartitioning\((npi#\d+, year#\d+), \d+\)", plan)
    assert len(keyed) == 1
    # No extra exchange for a distinct count keyed by (npi, year, generic_name).
    assert not re.search(r"hashpartitioning\(npi#\d+, year#\d+, generic_name", plan)


LAZY = ["total_and_brand_sums", "distinct_drugs", "rows_per_year", "quality_report_all_years", "vaccine_cost_summary",
        "vaccine_heavy_spenders", "duplicate_key_groups", "spend_by_state_year", "prescriber_year_features",
        "top_brand_spenders", "revision_changes", "csv_scan_raw", "flag_vaccine", "guarded_ratio", "filter_valid_rows",
        "top_fraction_cutoff"]


@pytest.mark.parametrize("name", LAZY)
def test_no_python_evaluation(spark, sample, name):
    df = getattr(q, name)(spark, sample)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_tasks_hold_no_distinct_rows(spark, sample):
    plan = _plan(ds.silver_all(spark, sample))
    scanned = plan[plan.index("Exchange hashpartitioning("):]
    assert "Aggregate" not in scanned and scanned.count("Exchange") == 1


def test_a_years_rows_are_dealt_out_once(spark, sample):
    assert _plan(ds.silver_year(spark, sample, 2023)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["generic_substitution_savings", "misspelt_drug_names", "brand_cost_drivers"])
def test_reports_read_cleaned_rows(spark, sample, name):
    plan = _plan(getattr(q, name)(spark, sample))
    assert "FileScan" in plan and "prscrbr_npi" not in plan
