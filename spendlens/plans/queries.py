"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of landed Parquet tables (``rx_drug_rows``,
``rx_revision_lines``, ``rx_state_codes``). Queries that store tables write
below a fresh folder in the cluster's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import conform, learn, metrics, names, outcomes, quality, reports, rollup
from spendlens.plans import datasets as ds
from spendlens.plans import forecast, tuning
from spendlens.plans.stages import REJECTED_SCHEMA, Experiment, Layout, Pipeline, store_rejected_rows
from spendlens.plans.workspace import fresh_root, shared_dir
from spendlens.profile import DEFAULT_STATES, FEATURE_YEAR, FEED_YEARS, LABEL_YEAR, PRESCRIBER_FEED, TOP_FRACTION
from spendlens.sources.feed import read_feed, read_feed_year, read_revision_lines, read_state_codes
from spendlens.sources.tables import TableStore

AUDIT_YEAR = 2023
FEATURE_YEARS = (2021, 2022, 2023)
REVISED_YEAR = 2022

SILVER_COLUMNS = list(PRESCRIBER_FEED.silver_columns)


# -- conform ----------------------------------------------------------------
def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of the default states, compared exactly as delivered."""
    return conform.filter_states(read_feed(spark, data_dir), DEFAULT_STATES)


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.select_rename(read_feed(spark, data_dir))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.parse_numbers(conform.select_rename(read_feed(spark, data_dir)))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.normalize_text(conform.select_rename(read_feed(spark, data_dir)))


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.filter_valid_rows(conform.conform(read_feed(spark, data_dir)))


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.silver_all(spark, data_dir)


def clean_year_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the audit year; the before-cleaning audit is run and logged first."""
    silver, typed = conform.clean_year(read_feed_year(spark, data_dir, AUDIT_YEAR), AUDIT_YEAR)
    quality.warn_of_failures(quality.quality_report(typed, quality.STAGE_BEFORE).collect())
    return silver


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten landed rows of the audit year, unchanged."""
    return read_feed_year(spark, data_dir, AUDIT_YEAR).limit(10)


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.revision_records(spark, data_dir)


# -- quality ----------------------------------------------------------------
def _typed_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return conform.conform(read_feed_year(spark, data_dir, year))


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rates(_typed_year(spark, data_dir, AUDIT_YEAR))


def check_negative_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_cost_rows(_typed_year(spark, data_dir, AUDIT_YEAR))


def _audit_year(spark: SparkSession, data_dir: str, year: int, stage: str | None = None) -> DataFrame:
    """One or both audit stages of one year, from one scan of its rows."""
    typed = conform.typed_with_period(read_feed(spark, data_dir, [year]))
    audit = quality.audit_both_stages(typed, [year])
    return audit if stage is None else audit.where(F.col("stage") == stage)


def check_duplicate_keys(spark: SparkSession, data_dir: str, stage: str | None = None) -> DataFrame:
    """Repeated keys of the audit year at one stage of cleaning, or at both."""
    audit = _audit_year(spark, data_dir, AUDIT_YEAR, stage)
    return audit.where(F.col("check") == quality.DUPLICATE_CHECK).select("stage", "check", "value")


def quality_report(spark: SparkSession, data_dir: str, stage: str | None = None) -> DataFrame:
    """The audit year's eight records at one stage, or at both; failed checks are logged as warnings."""
    report = _audit_year(spark, data_dir, AUDIT_YEAR, stage).select(*quality.REPORT_COLUMNS)
    records = report.collect()
    quality.warn_of_failures(records)
    return spark.createDataFrame(records, report.schema)


def quality_report_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_both_stages(ds.typed_all(spark, data_dir), FEED_YEARS)


# -- gold ---------------------------------------------------------------------
def total_and_brand_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rollup.total_and_brand_sums(ds.silver_all(spark, data_dir))
    return out.select(
        "npi",
        F.col("year").cast("int"),
        F.col("total_claims").cast("bigint"),
        "total_cost",
        F.col("brand_claims").cast("bigint"),
        "brand_cost",
    )


def distinct_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rollup.distinct_drugs(ds.silver_all(spark, data_dir))
    return out.select("npi", F.col("year").cast("int"), F.col("distinct_drugs").cast("bigint"))


def modal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.modal_attributes(ds.silver_all(spark, data_dir)).select(
        "npi", F.col("year").cast("int"), "specialty", "state"
    )


def flag_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.flag_generic(ds.silver_all(spark, data_dir)).select(
        "npi", "year", "brand_name", "generic_name", "is_generic"
    )


def flag_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.vaccine_names(ds.silver_all(spark, data_dir))


def prescriber_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.prescriber_year_features(ds.silver_year(spark, data_dir, AUDIT_YEAR))


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.gold_ratios(ds.gold_all(spark, data_dir))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.rows_per_year(ds.gold_all(spark, data_dir))


def top_brand_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.top_brand_spenders(ds.gold_years(spark, data_dir, [FEATURE_YEAR]), FEATURE_YEAR)


# -- reports ------------------------------------------------------------------
def vaccine_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vaccine_cost_summary(ds.silver_all(spark, data_dir))


def vaccine_heavy_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vaccine_heavy_spenders(ds.silver_years(spark, data_dir, [FEATURE_YEAR]), FEATURE_YEAR)


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_key_groups(ds.silver_all(spark, data_dir))


def spend_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_by_state_year(ds.gold_all(spark, data_dir), read_state_codes(spark, data_dir))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    before = rollup.prescriber_year_features(ds.silver_year(spark, data_dir, REVISED_YEAR))
    after = rollup.prescriber_year_features(ds.revision_silver(spark, data_dir, REVISED_YEAR))
    return reports.revision_changes(before, after)


def generic_substitution_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What generics of the same ingredient would save each prescriber, by year and ingredient."""
    return reports.generic_substitution_savings(ds.drug_spending(spark, data_dir))


def misspelt_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug names that may be misspellings of one another, over all years."""
    return names.misspelt_names(ds.drug_spending(spark, data_dir))


# -- cutoffs and labels -------------------------------------------------------
def top_fraction_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.approx_top_cutoff(ds.gold_years(spark, data_dir, [LABEL_YEAR]))


def cutoff_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.cutoff_report(ds.checkpointed(ds.gold_all(spark, data_dir)))


def specialty_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10% brand-cost cutoff of each specialty and year, for peer comparison.

    A prescriber's spending is judged against their own specialty: the exact
    cutoff within (year, specialty), how many lie above it, and the
    specialty's brand share of cost. Prescribers without a specialty form one group.
    """
    gold = ds.checkpointed(ds.gold_all(spark, data_dir))
    return outcomes.group_cutoff_report(gold, ["year", "specialty"])


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = ds.checkpointed(ds.gold_years(spark, data_dir, [FEATURE_YEAR, LABEL_YEAR]))
    return outcomes.label_next_year(
        gold.where(F.col("year") == FEATURE_YEAR), gold.where(F.col("year") == LABEL_YEAR), TOP_FRACTION
    )


def label_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir)


def label_all_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.label_all_year_pairs(ds.checkpointed(ds.gold_all(spark, data_dir)), FEATURE_YEARS)


def top_group_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.top_group_transitions(ds.checkpointed(ds.gold_all(spark, data_dir)), FEATURE_YEARS)


# -- model --------------------------------------------------------------------
PREPARED_COLUMNS = [
    "npi",
    "specialty",
    "label",
    "cost_per_claim",
    *learn.NUMERIC_FEATURES,
]


def log_and_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.log_and_impute(_labelled(spark, data_dir)).select(*PREPARED_COLUMNS)


def _experiment(spark: SparkSession, data_dir: str) -> Experiment:
    gold = ds.checkpointed(ds.gold_years(spark, data_dir, [FEATURE_YEAR, LABEL_YEAR]))
    return Experiment.prepare(
        gold.where(F.col("year") == FEATURE_YEAR), gold.where(F.col("year") == LABEL_YEAR), TOP_FRACTION
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.hash_split(log_and_impute(spark, data_dir)).select("npi", "bucket", "part")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.split_summary(outcomes.hash_split(log_and_impute(spark, data_dir)))


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    return learn.encode_category(exp.prepared, exp.fitted_features())


def assemble_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(spark, data_dir)
    return learn.assemble_and_scale(exp.prepared, exp.fitted_features())


def _baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test prescribers scored by their brand cost, materialised once for the metrics that read them."""
    prepared = outcomes.hash_split(learn.log_and_impute(_labelled(spark, data_dir)))
    return ds.checkpointed(learn.score_baseline(prepared.where(F.col("part") == "test")))


def score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline_scores(spark, data_dir)


def precision_at_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_at_top(_baseline_scores(spark, data_dir), fraction=TOP_FRACTION)


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auroc(_baseline_scores(spark, data_dir))


def evaluate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _baseline_scores(spark, data_dir)
    auc = metrics.auroc(scored)
    prec = metrics.precision_at_top(scored, fraction=TOP_FRACTION).select(
        F.col("precision").alias("precision_at_top_10pct")
    )
    return auc.join(F.broadcast(prec), how="inner").select(
        F.lit("baseline").alias("model"), "auroc", "precision_at_top_10pct"
    )


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _experiment(spark, data_dir).model_scores("logistic_regression")


def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _experiment(spark, data_dir).model_scores("gradient_boosted_trees")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _experiment(spark, data_dir).compare()
    rows = [(r["model"], r["auroc"], r["precision_at_top_10pct"]) for r in results]
    return spark.createDataFrame(rows, "model string, auroc double, precision_at_top_10pct double")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each model's metrics are, and its lead over last year's ranking: 95% intervals."""
    return _experiment(spark, data_dir).intervals()


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated settings of both learned models, and how the chosen ones do on test prescribers."""
    return tuning.tune_models(_experiment(spark, data_dir))


def flag_next_year_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers of the newest year whom a stored model expects among next year's top brand spenders."""
    gold = ds.checkpointed(ds.gold_years(spark, data_dir, [FEATURE_YEAR, LABEL_YEAR]))
    newest, path = gold.where(F.col("year") == LABEL_YEAR), f"{fresh_root(spark, 'forecast')}/model"
    forecast.store_model(gold.where(F.col("year") == FEATURE_YEAR), newest, path)
    return forecast.flag_spenders(newest, path)


def brand_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far prices and how far claims changed each brand drug's cost since the year before."""
    return reports.brand_cost_drivers(ds.drug_spending(spark, data_dir), FEED_YEARS[1:])


# -- stored tables ------------------------------------------------------------
def _pipeline(spark: SparkSession, label: str) -> Pipeline:
    return Pipeline(spark, TableStore(fresh_root(spark, label)), Layout())


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows that cleaning drops as invalid, stored by year with the reasons, for the feed's owner to correct."""
    store = TableStore(fresh_root(spark, "rejected"))
    for year in FEED_YEARS:
        store_rejected_rows(store, read_feed_year(spark, data_dir, year), year)
    return store.read(spark, "rejected_rows", REJECTED_SCHEMA).select("feed_year", *PRESCRIBER_FEED.raw_columns, "reasons")


def _source(spark: SparkSession, data_dir: str):
    return lambda year: read_feed_year(spark, data_dir, year)


def _built(spark: SparkSession, data_dir: str, label: str, gold: bool = True) -> Pipeline:
    """A pipeline with bronze, silver (and gold) stored for every feed year."""
    pipe = _pipeline(spark, label)
    pipe.stage_bronze(_source(spark, data_dir), FEED_YEARS)
    pipe.stage_silver(FEED_YEARS)
    if gold:
        pipe.stage_gold(FEED_YEARS)
    return pipe


def ingest_year_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipeline(spark, "ingest")
    rows = pipe.ingest_year(_source(spark, data_dir), AUDIT_YEAR, None)
    return spark.createDataFrame([(AUDIT_YEAR, pipe.layout.bronze(AUDIT_YEAR), rows)],
                                 "year int, bronze_table string, rows bigint")


def stage_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipeline(spark, "bronze").stage_bronze(_source(spark, data_dir), FEED_YEARS)


def stage_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipeline(spark, "silver")
    pipe.stage_bronze(_source(spark, data_dir), FEED_YEARS)
    return pipe.stage_silver(FEED_YEARS)


def stage_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _built(spark, data_dir, "gold", gold=False)
    return pipe.stage_gold(FEED_YEARS)


def stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return _built(spark, data_dir, "model").stage_model(FEATURE_YEAR, LABEL_YEAR, None)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return _pipeline(spark, "all").run_all(_source(spark, data_dir), FEED_YEARS, None, FEATURE_YEAR, LABEL_YEAR)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    pipe = _built(spark, data_dir, "runlog")
    pipe.stage_model(FEATURE_YEAR, LABEL_YEAR, None)
    return pipe.run_log().select("run_id", "run_name", "kind", "key", "value")


def table_scan_year(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _built(spark, data_dir, "scan", gold=False)
    return pipe.store.scan_partition(spark, pipe.layout.silver, "year", AUDIT_YEAR, _silver_schema())


def table_replace_year(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _built(spark, data_dir, "replace", gold=False)
    # stored first, as replacing a year reads the new rows twice: to check their years and to write them
    new_rows = ds.stored(ds.revision_silver(spark, data_dir, REVISED_YEAR))
    pipe.store.replace_partition(new_rows, pipe.layout.silver, "year", REVISED_YEAR)
    return pipe.silver()


def quality_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipeline(spark, "qlog")
    pipe.stage_bronze(_source(spark, data_dir), [AUDIT_YEAR])
    pipe.stage_silver([AUDIT_YEAR])
    pipe.stage_silver([AUDIT_YEAR])
    return pipe.quality_log()


def quality_history(spark: SparkSession, data_dir: str, years=(2023, 2024)) -> DataFrame:
    """Stored quality records of chosen years, newest run first."""
    pipe = _pipeline(spark, "qhist")
    pipe.stage_bronze(_source(spark, data_dir), FEED_YEARS)
    pipe.stage_silver(FEED_YEARS)
    pipe.stage_silver([2023, 2024])
    log = pipe.quality_log()
    return log.where(F.col("year").isin(list(years))).orderBy(
        F.col("checked_at").desc(), "year", "stage", "check"
    )


def apply_revision_year(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _built(spark, data_dir, "revision")
    return pipe.apply_revision(ds.revision_records(spark, data_dir), REVISED_YEAR)


def refresh_revised_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers whose rows the revised delivery changes, after renewing their gold rows and no others."""
    return _built(spark, data_dir, "refresh").refresh_revised(ds.revision_records(spark, data_dir), REVISED_YEAR)


def accept_delivery(spark: SparkSession, data_dir: str, year: int = REVISED_YEAR) -> DataFrame:
    """Check a year's delivered CSV files by their headers and land those that have all needed columns."""
    shared_dir(spark)
    return _pipeline(spark, "delivery").accept_delivery(read_revision_lines(spark, data_dir), year)


def _silver_schema() -> str:
    from spendlens.plans.stages import SILVER_SCHEMA

    return SILVER_SCHEMA


# -- streams ------------------------------------------------------------------
def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from spendlens.sources.feed import FEED_TABLE
    from spendlens.streaming.landing import read_feed_stream

    schema = read_feed(spark, data_dir).schema
    # as a pattern, the name stands for the table whether it is one file or a folder of many
    return read_feed_stream(spark, f"{data_dir}/{FEED_TABLE}.parque[t]", schema)


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into per-year bronze data; rows stored per year once drained."""
    from spendlens.streaming.landing import drain, start_bronze

    root = fresh_root(spark, "stream-bronze")
    drain(start_bronze(_feed_stream(spark, data_dir), f"{root}/bronze", f"{root}/_checkpoint"))
    stored = spark.read.parquet(f"{root}/bronze")
    return stored.groupBy(F.col("feed_year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into silver; the stored silver rows once drained."""
    from spendlens.streaming.landing import drain, start_silver

    root = fresh_root(spark, "stream-silver")
    drain(start_silver(_feed_stream(spark, data_dir), f"{root}/silver", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


def stream_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into running prescriber-year totals; the totals once drained."""
    from spendlens.streaming.landing import current_totals, drain, start_totals

    root = fresh_root(spark, "stream-totals")
    drain(start_totals(_feed_stream(spark, data_dir), f"{root}/changes", f"{root}/_checkpoint"))
    return current_totals(spark, f"{root}/changes")
