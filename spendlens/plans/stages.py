"""The staged pipeline: bronze -> silver (+ quality log) -> gold -> model.

Each stage reads only what the previous one stored and processes one year
at a time, replacing that year alone, so rerunning a year is idempotent and
never touches the others. A stopped run is resumed by calling it again with
the same ``run_id``: years already recorded as finished in the run ledger
are skipped, and a year interrupted mid-write is simply redone, since its
write replaces the whole year.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import intervals, learn, metrics
from spendlens.operators.conform import (
    changed_entities,
    conform,
    distinct_with_copies,
    filter_states,
    rejected_rows,
    silver_from_distinct,
    silver_from_typed,
)
from spendlens.operators.outcomes import hash_split, label_next_year, split_summary
from spendlens.operators.quality import STAGE_AFTER, STAGE_BEFORE, warn_of_failures, quality_report
from spendlens.operators.rollup import GOLD_COLUMNS, GOLD_SCHEMA, prescriber_year_features
from spendlens.profile import FEATURE_YEAR, LABEL_YEAR, PRESCRIBER_FEED, TOP_FRACTION, FeedSpec
from spendlens.sources.delivery import delivery_report, read_by_header
from spendlens.sources.tables import TableStore

logger = logging.getLogger(__name__)

RAW_SCHEMA = ", ".join(f"{c} string" for c in PRESCRIBER_FEED.raw_columns)
SILVER_SCHEMA = (
    "npi string, last_org_name string, first_name string, city string, state string, specialty string, "
    "brand_name string, generic_name string, total_claims bigint, total_30day_fills double, "
    "total_day_supply bigint, total_drug_cost double, total_beneficiaries bigint, year int"
)
DISTINCT_SCHEMA = f"{SILVER_SCHEMA}, _copies bigint, _valid boolean"
QUALITY_SCHEMA = (
    "stage string, check string, value double, threshold double, passed boolean, year int, checked_at timestamp"
)
RUN_LOG_SCHEMA = "run_id string, run_name string, kind string, key string, value string, logged_at timestamp"
LEDGER_SCHEMA = "run_id string, stage string, year int, finished_at timestamp"
MODEL_RESULT_SCHEMA = (
    "model string, feature_year int, label_year int, states string, n_train bigint, n_test bigint, "
    "test_positive_rate double, auroc double, precision_at_top_10pct double"
)

REJECTED_SCHEMA = f"feed_year int, {RAW_SCHEMA}, reasons array<string>"

BASELINE_RUN = "baseline_prior_year_brand_cost"

RawSource = Callable[[int], DataFrame]


@dataclass(frozen=True)
class Layout:
    """Table names of one pipeline below a :class:`TableStore`."""

    silver: str = "silver"
    gold: str = "gold"
    quality_log: str = "quality_log"
    run_log: str = "run_log"
    ledger: str = "run_ledger"

    def bronze(self, year: int) -> str:
        return f"bronze_{int(year)}"


class Pipeline:
    """The four stages over one store. ``run_id`` names a run for resuming."""

    def __init__(self, spark: SparkSession, store: TableStore, layout: Layout = Layout(),
                 spec: FeedSpec = PRESCRIBER_FEED, run_id: str | None = None):
        self.spark = spark
        self.store = store
        self.layout = layout
        self.spec = spec
        self.run_id = run_id

    # -- run ledger -------------------------------------------------------
    def _finished(self, stage: str) -> set[int]:
        if self.run_id is None:
            return set()
        ledger = self.store.read(self.spark, self.layout.ledger, LEDGER_SCHEMA)
        done = ledger.where((F.col("run_id") == self.run_id) & (F.col("stage") == stage)).select("year").distinct()
        return {r["year"] for r in done.collect()}

    def _mark(self, stage: str, year: int) -> None:
        if self.run_id is None:
            return
        row = self.spark.createDataFrame([(self.run_id, stage, int(year))], "run_id string, stage string, year int")
        self.store.append(row.withColumn("finished_at", F.current_timestamp()), self.layout.ledger, single_file=True)

    # -- bronze -----------------------------------------------------------
    def ingest_year(self, source: RawSource, year: int, states: Sequence[str] | None = None) -> int:
        """Land one year's raw rows unchanged (optionally only listed states); rows read back."""
        raw = filter_states(source(year).select(*self.spec.raw_columns), states, self.spec)
        name = self.layout.bronze(year)
        self.store.overwrite(raw, name)
        return self.store.read(self.spark, name, RAW_SCHEMA).count()

    def stage_bronze(self, source: RawSource, years: Sequence[int], states: Sequence[str] | None = None) -> DataFrame:
        """One bronze table per requested year, processed in order; summary per year."""
        done = self._finished("bronze")
        rows = []
        for year in years:
            if year in done:
                count = self.store.read(self.spark, self.layout.bronze(year), RAW_SCHEMA).count()
            else:
                count = self.ingest_year(source, year, states)
                self._mark("bronze", year)
            rows.append((int(year), self.layout.bronze(year), int(count)))
        return self.spark.createDataFrame(rows, "year int, bronze_table string, rows bigint")

    # -- silver -----------------------------------------------------------
    def silver_year(self, year: int) -> tuple[int, int]:
        """Clean one bronze year into silver, audit before and after, log the audit.

        The typed rows are collapsed into distinct rows with their copy
        counts once and stored for the two jobs that read them: the
        before-cleaning audit, which weights each distinct row by its copies,
        and the silver write. Stored, they take no executor memory and come
        back in files of even size; the next year's replace them.
        """
        bronze = self.store.read(self.spark, self.layout.bronze(year), RAW_SCHEMA, required=True)
        staged = f"{self.layout.silver}_distinct"
        self.store.overwrite(distinct_with_copies(conform(bronze, self.spec), self.spec, period=year), staged)
        distinct = self.store.read(self.spark, staged, DISTINCT_SCHEMA, required=True)
        before = quality_report(distinct, STAGE_BEFORE, self.spec, with_rows=True, weight="_copies").collect()
        bronze_rows = int(before[0]["rows"]) if before else 0
        no_valid_rows = not before or int(before[0]["valid_rows"]) == 0
        self.store.replace_partition(silver_from_distinct(distinct, self.spec), self.layout.silver,
                                     self.spec.period_column, int(year), empty=no_valid_rows)
        written = self.store.scan_partition(self.spark, self.layout.silver, self.spec.period_column, int(year),
                                            SILVER_SCHEMA)
        after = quality_report(written, STAGE_AFTER, self.spec, with_rows=True).collect()
        silver_rows = int(after[0]["rows"]) if after else 0
        records = [
            {k: r[k] for k in ("stage", "check", "value", "threshold", "passed")} for r in [*before, *after]
        ]
        warn_of_failures(records)
        self.append_quality(records, year)
        return bronze_rows, silver_rows

    def append_quality(self, records: list[dict], year: int) -> None:
        """Append one run's records stamped with the year and one run time, as a single file."""
        df = self.spark.createDataFrame(
            [(r["stage"], r["check"], float(r["value"]), float(r["threshold"]), bool(r["passed"])) for r in records],
            "stage string, check string, value double, threshold double, passed boolean",
        )
        stamped = df.withColumn("year", F.lit(int(year)).cast("int")).withColumn("checked_at", F.current_timestamp())
        self.store.append(stamped, self.layout.quality_log, single_file=True)

    def stage_silver(self, years: Sequence[int]) -> DataFrame:
        """Per year: clean, replace the year in silver, audit twice, append the audit."""
        done = self._finished("silver")
        rows = []
        for year in years:
            if year in done:
                bronze_rows = self.store.read(self.spark, self.layout.bronze(year), RAW_SCHEMA).count()
                silver_rows = self.store.scan_partition(
                    self.spark, self.layout.silver, self.spec.period_column, int(year), SILVER_SCHEMA
                ).count()
            else:
                bronze_rows, silver_rows = self.silver_year(year)
                self._mark("silver", year)
            rows.append((int(year), bronze_rows, silver_rows))
        return self.spark.createDataFrame(rows, "year int, bronze_rows bigint, silver_rows bigint")

    # -- gold -------------------------------------------------------------
    def gold_year(self, year: int) -> None:
        silver = self.store.scan_partition(self.spark, self.layout.silver, self.spec.period_column, int(year),
                                           SILVER_SCHEMA)
        # Counting stored Parquet rows reads only file footers.
        empty = silver.count() == 0
        self.store.replace_partition(prescriber_year_features(silver, self.spec), self.layout.gold, "year",
                                     int(year), empty=empty)

    def stage_gold(self, years: Sequence[int]) -> DataFrame:
        """Per year: read that year of silver, roll it up, replace that year of gold."""
        done = self._finished("gold")
        for year in years:
            if year not in done:
                self.gold_year(year)
                self._mark("gold", year)
        return self.gold()

    def silver(self) -> DataFrame:
        return self.store.read(self.spark, self.layout.silver, SILVER_SCHEMA).select(*self.spec.silver_columns)

    def gold(self) -> DataFrame:
        return self.store.read(self.spark, self.layout.gold, GOLD_SCHEMA).select(*GOLD_COLUMNS)

    def quality_log(self) -> DataFrame:
        return self.store.read(self.spark, self.layout.quality_log, QUALITY_SCHEMA)

    def run_log(self) -> DataFrame:
        return self.store.read(self.spark, self.layout.run_log, RUN_LOG_SCHEMA)

    # -- model ------------------------------------------------------------
    def stage_model(self, feature_year: int = FEATURE_YEAR, label_year: int = LABEL_YEAR,
                    states: Sequence[str] | None = None, fraction: str = TOP_FRACTION) -> DataFrame:
        """Label, split, and compare the baseline with both learned models; log every run."""
        gold = self.gold()
        experiment = Experiment.prepare(
            gold.where(F.col("year") == int(feature_year)), gold.where(F.col("year") == int(label_year)), fraction
        )
        results = experiment.compare()
        context = {
            "feature_year": int(feature_year),
            "label_year": int(label_year),
            "states": ",".join(states) if states else "ALL",
            **experiment.context(),
        }
        self.log_runs(context, results)
        rows = [
            (
                r["model"],
                context["feature_year"],
                context["label_year"],
                context["states"],
                context["n_train"],
                context["n_test"],
                context["test_positive_rate"],
                r["auroc"],
                r["precision_at_top_10pct"],
            )
            for r in results
        ]
        return self.spark.createDataFrame(rows, MODEL_RESULT_SCHEMA)

    def log_runs(self, context: dict, results: list[dict]) -> None:
        """Append one run's context, settings and metrics per model to the run log."""
        records = []
        for r in results:
            run_id = uuid.uuid4().hex
            name = BASELINE_RUN if r["model"] == "baseline" else r["model"]
            params = {**context, **r["params"], "model": r["model"]}
            records += [(run_id, name, "param", k, _text(v)) for k, v in params.items()]
            records += [(run_id, name, "metric", k, _text(r[k])) for k in ("auroc", "precision_at_top_10pct")]
        df = self.spark.createDataFrame(records, "run_id string, run_name string, kind string, key string, value string")
        self.store.append(df.withColumn("logged_at", F.current_timestamp()), self.layout.run_log, single_file=True)

    # -- late re-delivery ---------------------------------------------------
    def accept_delivery(self, lines: DataFrame, year: int) -> DataFrame:
        """Land the accepted files of a delivery as the year's bronze table; report on every file.

        ``lines`` holds CSV text lines (file_name, line_no, line). Headers are
        judged first, so nothing of a rejected file is ever written, and a
        delivery without an accepted file leaves the bronze table as it was.
        """
        report = delivery_report(lines, self.spec).checkpoint(eager=True)
        if not report.where("accepted").isEmpty():
            rows = read_by_header(lines, self.spec).where("accepted")
            self.store.overwrite(rows.select(*self.spec.raw_columns), self.layout.bronze(year))
        return report

    def apply_revision(self, raw_rows: DataFrame, year: int) -> DataFrame:
        """Replace ``year`` in bronze, silver and gold with a re-delivered file's rows.

        ``raw_rows`` are raw text records (the raw columns). Bronze of the
        year is replaced whole, then silver and gold of that year only, and
        the year's 16 quality records are appended. Returns the new gold rows.
        """
        self.store.overwrite(raw_rows.select(*self.spec.raw_columns), self.layout.bronze(year))
        self.silver_year(year)
        self.gold_year(year)
        return self.gold().where(F.col("year") == int(year))

    def refresh_revised(self, raw_rows: DataFrame, year: int) -> DataFrame:
        """Bring one year up to date with a re-delivery, computing gold only for prescribers whose rows changed.

        Returns (npi, action, rows_gone, rows_new) for those whose stored and
        new silver rows differ as sets; gold of all others is kept. Silver is
        replaced last: a run stopped before that finds the same prescribers again.
        """
        spec, period = self.spec, self.spec.period_column
        self.store.overwrite(raw_rows.select(*spec.raw_columns), self.layout.bronze(year))
        bronze = self.store.read(self.spark, self.layout.bronze(year), RAW_SCHEMA, required=True)
        staged = f"{self.layout.silver}_delivered"
        self.store.overwrite(silver_from_typed(conform(bronze, spec), spec, period=year), staged)
        new = self.store.read(self.spark, staged, SILVER_SCHEMA, required=True)
        stored = self.store.scan_partition(self.spark, self.layout.silver, period, int(year), SILVER_SCHEMA)
        changed = changed_entities(stored, new, spec).checkpoint(eager=True)

        ids = changed.select(spec.id_column)
        gold = self.store.scan_partition(self.spark, self.layout.gold, "year", int(year), GOLD_SCHEMA)
        renewed = prescriber_year_features(new.join(ids, spec.id_column, "left_semi"), spec)
        kept = gold.join(ids.withColumnRenamed(spec.id_column, "npi"), "npi", "left_anti").select(*GOLD_COLUMNS)
        # a table can't be replaced while it is read
        self.store.replace_partition(kept.unionByName(renewed).checkpoint(eager=True), self.layout.gold, "year", int(year))
        self.store.replace_partition(new.select(*spec.silver_columns), self.layout.silver, period, int(year))
        return changed

    # -- everything ---------------------------------------------------------
    def run_all(self, source: RawSource, years: Sequence[int], states: Sequence[str] | None = None,
                feature_year: int = FEATURE_YEAR, label_year: int = LABEL_YEAR) -> DataFrame:
        self.stage_bronze(source, years, states)
        self.stage_silver(years)
        self.stage_gold(years)
        return self.stage_model(feature_year, label_year, states)


def _text(value) -> str:
    return "" if value is None else str(value)


FITS = {"logistic_regression": learn.fit_logistic, "gradient_boosted_trees": learn.fit_boosted_trees}


def store_rejected_rows(store: TableStore, raw_year: DataFrame, year: int, table: str = "rejected_rows") -> None:
    """Keep the year's landed rows that cleaning drops as invalid, with reasons; replaces that year alone."""
    rejected = rejected_rows(raw_year).withColumn("feed_year", F.lit(year))
    store.replace_partition(rejected, table, "feed_year", year, empty=rejected.isEmpty())


class Experiment:
    """One labelled, prepared and split feature year, shared by all three models."""

    def __init__(self, prepared: DataFrame, fraction: str):
        self.prepared = prepared
        self.fraction = fraction
        self._summary: dict | None = None

    @classmethod
    def prepare(cls, features: DataFrame, next_year: DataFrame, fraction: str = TOP_FRACTION,
                test_percent: int = 20) -> Experiment:
        labelled = label_next_year(features, next_year, fraction)
        prepared = hash_split(learn.log_and_impute(labelled), test_percent)
        # A reliable checkpoint in the shared folder: the label join is not
        # recomputed by every fit and metric, and survives lost executors.
        return cls(prepared.checkpoint(eager=True), fraction)

    @property
    def train(self) -> DataFrame:
        return self.prepared.where(F.col("part") == "train")

    @property
    def test(self) -> DataFrame:
        return self.prepared.where(F.col("part") == "test")

    def context(self) -> dict:
        if self._summary is None:
            row = split_summary(self.prepared).first()
            self._summary = {
                "n_train": int(row["n_train"]),
                "n_test": int(row["n_test"]),
                "test_positive_rate": row["test_positive_rate"],
            }
        return self._summary

    def evaluate(self, scored: DataFrame) -> dict:
        auc = metrics.auroc(scored).first()["auroc"]
        prec = metrics.precision_at_top(scored, fraction=self.fraction).first()["precision"]
        return {"auroc": auc, "precision_at_top_10pct": prec}

    def baseline_scores(self) -> DataFrame:
        return learn.score_baseline(self.test)

    def fitted_features(self) -> learn.FittedFeatures:
        return learn.fit_features(self.train)

    def model_scores(self, name: str) -> DataFrame:
        """One learned model's scores on test rows; only that model is fitted."""
        fitted = self.fitted_features()
        return learn.score_with(FITS[name](fitted.transform(self.train)), fitted.transform(self.test))

    def compare(self) -> list[dict]:
        """Metrics of baseline, logistic regression and boosted trees on the same test rows.

        The three are independent, so they run as concurrent Spark jobs from
        separate threads and share the cluster instead of queueing.
        """
        from concurrent.futures import ThreadPoolExecutor

        params = {"logistic_regression": learn.LOGISTIC_PARAMS, "gradient_boosted_trees": learn.TREE_PARAMS}
        trained = self.context()["n_train"] > 0
        fitted = self.fitted_features() if trained else None

        def baseline() -> dict:
            return {"model": "baseline", "params": {}, **self.evaluate(self.baseline_scores())}

        def learned(name: str) -> dict:
            if fitted is None:
                return {"model": name, "params": {}, "auroc": None, "precision_at_top_10pct": None}
            model = FITS[name](fitted.transform(self.train))
            scored = learn.score_with(model, fitted.transform(self.test))
            return {"model": name, "params": params[name], **self.evaluate(scored)}

        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(baseline), pool.submit(learned, "logistic_regression"),
                    pool.submit(learned, "gradient_boosted_trees")]
            return [j.result() for j in jobs]

    def intervals(self) -> DataFrame:
        """95% intervals of all three models' metrics, and of each one's lead over the baseline."""
        scores = {"baseline": self.baseline_scores()}
        if self.context()["n_train"] > 0:
            fitted = self.fitted_features()
            known, new = fitted.transform(self.train), fitted.transform(self.test)
            scores |= {name: learn.score_with(fit(known), new) for name, fit in FITS.items()}
        scored = [df.select(F.lit(name).alias("model"), "npi", "label", "score") for name, df in scores.items()]
        # the metrics and the resamples read the same scores
        scored = reduce(DataFrame.unionByName, scored).checkpoint(eager=True)
        missing = dict.fromkeys(intervals.METRICS)
        values = {name: self.evaluate(scored.where(F.col("model") == name)) if name in scores else missing for name in ("baseline", *FITS)}
        return intervals.metric_intervals(scored, values, self.context()["n_test"], self.fraction)
