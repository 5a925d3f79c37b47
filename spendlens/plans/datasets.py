"""Lazy datasets derived from a folder of landed tables.

Silver and gold for all years are defined here once, as plans over the
landed feed, so every report reads the same definitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.conform import clean_year, silver_from_typed, typed_with_period
from spendlens.operators.rollup import prescriber_year_features
from spendlens.profile import PRESCRIBER_FEED, FeedSpec
from spendlens.sources.delimited import parse_csv_lines
from spendlens.sources.feed import read_feed, read_feed_year, read_revision_lines
from spendlens.sources.tables import TableStore


def typed_all(spark: SparkSession, data_dir: str, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Renamed, typed and normalised rows of every year, with ``year``."""
    return typed_with_period(read_feed(spark, data_dir), spec)


def silver_all(spark: SparkSession, data_dir: str, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Silver rows of every year: valid, distinct within their year."""
    return silver_from_typed(typed_all(spark, data_dir, spec), spec)


def silver_years(spark: SparkSession, data_dir: str, years: Sequence[int], spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Silver rows of the given years only; the year filter reaches the scan."""
    return silver_from_typed(typed_with_period(read_feed(spark, data_dir, years, spec), spec), spec)


def silver_year(spark: SparkSession, data_dir: str, year: int, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    return clean_year(read_feed_year(spark, data_dir, year, spec), year, spec)[0]


def gold_all(spark: SparkSession, data_dir: str, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Gold rows (one per prescriber and year) of every year."""
    return prescriber_year_features(silver_all(spark, data_dir, spec), spec)


def gold_years(spark: SparkSession, data_dir: str, years: Sequence[int], spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    return prescriber_year_features(silver_years(spark, data_dir, years, spec), spec)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    For plans that read the same derived table several times (a cutoff is
    computed from gold and then joined back to it): without this, each read
    recomputes gold from the raw rows. The checkpoint also cuts the lineage,
    so a lost executor does not send the job back to the raw scan.
    """
    from spendlens.plans.workspace import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it from there.

    For cleaned rows that a report reads several times or filters by a cleaned
    column. Spark moves such a filter in front of the cleaning, which then runs
    for the filter and again for the rows it keeps. Parquet keeps many rows small.
    """
    from spendlens.plans.workspace import fresh_root

    store = TableStore(fresh_root(df.sparkSession, "rows"))
    store.overwrite(df, "rows")
    return store.read(df.sparkSession, "rows", df.schema, required=True)


def drug_spending(spark: SparkSession, data_dir: str, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Who had which drug in each year, with claims and cost: stored silver rows of every year."""
    columns = (spec.period_column, *spec.key_columns, spec.count_column, spec.money_column)
    return stored(silver_all(spark, data_dir, spec).select(*columns))


def revision_records(spark: SparkSession, data_dir: str, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """The re-delivered file's data lines parsed into raw text records."""
    return parse_csv_lines(read_revision_lines(spark, data_dir), spec.raw_columns)


def revision_silver(spark: SparkSession, data_dir: str, year: int, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    return clean_year(revision_records(spark, data_dir, spec).select(*spec.raw_columns), year, spec)[0]
