"""Reading the landed feed and its lookup tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.profile import PRESCRIBER_FEED, FeedSpec

FEED_TABLE = "rx_drug_rows"
REVISION_TABLE = "rx_revision_lines"
STATE_TABLE = "rx_state_codes"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None,
              spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Landed rows: the period column plus the raw text columns.

    ``years`` limits the rows to those feed years; the predicate reaches
    the Parquet scan as a pushed filter.
    """
    df = read_table(spark, data_dir, FEED_TABLE)
    if years is not None:
        df = df.where(F.col(spec.raw_period_column).isin([int(y) for y in years]))
    return df


def feed_year(feed: DataFrame, year: int, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """One year's raw rows as delivered: the raw columns only."""
    return feed.where(F.col(spec.raw_period_column) == int(year)).select(*spec.raw_columns)


def read_feed_year(spark: SparkSession, data_dir: str, year: int, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """One year's raw rows, the year filter pushed to the scan."""
    return feed_year(read_feed(spark, data_dir, [year], spec), year, spec)


def read_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATE_TABLE)


def read_revision_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVISION_TABLE)
