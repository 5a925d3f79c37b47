"""Next-year outcomes: top-fraction cutoffs, labels and the train/test split.

The label of a year-N prescriber is 1 when their year-N+1 brand cost is
strictly above year N+1's top-fraction cutoff. Cutoffs are found first, by small
jobs that shuffle no prescriber rows, and are one row per year, so attaching
them is a broadcast; the only large join is year N against year N+1 on the id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import guarded_ratio
from spendlens.operators.ranking import ACCURACY, attach, kth_by_histograms, kth_smallest, salt_of, top_fraction_rank
from spendlens.profile import TOP_FRACTION


def cutoffs_by_year(gold: DataFrame, value: str = "brand_cost", fraction: str = TOP_FRACTION) -> DataFrame:
    """Exact top-fraction cutoff per year: the k-th smallest value, k = ceil((1 - f) n).

    Returns year, n, cutoff as a local table. Every prescriber of the year
    counts, zero values included. Reads ``gold`` a few times, all years at once.
    """
    res = kth_by_histograms(gold, value, top_fraction_rank(fraction), by="year")
    return res.select("year", "n", F.col("kth").alias("cutoff"))


def group_cutoff_report(gold: DataFrame, by: Sequence[str], value: str = "brand_cost",
                        fraction: str = TOP_FRACTION) -> DataFrame:
    """Per group of ``by``: prescribers, summed spend, brand share, the exact
    top-fraction cutoff within the group and how many lie strictly above it.

    Rows with a null in a group column form a group of their own. Every step is
    a grouped aggregate or a salted join on the group, never a sort of a group.
    """
    rows = gold.withColumn("_group", F.struct(*by))  # a struct equals another with nulls in the same places
    cut = kth_smallest(rows, value, top_fraction_rank(fraction), by=["_group"]).select("_group", F.col("kth").alias("cutoff"))
    sums = attach(rows.select("*", salt_of(rows)), cut, ["_group"]).groupBy("_group").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.first("cutoff").alias("cutoff"),
        F.count_if(F.col(value) > F.col("cutoff")).alias("above"),
        F.sum("total_cost").alias("_total"),
        F.sum(value).alias("_brand"),
    )
    return sums.select(
        "_group.*",
        F.col("prescribers").cast("bigint"),
        guarded_ratio("_brand", "_total").alias("brand_cost_share"),
        F.col("cutoff").cast("double"),
        F.col("above").cast("bigint"),
    )


def approx_top_cutoff(gold: DataFrame, value: str = "brand_cost", fraction: str = TOP_FRACTION,
                      accuracy: int = ACCURACY) -> DataFrame:
    """One-pass approximate cutoff: an observed value whose rank is within n / accuracy of k.

    Returns n and cutoff (null when there are no rows).
    """
    p = 1.0 - float(fraction)
    return gold.agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, p, accuracy).cast("double").alias("cutoff"),
    )


def cutoff_report(gold: DataFrame, value: str = "brand_cost", fraction: str = TOP_FRACTION) -> DataFrame:
    """Per year: n, the exact cutoff and how many rows lie strictly above it."""
    cut = cutoffs_by_year(gold, value, fraction)
    above = (
        gold.select("year", value)
        .join(F.broadcast(cut.select("year", "cutoff")), on="year", how="inner")
        .groupBy("year")
        .agg(F.count_if(F.col(value) > F.col("cutoff")).alias("above"))
    )
    return cut.join(F.broadcast(above), on="year", how="left").select(
        F.col("year").cast("int").alias("year"),
        F.col("n").cast("bigint").alias("n"),
        F.col("cutoff").cast("double").alias("cutoff"),
        F.coalesce("above", F.lit(0)).cast("bigint").alias("above"),
    )


def _next_year_flags(gold: DataFrame, cutoffs: DataFrame, value: str) -> DataFrame:
    """Each gold row as the next year of its predecessor: npi, feature year, next-year flag."""
    return (
        gold.select("npi", "year", value)
        .join(F.broadcast(cutoffs.select("year", "cutoff")), on="year", how="inner")
        .select(
            "npi",
            (F.col("year") - 1).cast("int").alias("year"),
            (F.col(value) > F.col("cutoff")).alias("_next_top"),
        )
    )


def label_next_year(features: DataFrame, next_year: DataFrame, fraction: str = TOP_FRACTION,
                    value: str = "brand_cost") -> DataFrame:
    """Every year-N gold row plus ``label``.

    ``features`` holds year N and ``next_year`` year N+1 (one year each).
    label is 1 when the prescriber's year-N+1 value is strictly above year
    N+1's exact top-fraction cutoff; absent prescribers and ties get 0, and
    an empty year N+1 labels everyone 0.
    """
    cut = cutoffs_by_year(next_year, value, fraction)
    if len(cut.take(2)) > 1:
        raise ValueError("next_year holds more than one year")
    flags = (
        next_year.select("npi", value)
        .join(F.broadcast(cut.select("cutoff")), how="inner")
        .select("npi", (F.col(value) > F.col("cutoff")).alias("_next_top"))
    )
    joined = features.join(flags, on="npi", how="left")
    label = F.coalesce(F.col("_next_top").cast("int"), F.lit(0)).alias("label")
    return joined.select(*[c for c in features.columns], label)


def label_all_year_pairs(gold: DataFrame, feature_years: Sequence[int], fraction: str = TOP_FRACTION,
                         value: str = "brand_cost", cutoffs: DataFrame | None = None) -> DataFrame:
    """Labels for every feature year at once: npi, year, brand_cost, cutoff, label.

    One cutoff per label year, taken within that year only (or given by
    ``cutoffs_by_year``); one join on ``(npi, year)`` between each year and its successor.
    """
    years = [int(y) for y in feature_years]
    label_years = F.col("year").isin([y + 1 for y in years])
    cut = cutoffs_by_year(gold.where(label_years), value, fraction) if cutoffs is None else cutoffs.where(label_years)
    base = gold.where(F.col("year").isin(years)).select("npi", "year", value)
    flags = _next_year_flags(gold.where(label_years), cut, value)
    feature_cut = cut.select((F.col("year") - 1).cast("int").alias("year"), F.col("cutoff"))
    out = base.join(flags, on=["npi", "year"], how="left").join(F.broadcast(feature_cut), on="year", how="left")
    return out.select(
        "npi",
        F.col("year").cast("int").alias("year"),
        F.col(value).alias(value),
        F.col("cutoff").cast("double").alias("cutoff"),
        F.coalesce(F.col("_next_top").cast("int"), F.lit(0)).alias("label"),
    )


def top_group_transitions(gold: DataFrame, feature_years: Sequence[int], fraction: str = TOP_FRACTION,
                          value: str = "brand_cost") -> DataFrame:
    """Prescribers per (year, in top group this year, in top group next year)."""
    years = [int(y) for y in feature_years]
    cutoffs = cutoffs_by_year(gold.where(F.col("year").isin(years + [y + 1 for y in years])), value, fraction)
    panel = label_all_year_pairs(gold, years, fraction, value, cutoffs)
    flagged = panel.join(F.broadcast(cutoffs.select("year", F.col("cutoff").alias("_this_cut"))), on="year", how="left")
    return (
        flagged.select(
            "year",
            F.coalesce(F.col(value) > F.col("_this_cut"), F.lit(False)).alias("in_top"),
            (F.col("label") == 1).alias("in_top_next"),
        )
        .groupBy("year", "in_top", "in_top_next")
        .agg(F.count(F.lit(1)).alias("prescribers"))
        .select("year", "in_top", "in_top_next", F.col("prescribers").cast("bigint"))
    )


def split_bucket(id_column: str = "npi", buckets: int = 100):
    """Bucket 0..buckets-1 from Spark's 32-bit Murmur3 hash (seed 42) of the id's UTF-8 bytes."""
    return F.pmod(F.hash(F.col(id_column)), F.lit(buckets)).cast("int")


def hash_split(df: DataFrame, test_percent: int = 20, id_column: str = "npi") -> DataFrame:
    """Add ``bucket`` and ``part`` ('test' when bucket < test_percent, else 'train').

    Repeatable and row-local: an id's part never depends on other rows.
    """
    bucket = split_bucket(id_column)
    return df.withColumn("bucket", bucket).withColumn(
        "part", F.when(F.col("bucket") < int(test_percent), F.lit("test")).otherwise(F.lit("train"))
    )


def split_summary(split: DataFrame) -> DataFrame:
    """n_train, n_test and the test positive rate (null without test rows)."""
    return split.agg(
        F.count_if(F.col("part") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("part") == "test").cast("bigint").alias("n_test"),
        F.avg(F.when(F.col("part") == "test", F.col("label"))).cast("double").alias("test_positive_rate"),
    )


__all__ = [
    "approx_top_cutoff",
    "cutoff_report",
    "cutoffs_by_year",
    "group_cutoff_report",
    "hash_split",
    "label_all_year_pairs",
    "label_next_year",
    "split_bucket",
    "split_summary",
    "top_group_transitions",
]
