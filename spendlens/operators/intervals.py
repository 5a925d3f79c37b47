"""How far ranking metrics, and one model's lead over another, would vary with other test rows."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.ranking import order_bucket, top_count

RESAMPLES = 1000
STEPS_MERGED = 16  # neighbouring ranges of scores counted as one: 256 ranges for each doubling of the score
# How often one resample draws a row follows a Poisson law with mean 1: the chances of at most 0, 1, ... 9 draws.
DRAWS = tuple(accumulate(exp(-1) / factorial(n) for n in range(10)))
METRICS = ("auroc", "precision_at_top_10pct")


def _draws(key: str, resample: str) -> Column:
    """How often a resample draws a row: the same for every model, and on every run. Resample 0 draws each row once."""
    chance = F.pmod(F.xxhash64(key, resample), F.lit(1 << 30)) / float(1 << 30)
    drawn = sum((F.when(chance >= below, 1).otherwise(0) for below in DRAWS), F.lit(0))
    return F.when(F.col(resample) == 0, 1).otherwise(drawn)


def resampled_metrics(scored: DataFrame, fraction: str, resamples: int = RESAMPLES) -> DataFrame:
    """(model, resample, auroc, precision_at_top_10pct) from rows (model, npi, label, score).

    Rows are never drawn one by one. Each is counted in every resample as often
    as a hash says, and only counts by range of scores are shuffled, so what
    moves depends on the number of resamples and not of rows. Scores in one
    range count as tied. AUROC is null for a resample that lacks a class.
    """
    rows = scored.withColumn("range", F.floor(order_bucket(F.col("score").cast("double")) / STEPS_MERGED))
    rows = rows.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))).withColumn("n", _draws("npi", "resample"))
    counts = rows.where("n > 0").groupBy("model", "resample", "range").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("hits")
    )
    own = Window.partitionBy("model", "resample")
    above = own.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "*",
        top_count(fraction)(F.sum("n").over(own)).alias("k"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("hits").over(above), F.lit(0)).alias("hits_above"),
    )
    # of the range in which the k-th row lies, a matching part counts
    taken = F.least(F.greatest(F.col("k") - F.col("n_above"), F.lit(0)), F.col("n")) / F.col("n")
    misses = F.col("n") - F.col("hits")
    pairs = F.sum(misses * (2 * F.col("hits_above") + F.col("hits")))
    positive, negative = F.sum("hits"), F.sum(misses)
    return counts.groupBy("model", "resample").agg(
        F.when((positive > 0) & (negative > 0), pairs / (2.0 * positive * negative)).alias(METRICS[0]),
        (F.sum(F.col("hits") * taken) / F.max("k")).alias(METRICS[1]),
    )


def metric_intervals(
    scored: DataFrame, values: Mapping[str, Mapping[str, float | None]], n_test: int, fraction: str, baseline: str = "baseline",
    resamples: int = RESAMPLES,
) -> DataFrame:
    """95% intervals of each model's metrics and of its lead over ``baseline``, one row per model and metric.

    ``scored`` holds (model, npi, label, score); ``values`` the exact metrics by
    model. Resamples are shifted by what counting by ranges changes in the
    metric itself. Where the baseline has no value, nothing else has one.
    """
    spark = scored.sparkSession
    found = resampled_metrics(scored, fraction, resamples)
    found = found.unpivot(["model", "resample"], list(METRICS), "metric", "found")
    exact = spark.createDataFrame(
        [(m, metric, v[metric], values[baseline][metric]) for m, v in values.items() for metric in METRICS],
        "model string, metric string, value double, base double",
    )
    by_metric = Window.partitionBy("metric", "resample")
    whole = Window.partitionBy("metric", "model")
    shifted = found.join(F.broadcast(exact), ["model", "metric"]).withColumn(
        "found", F.col("found") - F.max(F.when(F.col("resample") == 0, F.col("found"))).over(whole) + F.col("value")
    )
    shifted = shifted.withColumn("lead", F.col("found") - F.max(F.when(F.col("model") == baseline, F.col("found"))).over(by_metric))
    ends = lambda c, at: F.round(F.percentile(c, F.lit(at)), 9)
    spread = shifted.where("resample > 0").groupBy("model", "metric").agg(
        F.round(F.stddev("found"), 9).alias("standard_error"),
        ends("found", 0.025).alias("low"),
        ends("found", 0.975).alias("high"),
        ends("lead", 0.025).alias("lead_low"),
        ends("lead", 0.975).alias("lead_high"),
    )
    known = lambda c: F.when(F.col("base").isNotNull(), F.col(c)).alias(c)
    return exact.join(spread, ["model", "metric"], "left").select(
        "model", "metric", F.lit(n_test).cast("bigint").alias("n_test"), known("value"), known("standard_error"), known("low"), known("high"),
        (F.col("value") - F.col("base")).alias("lead"), known("lead_low"), known("lead_high"),
    )
