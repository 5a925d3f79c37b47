"""Data-quality audit: null rates, negative costs and repeated keys.

A report is one DataFrame computed in one pass over its input: rows are
first counted per key (with a map-side partial aggregate, so a key holding
a third of the rows still collapses before the shuffle), then the per-key
counts are summed per group. Failures never stop a job; callers log them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.conform import valid_row
from spendlens.profile import PRESCRIBER_FEED, FeedSpec

logger = logging.getLogger(__name__)

STAGE_BEFORE = "before_cleaning"
STAGE_AFTER = "after_cleaning"
NEGATIVE_CHECK = "negative_cost_rows"
DUPLICATE_CHECK = "duplicate_keys"

REPORT_COLUMNS = ("stage", "check", "value", "threshold", "passed")


def check_names(spec: FeedSpec = PRESCRIBER_FEED) -> list[tuple[str, float]]:
    """The eight checks of a report with their thresholds, in report order."""
    checks = [(f"null_rate:{c}", float(t)) for c, t in spec.null_rate_thresholds]
    return checks + [(NEGATIVE_CHECK, 0.0), (DUPLICATE_CHECK, 0.0)]


def _rate(nulls: Column, rows: Column) -> Column:
    return F.when(rows > 0, nulls / rows).otherwise(F.lit(0.0))


def _records(stats: DataFrame, by: Sequence[str], spec: FeedSpec, with_threshold: bool) -> DataFrame:
    """Unpivot one stats row per group into one row per check."""
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("double")
    entries = [
        (f"null_rate:{c}", _rate(F.coalesce(F.col(f"_null_{c}"), F.lit(0)).cast("double"), rows), float(t))
        for c, t in spec.null_rate_thresholds
    ]
    entries.append((NEGATIVE_CHECK, F.coalesce(F.col("_negative"), F.lit(0)).cast("double"), 0.0))
    entries.append((DUPLICATE_CHECK, F.coalesce(F.col("_repeated_keys"), F.lit(0)).cast("double"), 0.0))
    structs = [
        F.struct(F.lit(name).alias("check"), value.alias("value"), F.lit(threshold).alias("threshold"))
        for name, value, threshold in entries
    ]
    out = stats.select(*by, F.inline(F.array(*structs)))
    if with_threshold:
        out = out.withColumn("passed", F.col("value") <= F.col("threshold"))
    return out


def _key_stats(df: DataFrame, by: Sequence[str], spec: FeedSpec, weight: Column | None = None) -> DataFrame:
    """Per group: rows, nulls per checked column, negative costs and repeated keys.

    ``weight`` counts a row that many times (used when rows were already
    collapsed into distinct rows with a copy count).
    """
    w = F.lit(1) if weight is None else weight
    null_cols = [c for c, _ in spec.null_rate_thresholds]
    per_key = df.groupBy(*by, *spec.key_columns).agg(
        F.sum(w).alias("_rows"),
        *[F.sum(F.when(F.col(c).isNull(), w).otherwise(0)).alias(f"_null_{c}") for c in null_cols],
        F.sum(F.when(F.col(spec.negative_column) < 0, w).otherwise(0)).alias("_negative"),
        F.sum(F.when(valid_row(spec), w).otherwise(0)).alias("_valid_rows"),
    )
    return per_key.groupBy(*by).agg(
        F.sum("_valid_rows").alias("_valid_rows"),
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in null_cols],
        F.sum("_negative").alias("_negative"),
        F.count_if(F.col("_rows") > 1).alias("_repeated_keys"),
    )


def quality_report(df: DataFrame, stage: str, spec: FeedSpec = PRESCRIBER_FEED, with_rows: bool = False,
                   weight: str | None = None) -> DataFrame:
    """The eight quality records of ``df``: stage, check, value, threshold, passed.

    On empty input every value is 0.0 and every check passes. With
    ``with_rows`` each record also carries ``rows``, the input row count,
    and ``valid_rows``, how many of them pass validation, from the same
    pass. ``weight`` names a column counting each row that many times, for
    rows already collapsed into distinct rows with their number of copies.
    """
    stats = _key_stats(df, (), spec, weight=None if weight is None else F.col(weight)).select(
        "*",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("_valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
    )
    recs = _records(stats, ["rows", "valid_rows"], spec, True)
    cols = [F.lit(stage).alias("stage"), "check", "value", "threshold", "passed"]
    return recs.select(*cols, "rows", "valid_rows") if with_rows else recs.select(*cols)


def null_rates(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Share of nulls in each audited column, one record per column."""
    cols = [c for c, _ in spec.null_rate_thresholds]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
    )
    rows = F.col("_rows").cast("double")
    structs = [
        F.struct(F.lit(f"null_rate:{c}").alias("check"), _rate(F.col(f"_null_{c}").cast("double"), rows).alias("value"))
        for c in cols
    ]
    return stats.select(F.inline(F.array(*structs)))


def negative_cost_rows(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Number of rows with a negative money value, as one record."""
    return df.agg(
        F.lit(NEGATIVE_CHECK).alias("check"),
        F.count_if(F.col(spec.negative_column) < 0).cast("double").alias("value"),
    )


def duplicate_keys(df: DataFrame, stage: str, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Number of keys held by more than one row (groups, not surplus rows).

    Null key values group together as equal.
    """
    per_key = df.groupBy(*spec.key_columns).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.lit(stage).alias("stage"),
        F.lit(DUPLICATE_CHECK).alias("check"),
        F.count_if(F.col("_rows") > 1).cast("double").alias("value"),
    )


def audit_both_stages(typed: DataFrame, periods: Sequence[int], spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Both stages of the audit for every period, from one scan of ``typed``.

    ``typed`` carries the period column. Rows are first collapsed into
    distinct rows with a copy count (the same shuffle de-duplication needs).
    One per-key aggregate then yields both stages at once:
    ``before_cleaning`` weights each distinct row by its copies,
    ``after_cleaning`` counts each valid distinct row once, which is exactly
    the silver table. Each period is judged on its own rows only; periods
    without rows get zeros. Returns stage, check, value, threshold, passed
    and the period column.
    """
    p = spec.period_column
    cols = [*spec.clean_columns, p]
    distinct_rows = typed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = distinct_rows.withColumn("_after", valid_row(spec).cast("int"))
    null_cols = [c for c, _ in spec.null_rate_thresholds]
    weights = {"b": F.col("_copies"), "a": F.col("_after")}

    def sums(tag: str, w) -> list:
        return [
            F.sum(w).alias(f"{tag}_rows"),
            *[F.sum(F.when(F.col(c).isNull(), w).otherwise(0)).alias(f"{tag}_null_{c}") for c in null_cols],
            F.sum(F.when(F.col(spec.negative_column) < 0, w).otherwise(0)).alias(f"{tag}_negative"),
        ]

    per_key = flagged.groupBy(p, *spec.key_columns).agg(*sums("b", weights["b"]), *sums("a", weights["a"]))
    names = ["rows", *[f"null_{c}" for c in null_cols], "negative"]
    per_period = per_key.groupBy(p).agg(
        *[F.sum(f"{tag}_{n}").alias(f"{tag}_{n}") for tag in ("b", "a") for n in names],
        *[F.count_if(F.col(f"{tag}_rows") > 1).alias(f"{tag}_repeated_keys") for tag in ("b", "a")],
    )
    frame = typed.sparkSession.createDataFrame([(int(x),) for x in periods], f"{p} int")
    full = frame.join(per_period, on=p, how="left")
    # Both stages unpivot from the same row, so the plan never branches.
    structs = []
    for stage, tag in ((STAGE_BEFORE, "b"), (STAGE_AFTER, "a")):
        rows = F.coalesce(F.col(f"{tag}_rows"), F.lit(0)).cast("double")
        entries = [
            (f"null_rate:{c}", _rate(F.coalesce(F.col(f"{tag}_null_{c}"), F.lit(0)).cast("double"), rows), float(t))
            for c, t in spec.null_rate_thresholds
        ]
        entries.append((NEGATIVE_CHECK, F.coalesce(F.col(f"{tag}_negative"), F.lit(0)).cast("double"), 0.0))
        entries.append((DUPLICATE_CHECK, F.coalesce(F.col(f"{tag}_repeated_keys"), F.lit(0)).cast("double"), 0.0))
        structs += [
            F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("check"), value.alias("value"),
                     F.lit(threshold).alias("threshold"))
            for name, value, threshold in entries
        ]
    out = full.select(p, F.inline(F.array(*structs)))
    return out.select("stage", "check", "value", "threshold", (F.col("value") <= F.col("threshold")).alias("passed"), p)


def warn_of_failures(records: Iterable[Mapping]) -> None:
    """One warning for each record that missed its threshold; nothing is raised."""
    for record in records:
        if not record["passed"]:
            message = "%(check)s is %(value)g %(stage)s; at most %(threshold)g is expected"
            logger.warning(message, {k: record[k] for k in ("check", "value", "stage", "threshold")})
