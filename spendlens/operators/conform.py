"""Raw rows to silver: rename, type, normalise, validate and de-duplicate.

Every step is a single projection or filter, so the chain collapses into one
``Project``/``Filter`` over the scan and stays inside whole-stage codegen;
only removing copies shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import matches_id, parse_decimal, parse_whole, squash_text
from spendlens.profile import PRESCRIBER_FEED, FeedSpec


def filter_states(df: DataFrame, states: Sequence[str] | None, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Keep rows whose raw state code is one of ``states``, compared exactly.

    No trimming or case folding: the filter sees values as delivered, so
    ``'ri'`` or ``' RI'`` do not match ``'RI'``. ``None`` or an empty list
    keeps every row. The predicate is pushed down to the scan.
    """
    if not states:
        return df
    return df.where(F.col(spec.raw_state_column).isin(list(states)))


def select_rename(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the mapped raw columns under their clean names, in map order, after those named in ``keep``.

    A missing source column is an analysis error, never a null column.
    """
    return df.select(*keep, *[F.col(raw).alias(clean) for raw, clean in spec.column_map])


def parse_numbers(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Type the numeric text columns; unparseable values become null."""
    typed = {c: parse_whole(c) for c in spec.whole_number_columns}
    typed.update({c: parse_decimal(c) for c in spec.decimal_columns})
    return df.select([typed[c].alias(c) if c in typed else F.col(c) for c in df.columns])


def normalize_text(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Collapse white space, trim and null blanks in text columns.

    Upper-cases the columns named in ``spec.upper_columns``. The identifier
    only loses outer spaces, so a blank identifier stays ``''`` and a
    trailing line break survives to fail validation.
    """
    exprs = {c: squash_text(c, upper=c in spec.upper_columns) for c in spec.text_columns}
    exprs[spec.id_column] = F.trim(F.col(spec.id_column))
    return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def conform(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, type and normalise raw rows: the typed rows quality checks see. Columns in ``keep`` stay as they are."""
    return normalize_text(parse_numbers(select_rename(df, spec, keep), spec), spec)


def row_tests(spec: FeedSpec = PRESCRIBER_FEED) -> dict[str, Column]:
    """What makes a typed row usable downstream, by the column tested: a well-formed
    id, both drug names, positive count and non-negative money."""
    return {
        spec.id_column: matches_id(spec.id_column, spec.id_pattern),
        spec.brand_column: F.col(spec.brand_column).isNotNull(),
        spec.item_column: F.col(spec.item_column).isNotNull(),
        spec.count_column: F.col(spec.count_column) > 0,
        spec.money_column: F.col(spec.money_column) >= 0,
    }


def valid_row(spec: FeedSpec = PRESCRIBER_FEED) -> Column:
    """True for a row that passes all of :func:`row_tests`. Null in any tested column is false."""
    return F.coalesce(reduce(and_, row_tests(spec).values()), F.lit(False))


def rejected_rows(raw: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Landed rows that cleaning drops as invalid, exactly as delivered, with ``reasons``.

    ``reasons`` names the columns whose own test fails, by their clean names.
    Repeated rows are all kept.
    """
    failed = [F.when(~F.coalesce(test, F.lit(False)), F.lit(column)) for column, test in row_tests(spec).items()]
    typed = conform(raw, spec, keep=spec.raw_columns)
    return typed.select(*spec.raw_columns, F.array_compact(F.array(*failed)).alias("reasons")).where(F.size("reasons") > 0)


def filter_valid_rows(df: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Keep rows usable downstream; a null in any tested column drops the row."""
    return df.where(valid_row(spec))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop rows identical in every column, keeping one copy.

    Planned as a hash aggregate on all columns with a map-side partial
    step, so copies collapse before the shuffle and a heavily repeated row
    never lands whole on one reducer.
    """
    return df.dropDuplicates()


def stamp_period(df: DataFrame, period: int, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Add the period column as a literal int."""
    return df.withColumn(spec.period_column, F.lit(int(period)).cast("int"))


def distinct_with_copies(typed: DataFrame, spec: FeedSpec = PRESCRIBER_FEED, period: int | None = None) -> DataFrame:
    """Distinct typed rows with ``_copies`` (how often each was delivered) and ``_valid``.

    Rows are dealt out by all columns first and counted where they arrive. Most
    rows are distinct, so counting them before the shuffle too would hold nearly
    all rows of a scan task in memory and save next to nothing.

    A given ``period`` is stamped on the distinct rows. Spark leaves a constant out
    of the grouping, and rows dealt out by it as well would be dealt out again.
    """
    cols = list(spec.silver_columns if period is None else spec.clean_columns)
    rows = typed.select(*cols).repartition(*cols).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(valid_row(spec)).alias("_valid")
    )
    return (rows if period is None else stamp_period(rows, period, spec)).select(*spec.silver_columns, "_copies", "_valid")


def silver_from_distinct(distinct_rows: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Silver rows: the valid distinct rows."""
    return distinct_rows.where(F.col("_valid")).select(*spec.silver_columns)


def silver_from_typed(typed: DataFrame, spec: FeedSpec = PRESCRIBER_FEED, period: int | None = None) -> DataFrame:
    """Validate, de-duplicate and stamp typed rows.

    With ``period`` the rows are one period's; without it ``typed`` must
    already carry the period column, and duplicates are judged within it.

    Copies are collapsed first and validity is carried as an aggregate of
    each distinct row. A plain filter would be pushed below the typing
    projection and evaluate every parse and normalisation a second time;
    as an aggregate result it stays above, reads the typed columns once,
    and invalid rows (a small share) only cost their place in the shuffle.
    """
    return silver_from_distinct(distinct_with_copies(typed, spec, period), spec)


def typed_with_period(raw: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Conform landed rows of many periods, keeping the period as ``spec.period_column``."""
    renamed = raw.select(
        *[F.col(r).alias(c) for r, c in spec.column_map],
        F.col(spec.raw_period_column).cast("int").alias(spec.period_column),
    )
    return normalize_text(parse_numbers(renamed, spec), spec)


def clean_year(raw_year: DataFrame, year: int, spec: FeedSpec = PRESCRIBER_FEED) -> tuple[DataFrame, DataFrame]:
    """One year's raw rows to ``(silver, typed)``.

    ``typed`` is the renamed, typed and normalised input before validation,
    the rows the ``before_cleaning`` audit is run on.
    """
    typed = conform(raw_year, spec)
    return silver_from_typed(typed, spec, period=year), typed


def changed_entities(before: DataFrame, after: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Entities whose silver rows differ between two versions of a period, compared as sets with nulls equal.

    Returns the id, ``action`` ('added', 'removed' or 'updated') and how many
    rows only one version holds: ``rows_gone`` and ``rows_new``. Equal rows
    meet in one grouped aggregate, so neither version is sorted or joined.
    """
    columns = list(spec.clean_columns)
    version = lambda df, old: df.select(*columns, F.lit(old).alias("_old"))
    rows = version(before, True).unionByName(version(after, False)).groupBy(*columns)
    rows = rows.agg(F.max("_old").alias("_before"), F.max(~F.col("_old")).alias("_after"))
    per_entity = rows.groupBy(spec.id_column).agg(
        F.count_if(~F.col("_after")).alias("rows_gone"),
        F.count_if(~F.col("_before")).alias("rows_new"),
        F.max("_before").alias("_known"),
        F.max("_after").alias("_stays"),
    )
    action = F.when(~F.col("_known"), "added").when(~F.col("_stays"), "removed").otherwise("updated")
    return per_entity.where("rows_gone > 0 OR rows_new > 0").select(spec.id_column, action.alias("action"), "rows_gone", "rows_new")
