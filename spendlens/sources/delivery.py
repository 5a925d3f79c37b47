"""Delivered CSV files judged and read by the names in their own headers.

A delivery is a table of text lines with the file and line number of each.
Columns may come in any order and with others between them; a file that lacks
a column the cleaning needs is rejected before any of its rows is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.operators.conform import conform, valid_row
from spendlens.profile import PRESCRIBER_FEED, FeedSpec
from spendlens.sources.delimited import CSV_OPTIONS, text_schema

HEADER_LINE = 1
MOST_HEADERS = 10_000  # headers are sent to every task up to this many files, and joined beyond
QUOTED = r'"[^"]*"'


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside double quotes, and one."""
    return F.regexp_count(F.regexp_replace(line, QUOTED, ""), F.lit(",")) + 1


def _fields(line: Column, width: int) -> Column:
    """The line's first ``width`` fields as a list, null where empty or missing."""
    names = [f"f{i}" for i in range(width)]
    parsed = F.from_csv(line, text_schema(names), CSV_OPTIONS)
    return F.array(*[parsed[name] for name in names])


def read_headers(lines: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> tuple[DataFrame, int]:
    """One row per file that has a header line, and the number of fields of the widest.

    ``names`` are lower-cased; ``missing`` lists the feed's columns that don't
    occur exactly once, ``extra`` the names that aren't the feed's. ``accepted``
    says that no column cleaning needs is missing.
    """
    first = lines.where(F.col("line_no") == HEADER_LINE)
    width = first.agg(F.max(field_count(F.col("line")))).first()[0] or 1
    expected = F.array(*map(F.lit, spec.raw_columns))
    needed = F.array(*[F.lit(raw) for raw, _ in spec.column_map])
    names = F.transform(_fields(F.col("line"), width), F.lower)
    headers = first.groupBy("file_name").agg(F.min("line").alias("line"))
    headers = headers.select("file_name", field_count(F.col("line")).alias("width"), names.alias("names"))
    once = lambda name: F.size(F.filter("names", lambda x: x == name)) == 1
    headers = headers.withColumn("missing", F.array_sort(F.filter(expected, lambda name: ~once(name))))
    extra = F.array_sort(F.array_distinct(F.filter("names", lambda x: x.isNotNull() & ~F.array_contains(expected, x))))
    return headers.withColumn("extra", extra).withColumn("accepted", ~F.arrays_overlap("missing", needed)), width


def read_by_header(lines: DataFrame, spec: FeedSpec = PRESCRIBER_FEED, headers: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Every data line with its file's header and, by header name, its fields as the feed's raw columns.

    Files without a header have nulls for both. A column that the header
    names twice or not at all is null. ``headers`` from ``read_headers`` are used, if given.
    """
    own, width = headers or read_headers(lines, spec)
    side = F.broadcast(own) if own.limit(MOST_HEADERS + 1).count() <= MOST_HEADERS else own
    rows = lines.where(F.col("line_no") != HEADER_LINE).join(side, "file_name", "left").withColumn("_fields", _fields(F.col("line"), width))
    place = lambda name: F.when(~F.array_contains("missing", name), F.array_position("names", name).cast("int") - 1)
    return rows.select(
        "file_name",
        "line_no",
        (~field_count(F.col("line")).eqNullSafe(F.col("width"))).alias("bad"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        *[F.get("_fields", place(name)).alias(name) for name in spec.raw_columns],
    )


def delivery_report(lines: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """One row per delivered file: its lines, its header's faults, and what is usable of an accepted one.

    ``bad_lines`` have another number of fields than the header. A file
    without a header line misses all columns, and all its lines are bad.
    """
    headers, width = read_headers(lines, spec)
    data = read_by_header(lines, spec, (headers, width))
    # a file's raw columns are typed as in cleaning, next to the columns that say which file it is
    typed = conform(data, spec, keep=("file_name", "bad", "accepted"))
    valid = valid_row(spec) & F.col("accepted")
    sums = typed.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if("bad").alias("bad_lines"),
        F.count_if(valid).alias("valid_rows"),
        exact_sum(F.when(valid, F.col(spec.money_column))).alias("total_drug_cost"),
    )
    every = F.array_sort(F.array(*map(F.lit, spec.raw_columns)))
    accepted = F.coalesce("accepted", F.lit(False))
    known = lambda column, otherwise: F.when(accepted, F.coalesce(column, F.lit(otherwise))).alias(column)
    return sums.join(headers, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        F.coalesce("missing", every).alias("missing"),
        F.coalesce("extra", F.array().cast("array<string>")).alias("extra"),
        accepted.alias("accepted"),
        known("valid_rows", 0),
        known("total_drug_cost", 0.0),
    )
