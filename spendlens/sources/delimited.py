"""Delimited text: headed CSV files, or CSV lines already held in a table.

Values stay text exactly as delivered: no trimming, case change or type
inference. Quoted fields lose their quotes, doubled quotes become one, and
an empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.profile import PRESCRIBER_FEED, FeedSpec

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV file(s) with every column as text, names lower-cased."""
    df = spark.read.options(header="true", inferSchema="false", **CSV_OPTIONS).csv(path)
    return df.toDF(*[c.lower() for c in df.columns])


def text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def parse_csv_lines(
    lines: DataFrame,
    columns: Sequence[str] = PRESCRIBER_FEED.raw_columns,
    line_column: str = "line",
    keep: Sequence[str] = ("file_name", "line_no"),
    header_line: int = 1,
    line_no_column: str = "line_no",
) -> DataFrame:
    """Parse CSV text lines into one text record per data line.

    ``lines`` holds one line per row with its file name and line number; the
    header line of each file yields no row. Fields split at commas outside
    double quotes; a short line gets nulls for missing fields and extra
    fields are dropped. Runs as one projection over the lines, so it scales
    with the number of lines and never gathers a file in one place.
    """
    data = lines.where(F.col(line_no_column) != header_line)
    parsed = F.from_csv(F.col(line_column), text_schema(columns), CSV_OPTIONS)
    return data.select(*keep, parsed.alias("_r")).select(*keep, *[F.col(f"_r.`{c}`").alias(c) for c in columns])
