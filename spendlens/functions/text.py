"""Normalisation of free text so equal names compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII white space (space, and tab to carriage return), unless it is one space. Matches only what has
# to change, so most values are searched once and kept as they are.
UNEVEN_SPACE = "[\\t-\\r ](?:[\\t-\\r ]+|(?<! ))"


def squash_text(column: Column | str, upper: bool = False) -> Column:
    """Collapse white-space runs to one space, trim, and turn empty into null.

    Collapsing runs before trimming means a leading tab cannot survive as a
    space. No-break spaces and accented letters are left as they are.
    """
    col = F.col(column) if isinstance(column, str) else column
    single = F.regexp_replace(col, UNEVEN_SPACE, " ")
    text = F.nullif(F.trim(single), F.lit(""))
    return F.upper(text) if upper else text
