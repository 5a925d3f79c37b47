"""Parsing of numeric text as delivered: padded, with thousands commas, or junk.

Spark's own string casts are more lenient than the feed's rules (they trim
tabs and line breaks and accept ``NaN``, ``Infinity`` and ``1d``), so the
text is first checked against a strict number pattern and only then cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent, and nothing else.
NUMBER_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _numeric_text(column: Column | str) -> Column:
    """Outer spaces stripped and every comma deleted; null unless it is a number.

    A failed cast raises and catches an error inside Spark, which null avoids.
    """
    col = F.col(column) if isinstance(column, str) else column
    text = F.replace(F.trim(col), F.lit(","), F.lit(""))
    return F.when(text.rlike(NUMBER_PATTERN), text)


def parse_decimal(column: Column | str) -> Column:
    """Text to double; unparseable text, NaN and infinities become null."""
    value = _numeric_text(column).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def parse_whole(column: Column | str) -> Column:
    """Text to bigint, truncated toward zero; null outside the 64-bit range.

    Goes through a wide decimal rather than a double, so large counts keep every
    digit before truncation. There is no shortcut for plain whole numbers: with
    one, the method Spark generates for a whole row is too long for Java to compile.
    """
    return _numeric_text(column).try_cast("decimal(38,18)").try_cast("bigint")
