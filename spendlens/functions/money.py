"""Order-independent sums of money held as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def exact_sum(column: Column | str) -> Column:
    """Sum a money column exactly where all its values are whole cents, as a double.

    Summing doubles gives results that depend on the order partial sums are
    merged in, which varies with partitioning. Summing cents in a wide
    decimal is exact and repeatable. A group with any other value (a fraction
    of a cent, or junk such as ``1e40``) gets a plain double sum, so no
    decimal that was delivered is lost.
    """
    col = F.col(column) if isinstance(column, str) else column
    cents = col.try_cast(CENTS)
    exact = F.try_sum(cents)
    fits = (F.count(col) == F.count_if(cents.cast("double") == col)) & exact.isNotNull()
    return F.when(F.count(col) == 0, F.lit(None).cast("double")).when(
        fits, exact.cast("double")
    ).otherwise(F.sum(col))
