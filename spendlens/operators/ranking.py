"""Exact order statistics without funnelling a group into one task.

``kth_by_histograms`` serves a handful of groups, such as years, whatever their
size: it counts each group's values in a few thousand ranges, takes the range
that holds rank k, and divides that one again until a single value is left. No
row is ever shuffled, only counts per range.

``median_by_group`` serves any number of groups, at best many small ones: values
fall into ranges that don't depend on the data, the range holding the median
is found from counts, and only the distinct values in it are put in order.

``kth_smallest`` serves any number of groups too, and any rank. It finds the exact k-th smallest value of every group in three
distributed passes. A quantile sketch (``percentile_approx`` on a fixed grid
of percentages) brackets rank k between two observed values whose ranks are
guaranteed to straddle k; a second sketch over the rows inside that bracket
narrows it again. Rows below the bracket are only counted, and only the few
distinct values inside the final bracket are ordered, one window partition
per group: about ``(3 / GRID) ** 2`` of a group's rows. Ties collapse into
one candidate, so a value repeated by a third of the rows costs nothing
extra. For groups smaller than the sketch accuracy the sketch is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID = 1000
ACCURACY = 100_000
RANGES = 1 << 12  # per group and pass of ``kth_by_histograms``
SALTS = 32  # tasks that share a group's rows when its stats are joined to them


def salt_of(df: DataFrame) -> Column:
    """A row's share of its group, from all its columns, so that equal values spread too."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int").alias("_salt")


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group stats to rows with a ``_salt``: a salted key join, or a one-row broadcast."""
    if by:
        copies = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        return df.join(copies, on=[*by, "_salt"], how="inner")
    # A global aggregate always yields exactly one row, so broadcasting it is safe.
    return df.join(F.broadcast(stats), how="inner")


def _bracket(q: Column, k: Column, n: Column, grid: int) -> tuple[Column, Column]:
    """Observed values of the sketch grid whose ranks are sure to straddle rank k of n."""
    pos = F.try_divide(k * F.lit(grid), n)
    lo_idx = F.least(F.greatest(F.floor(pos) - 1, F.lit(0)), F.lit(grid)).cast("int")
    hi_idx = F.least(F.greatest(F.ceil(pos) + 1, F.lit(0)), F.lit(grid)).cast("int")
    return F.element_at(q, lo_idx + 1), F.element_at(q, hi_idx + 1)


def kth_smallest(
    df: DataFrame,
    value: str,
    rank: Callable[[Column], Column] | DataFrame,
    by: Sequence[str] = (),
    grid: int = GRID,
    accuracy: int = ACCURACY,
    levels: int = 2,
) -> DataFrame:
    """Exact k-th smallest non-null ``value`` per group of ``by``.

    ``rank`` is either a function of the group's non-null count giving k,
    or a DataFrame with the ``by`` columns and a column ``k``. Returns the
    ``by`` columns, ``n`` (non-null count), ``k`` and ``kth``; ``kth`` is
    null when k is outside 1..n. Groups without non-null values are absent.

    Two sketch passes narrow the bracket: the first over the group, the
    second (in the same aggregate that counts the rows below the first
    bracket) over the rows inside it. Only the distinct values inside the
    second bracket, about ``(3 / grid) ** 2`` of the group, are ordered.
    A caller that knows its groups are small (a few million rows) can pass
    ``levels=1`` and order the ``3 / grid`` share left by the first pass.
    """
    by = list(by)
    keys = [*by, "_n", "_k"]
    rows = df.where(F.col(value).isNotNull()).select(*by, value, *([salt_of(df)] if by else []))
    v = F.col(value)
    pcts = [i / grid for i in range(grid + 1)]
    stats = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, pcts, accuracy).alias("_q"),
    )
    if isinstance(rank, DataFrame):
        target = rank.select(*by, F.col("k").cast("bigint").alias("_k"))
        stats = stats.join(target, on=by, how="inner") if by else stats.join(F.broadcast(target), how="inner")
    else:
        stats = stats.withColumn("_k", rank(F.col("_n")).cast("bigint"))
    lo1, hi1 = _bracket(F.col("_q"), F.col("_k"), F.col("_n"), grid)
    if levels == 1:
        narrow = stats.select(*keys, lo1.alias("_lo"), hi1.alias("_hi"))
    else:
        first = stats.select(*keys, lo1.alias("_lo1"), hi1.alias("_hi1"))
        inside = (v >= F.col("_lo1")) & (v <= F.col("_hi1"))
        second = attach(rows, first, by).groupBy(*keys, "_lo1", "_hi1").agg(
            F.count_if(v < F.col("_lo1")).alias("_below1"),
            F.count_if(inside).alias("_n2"),
            F.percentile_approx(F.when(inside, v), pcts, accuracy).alias("_q2"),
        )
        lo2, hi2 = _bracket(F.col("_q2"), F.col("_k") - F.col("_below1"), F.col("_n2"), grid)
        narrow = second.select(*keys, lo2.alias("_lo"), hi2.alias("_hi"))
    joined = attach(rows, narrow, by)
    # Rows below the bracket keep a null candidate value and are only counted.
    tagged = joined.where(v <= F.col("_hi")).select(*keys, F.when(v >= F.col("_lo"), v).alias("_cv"))
    cand = tagged.groupBy(*keys, "_cv").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("_cv").asc_nulls_first())
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_cum", F.sum("_c").over(w))
    found = (
        cand.where(F.col("_cv").isNotNull() & (F.col("_cum") >= F.col("_k")))
        .groupBy(*keys)
        .agg(F.min("_cv").alias("_kth"))
    )
    out = stats.select(*keys).join(found, on=keys, how="left")
    in_range = (F.col("_k") >= 1) & (F.col("_k") <= F.col("_n"))
    kth = F.when(
        in_range & F.col("_kth").isNull(), F.raise_error(F.lit("order statistic fell outside its bracket"))
    ).when(in_range, F.col("_kth"))
    return out.select(*by, F.col("_n").alias("n"), F.col("_k").alias("k"), kth.alias("kth"))


def kth_by_histograms(df: DataFrame, value: str, rank: Callable[[Column], Column], by: str, ranges: int = RANGES) -> DataFrame:
    """Exact k-th smallest non-null ``value`` for each of a few groups.

    ``rank`` gives k from a group's non-null count. Returns ``by``, ``n``, ``k``
    and ``kth`` (null when k is outside 1..n) as a local table, which joins by
    broadcast. Groups without non-null values are absent, as is a null group.

    Runs one small job per pass over ``df``, so ``df`` should be cheap to read
    again. Dividing a range keeps the order of values, and each range reports
    the smallest and largest value it holds, so the next pass divides only
    what is there: cents in the billions take three passes. Each pass sends at
    most ``ranges`` counts per group and task.
    """
    spark, v = df.sparkSession, F.col(value).cast("double")
    rows = df.where(F.col(by).isNotNull() & F.col(value).isNotNull()).select(F.col(by).alias("_g"), v.alias("_v"))
    whole = rows.groupBy("_g").agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"))
    groups = whole.withColumn("k", rank(F.col("n")).cast("bigint")).collect()
    found = {g["_g"]: None for g in groups}
    kind = rows.schema["_g"].dataType.simpleString()
    left = [(g["_g"], g["low"], g["high"], g["k"]) for g in groups if 1 <= g["k"] <= g["n"]]
    while left:
        found |= {g: low for g, low, high, _ in left if low == high}
        left = [x for x in left if x[1] < x[2]]
        if not left:
            break
        bounds = F.broadcast(spark.createDataFrame(left, f"_g {kind}, _low double, _high double, _k bigint"))
        inside = rows.join(bounds, "_g").where(F.col("_v").between(F.col("_low"), F.col("_high")))
        # halves, as the width of the widest range would overflow
        place = (F.col("_v") / 2 - F.col("_low") / 2) / (F.col("_high") / 2 - F.col("_low") / 2)
        counts = inside.groupBy("_g", "_k", F.floor(place * ranges).alias("_r")).agg(
            F.count("*").alias("_c"), F.min("_v").alias("low"), F.max("_v").alias("high")
        )
        upto = F.sum("_c").over(Window.partitionBy("_g").orderBy("_r"))
        holding = counts.withColumn("_upto", upto).where("_upto >= _k AND _upto - _c < _k")
        left = [tuple(r) for r in holding.select("_g", "low", "high", F.col("_k") - F.col("_upto") + F.col("_c")).collect()]
    result = [(g["_g"], g["n"], g["k"], found[g["_g"]]) for g in groups]
    return spark.createDataFrame(result, f"`{by}` {kind}, n bigint, k bigint, kth double")


STEPS_PER_BINADE = 4096
_EXPONENT_OFFSET = 1100  # keeps binade exponents of any double non-negative


def order_bucket(value: Column) -> Column:
    """Monotone, data-independent bucket of a double: sign, binade, then step inside it."""
    mag = F.abs(value)
    exp = F.floor(F.log2(mag))
    inner = F.floor(mag * F.lit(STEPS_PER_BINADE) / F.pow(F.lit(2.0), exp)) + (exp + _EXPONENT_OFFSET - 1) * STEPS_PER_BINADE
    inner = inner.cast("bigint")
    return (
        F.when(value > 0, inner + 1)
        .when(value < 0, -inner - 1)
        .otherwise(F.lit(0).cast("bigint"))
    )


def median_by_group(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The ``by`` columns and ``median``: the ceil(n / 2)-th smallest of each group's n non-null values.

    Equal values count as often as they occur. Groups without non-null values
    and rows with a null in ``by`` are left out. Equal values collapse before
    the first shuffle, and no step puts a whole group in order: one sees a
    group's occupied ranges, a few thousand at most for values of similar
    size, the other the distinct values inside one range.
    """
    by = list(by)
    values = df.where(F.col(value).isNotNull()).dropna(subset=by).groupBy(*by, value).agg(F.count("*").alias("_c"))
    values = values.withColumn("_b", order_bucket(F.col(value)))
    whole = Window.partitionBy(*by)
    ranges = values.groupBy(*by, "_b").agg(F.sum("_c").alias("_in"))
    ranges = ranges.withColumn("_upto", F.sum("_in").over(whole.orderBy("_b"))).withColumn("_n", F.sum("_in").over(whole))
    middle = F.ceil(F.col("_n") / 2)
    holding = ranges.where((F.col("_upto") >= middle) & (F.col("_upto") - F.col("_in") < middle))
    holding = holding.select(*by, "_b", (middle - F.col("_upto") + F.col("_in")).alias("_k"))
    inside = values.join(holding, [*by, "_b"]).withColumn("_upto", F.sum("_c").over(whole.orderBy(value)))
    return inside.where("_upto >= _k AND _upto - _c < _k").select(*by, F.col(value).alias("median"))


def top_fraction_rank(fraction: str) -> Callable[[Column], Column]:
    """k = ceil((1 - fraction) * n), computed exactly in decimal."""
    keep = F.lit(1).cast("decimal(10,6)") - F.lit(fraction).cast("decimal(10,6)")
    return lambda n: F.ceil(keep * n.cast("decimal(20,0)"))


def top_count(fraction: str) -> Callable[[Column], Column]:
    """k = max(1, ceil(n * fraction)), computed exactly in decimal."""
    frac = F.lit(fraction).cast("decimal(10,6)")
    return lambda n: F.greatest(F.lit(1).cast("bigint"), F.ceil(frac * n.cast("decimal(20,0)")).cast("bigint"))


def flag_top(df: DataFrame, score: str, order: Column, fraction: str) -> DataFrame:
    """``df`` with ``flagged``: true for the k = max(1, ceil(n * fraction)) highest scores.

    Ties at the last place go to the smallest ``order``, a number unique to each
    row. The k-th score and the last tied row are found from counts, so nothing
    is sorted. Reads ``df`` several times; null scores are never flagged.
    """
    k_of = top_count(fraction)
    rows = df.select(F.lit(1).alias("_one"), F.col(score).alias("_s"), order.cast("double").alias("_id"))
    cut = kth_by_histograms(rows, "_s", lambda n: n - k_of(n) + 1, "_one").first()
    if cut is None:
        return df.withColumn("flagged", F.lit(False))
    room = cut["n"] - cut["k"] + 1 - rows.where(F.col("_s") > cut["kth"]).count()
    last = kth_by_histograms(rows.where(F.col("_s") == cut["kth"]), "_id", lambda n: F.lit(room), "_one").first()["kth"]
    first_ties = (F.col(score) == cut["kth"]) & (order.cast("double") <= last)
    return df.withColumn("flagged", F.coalesce((F.col(score) > cut["kth"]) | first_ties, F.lit(False)))
