"""Drug names that may be misspellings of one another.

Two names at most two edits apart become equal once up to two characters are
left out of each. Names therefore meet on what is left, and only those that
meet are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.operators.rollup import brand_flag
from spendlens.profile import PRESCRIBER_FEED, FeedSpec

MOST_EDITS = 2


def shortened(name: Column) -> Column:
    """Hashes of the name and of what is left of it without any one or two characters, each once."""
    without = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    # from each place, one character is left out there or further on, so no pair comes twice
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    once = F.transform(places, lambda i: without(name, i))
    rest = lambda i: F.filter(places, lambda j: (j >= i) & (j < F.length(name)))
    twice = F.flatten(F.transform(places, lambda i: F.transform(rest(i), lambda j: without(without(name, i), j))))
    return F.array_distinct(F.transform(F.concat(F.array(name), once, twice), lambda x: F.xxhash64(x)))


def similar_names(names: DataFrame, name: str = "name") -> DataFrame:
    """(a, b, distance): all pairs a < b of different names at most MOST_EDITS insertions, deletions or replacements apart."""
    own = names.where(F.col(name).isNotNull()).select(F.col(name).alias("a")).distinct()
    left = own.select("a", F.explode(shortened(F.col("a"))).alias("_left"))
    pairs = left.join(left.withColumnRenamed("a", "b"), "_left").where("a < b").select("a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", MOST_EDITS)).where("distance > 0")


def misspelt_names(silver: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Pairs of similar brand or generic names, the rarer one first, with the rows that hold each.

    ``disguised_cost`` is what was spent on rows that count as brand only
    because their two names are this pair: a generic with a slip in one name.
    """
    brand, generic = F.col(spec.brand_column), F.col(spec.item_column)
    held = silver.select(F.explode(F.array_distinct(F.array(brand, generic))).alias("name"))
    rows = held.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("rows"))
    count_of = lambda c: rows.select(F.col("name").alias(c), F.col("rows").alias(f"rows_{c}"))
    cost = silver.where(brand_flag(spec)).groupBy(F.least(brand, generic).alias("a"), F.greatest(brand, generic).alias("b"))
    cost = cost.agg(exact_sum(spec.money_column).alias("disguised_cost"))
    pairs = similar_names(rows).join(count_of("a"), "a").join(count_of("b"), "b").join(cost, ["a", "b"], "left")
    first = F.col("rows_a") <= F.col("rows_b")  # a is the smaller name
    pick = lambda x, y, alias: F.when(first, F.col(x)).otherwise(F.col(y)).alias(alias)
    return pairs.select(
        pick("a", "b", "name"),
        pick("b", "a", "similar_name"),
        "distance",
        pick("rows_a", "rows_b", "rows"),
        pick("rows_b", "rows_a", "similar_rows"),
        F.coalesce("disguised_cost", F.lit(0.0)).alias("disguised_cost"),
    )
