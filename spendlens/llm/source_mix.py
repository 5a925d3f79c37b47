"""Mixing sources to target weights by repeating and sampling whole documents.

Each source gets a target in words. Documents of a source whose target is
r times its size appear floor(r) times for certain; the rest of the target is
drawn by Pareto order sampling: documents are ranked by their random odds
divided by their inclusion odds, and the first ones are taken until their
words fill what is left. Inclusion odds grow with the square root of a
document's size, so long documents, whose contexts are worth more, are
likelier to get another copy. The random number comes from key and text, so a
rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
CELLS = 1 << 12
MOST_SOURCES = 100_000  # figures of so many sources are sent to every task, and joined by source beyond


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with a target for each.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight. A target stops at ``most`` times its source's
    size, and what is over goes to the others by weight: with sources ordered
    by the level at which they fill up, running sums give the common level at
    which all targets add up to the total.
    """
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") % len(weights) + 1)
    turn = sizes.withColumn("_turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).withColumn("_w", share)
    full = F.col("source_size") * most
    before = Window.orderBy(F.col("_full_at"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    levels = (
        turn.withColumn("_full_at", full / F.col("_w"))
        .withColumn("_left", F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0)))
        .withColumn("_open", F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(every)
    target = F.least(full.cast("double"), F.coalesce(level["_level"], F.lit(float("inf"))) * F.col("_w"))
    return levels.withColumn("target", target).select(*sizes.columns, "target")


def inclusion_rank(size: Column, u: Column) -> Column:
    """A document's place in its source's order, in (0, 1): random odds over inclusion odds.

    Reads the source's n (documents with words), source_size and rest (the
    share still to draw) beside it.
    """
    relative = F.sqrt(F.greatest(size, F.lit(1)) * F.greatest("n", F.lit(1)) / F.greatest("source_size", F.lit(1)))
    odds = u / (1 - u) * (1 - F.col("rest")) / F.nullif(F.col("rest"), F.lit(0.0)) / relative
    return odds / (1 + odds)


def _with_source(df: DataFrame, of_source: DataFrame, few: bool) -> DataFrame:
    """Each row with what ``of_source`` says of its source; null is a source. With ``few`` sources, no row moves."""
    of_source = F.broadcast(of_source) if few else of_source
    return df.join(of_source.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")


def _decided(docs: DataFrame, text: str, key: str, source: str, weights: Sequence[float], most: int, seed: int) -> DataFrame:
    """(row, size, source_size, target, copies) for every row of ``docs``.

    Sizes and random numbers alone show where each source's sample ends. Each
    row is then decided by itself, whatever its key.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    of_row = lambda c: F.col("row")[c]
    packed = packed.select(
        "row",
        of_row(source).alias("source"),
        F.coalesce(F.regexp_count(of_row(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), of_row(key), of_row(text)), 11) + 0.5) / float(1 << 53)).alias("u"),
    )
    rows = packed.select("source", "size", "u").persist(StorageLevel.DISK_ONLY)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sizes, weights, most).withColumn("sure", F.floor(ratio)).withColumn("rest", ratio - F.col("sure"))

    few = sizes.limit(MOST_SOURCES + 1).count() <= MOST_SOURCES
    ranked = _with_source(rows, plan, few).where("rest > 0").select(
        "source", "size", inclusion_rank(F.col("size"), F.col("u")).alias("rank"), (F.col("rest") * F.col("source_size")).alias("want")
    )
    ranked = ranked.withColumn("cell", F.floor(F.col("rank") * CELLS))
    cells = ranked.groupBy("source", "cell").agg(F.sum("size").alias("words"), F.first("want").alias("want"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    last = cells.withColumn("upto", upto).where("upto >= want AND upto - words < want")
    last = last.select("source", F.col("cell").alias("last"), (F.col("want") - F.col("upto") + F.col("words")).alias("room"))
    # only the cell where the target is reached needs an exact order
    order = Window.partitionBy("source").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = _with_source(ranked, last, few).where("cell = last").withColumn("filled", F.sum("size").over(order))
    edge = edge.where(F.col("filled") - F.col("size") / 2 <= F.col("room")).groupBy("source").agg(F.max(F.struct("rank", "size")).alias("end"))

    ended = _with_source(_with_source(plan, last.drop("room"), few), edge, few)
    own = inclusion_rank(F.col("size"), F.col("u"))
    drawn = (F.floor(own * CELLS) < F.col("last")) | (F.struct(own.alias("rank"), F.col("size")) <= F.col("end"))
    copies = F.col("sure") + F.coalesce(drawn, F.lit(False)).cast("long")
    return _with_source(packed, ended, few).select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 7,
) -> DataFrame:
    """(``key``, size, source_size, target, taken, copies) for every row of ``docs``.

    ``size`` is the text's number of words (null: 0), ``copies`` how often the
    mix takes the document and ``taken`` the words this gives. Each source's
    taken words differ from its target by less than one document. Null is a
    source of its own. Rows equal in key, text and source are all taken equally
    often, which can miss the target by all of them; null keys are keys like
    others. Other columns are ignored, and an empty table gives an empty table.
    """
    decided = _decided(docs.select(*dict.fromkeys([key, text, source])), text, key, source, weights, most, seed)
    return decided.select(
        F.col("row")[key].alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mixed_documents(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 7,
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it."""
    decided = _decided(docs, text, key, source, weights, most, seed).where("copies > 0")
    return decided.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
