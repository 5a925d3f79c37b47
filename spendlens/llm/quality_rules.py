"""Quality rules for text, as one table of thresholds applied by Spark expressions.

Every measure is a Spark SQL expression over the whole text, and the table of
thresholds is compiled into a single condition, so the rules run inside the
scan without user functions or a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was be are or an "
    "der die und das ist ein eine zu den von mit für auf dem nicht "
    "le la les de des et en un une que est pour du au pas "
    "el los las del y que es por con para su se no lo"
).split()

# Measure: smallest and largest value that passes; None leaves a side open.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_length": (2.0, 15.0),
    "symbols_per_word": (None, 0.3),
    "stop_word_share": (0.02, None),
    "dup_line_share": (None, 0.3),
}


def _repeated_window_words(words: str, windows: str) -> Column:
    """Words covered by 3-word windows that occur at least twice.

    Sorting the windows' hashes with their places puts equal windows side by
    side, so the cost grows with n log n for any text.
    """
    return F.expr(
        f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L
        ELSE aggregate(
            array(array_sort(transform({windows}, (h, i) -> struct(h, i)))), 0L,
            (n, w) -> n + size(array_distinct(flatten(transform(
                filter(w, (x, i) -> x.h <=> get(w, i - 1).h OR x.h <=> get(w, i + 1).h),
                x -> array(x.i, x.i + 1, x.i + 2)))))
        ) END"""
    )


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` (a few columns of it) plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stop_words."""
    own = F.coalesce(F.col(text), F.lit(""))
    stops = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    return (
        docs.withColumn("_words", F.array_remove(F.split(own, r"[\x20\x09-\x0D]+"), ""))
        .withColumn("_lines", F.filter(F.split(own, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(
            "_windows",
            F.expr(
                "CASE WHEN size(_words) < 3 THEN CAST(array() AS array<bigint>) ELSE "
                "transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"
            ),
        )
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(own, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_window_words("_words", "_windows").cast("long"),
                "n_stop_words": F.expr(f"size(filter(_words, w -> lower(w) IN ({stops})))").cast("long"),
                "n_lines": F.size("_lines").cast("long"),
            }
        )
        .drop("_words", "_lines", "_windows")
    )


def passes(thresholds: Mapping[str, tuple[float | None, float | None]] = THRESHOLDS) -> Column:
    """The table of thresholds as one condition over the measures."""
    words = F.greatest("n_words", F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
    }
    checks = [F.lit(True)]
    for name, (low, high) in thresholds.items():
        checks += [measures[name] >= low] * (low is not None) + [measures[name] <= high] * (high is not None)
    return reduce(lambda a, b: a & b, checks)


def quality_verdicts(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    thresholds: Mapping[str, tuple[float | None, float | None]] = THRESHOLDS,
) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    ``base_failed`` marks texts with fewer than 50 words or with more than
    half their words in repeated 3-word windows; ``kept`` is false for those
    and says for all others whether every threshold is met. A null text counts
    as empty, so it fails. Repeated rows get equal verdicts, other columns are
    ignored, and an empty table gives an empty table.
    """
    measured = with_measures(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        F.col("_key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes(thresholds)).alias("kept"),
    )
