"""Document quality learned from preferences between pairs of documents.

In the Bradley-Terry model each document has a strength, and the better one of
a pair is preferred with probability ``1 / (1 + exp(weaker - stronger))``.
Strength is a weighted sum of measures of the text, so the weights come from a
logistic loss on the differences between the measures of preferred and other
documents. A quantile of the labelled documents' strengths then separates good
from bad: as many lie below it as are labelled bad.

All labelled documents are learned from. They are dealt into parts that fit one
task; each part learns weights from pairs of its own documents, and the model
takes their mean. The quantile is exact and that of all labelled documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import exchange as ex
from spendlens.llm.words import words_of
from spendlens.operators.ranking import kth_by_histograms

PART = 50_000  # labelled documents that one task learns from
RARE = 20  # at least one in so many documents of a part has the rarer label, if need be by copies in several parts
PARTNERS = 8  # pairs per labelled document
PENALTY = 1e-3  # on squared weights, which keeps them finite where measures separate the labels fully
NEAR = 4  # a word counts as repeated if it is among so many words before it

_BYTE = np.arange(256)
_IN = lambda characters: np.isin(_BYTE, list(characters.encode())).astype(np.uint8)
CAPITALS = _IN("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
CLASSES = {
    "capitals": CAPITALS,
    "digits": _IN("0123456789"),
    "calls": _IN("!?"),
    "stops": _IN(".,;:"),
    "symbols": _IN("#$%&*+/<=>@[\\]^_`{|}~"),
    "line_ends": _IN("\n"),
}
MEASURES = ("log_words", "word_length", "repeats", *CLASSES)


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of MEASURES per text: logarithms of sizes, and square roots of shares, which tell small ones apart."""
    words = words_of(column)
    begins, ends = words.offsets[:-1], words.offsets[1:]
    rows, some = len(begins), ends > begins

    def per_text(values: np.ndarray) -> np.ndarray:
        out = np.zeros(rows)
        if some.any():
            out[some] = np.add.reduceat(values, begins[some], dtype=np.int64)
        return out

    n_words = np.bincount(words.row, minlength=rows)
    n_bytes = np.bincount(words.row, weights=words.end - words.start, minlength=rows)
    repeated = np.zeros(len(words.hash), bool)
    for back in range(1, NEAR + 1):
        repeated[back:] |= (words.hash[back:] == words.hash[:-back]) & (words.row[back:] == words.row[:-back])
    repeats = np.bincount(words.row, weights=repeated, minlength=rows)
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1))
    shares = [share(per_text(of[words.data]), ends - begins) for of in CLASSES.values()]
    return np.stack([np.log10(1 + n_words), np.log10(1 + n_bytes / np.maximum(n_words, 1)), share(repeats, n_words), *shares], axis=1)


def preference_weights(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weights under which each row of ``better`` is likeliest preferred to the same row of ``worse``; Newton's method."""
    x = better - worse
    weights = np.zeros(x.shape[1])
    loss = lambda w: np.logaddexp(0, -x @ w).mean() + PENALTY * (w @ w) / 2
    for _ in range(100):
        doubt = 1 / (1 + np.exp(np.minimum(x @ weights, 500)))
        slope = PENALTY * weights - x.T @ doubt / len(x)
        bend = (x * (doubt * (1 - doubt))[:, None]).T @ x / len(x) + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        now = loss(weights)
        while loss(weights - step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_strength(measures: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the measures and the strength at which good documents begin."""
    n_bad = int(np.count_nonzero(~good))
    if n_bad in (0, len(good)):  # no preference to learn: all documents are alike
        return np.zeros(measures.shape[1]), 0.0 if len(good) == 0 else math.inf if n_bad else -math.inf
    spread = measures.std(axis=0)
    spread[spread == 0] = np.inf
    scaled = measures / spread
    draw = np.random.default_rng(1)
    n = PARTNERS * len(good)
    pick = lambda rows: rows[np.concatenate([np.arange(len(rows)), draw.integers(0, len(rows), n)])[:n]]
    weights = preference_weights(pick(scaled[good]), pick(scaled[~good])) / spread
    strengths = np.sort(measures @ weights)
    return weights, float(strengths[n_bad - 1 : n_bad + 1].mean())


def strength(weights: np.ndarray) -> Column:
    return sum((F.element_at("measures", i + 1) * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def learn_strength(labelled: DataFrame, per_part: int = PART) -> tuple[np.ndarray, float]:
    """As ``fit_strength``, from all rows (k, good, measures) of a table of any size, which is read several times."""
    sizes = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    n_bad, n = sizes.get(False, 0), sum(sizes.values())
    parts = max(1, math.ceil(n / per_part))
    copies = {good: min(parts, math.ceil(n / RARE / size)) for good, size in sizes.items()}

    def fit(part: pa.Table) -> pa.Table:
        part = part.sort_by("k")
        measures = part.column("measures").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
        weights, begin = fit_strength(measures, part.column("good").to_numpy().astype(bool))
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.float64())), "begin": [begin]})

    turns = F.when(F.col("good"), copies.get(True, 1)).otherwise(copies.get(False, 1))
    dealt = labelled.select("*", F.explode(F.sequence(F.lit(1), turns)).alias("turn"))
    dealt = dealt.withColumn("part", F.pmod(F.pmod(F.xxhash64("k"), F.lit(parts)) + F.col("turn"), F.lit(parts)))
    fits = dealt.groupBy("part").applyInArrow(fit, "weights array<double>, begin double").orderBy("weights").collect()
    if len(fits) < 2 or n_bad in (0, n):
        return (np.array(fits[0]["weights"]), fits[0]["begin"]) if fits else fit_strength(np.zeros((0, len(MEASURES))), np.zeros(0, bool))
    weights = np.mean([f["weights"] for f in fits], axis=0)
    strengths = labelled.select(F.lit(0).alias("all"), strength(weights).alias("s")).persist(StorageLevel.DISK_ONLY)
    last = kth_by_histograms(strengths, "s", lambda _: F.lit(n_bad), "all").first()["kth"]
    upto, above = strengths.agg(F.count_if(F.col("s") <= last), F.min(F.when(F.col("s") > last, F.col("s")))).first()
    strengths.unpersist()
    return weights, last if upto > n_bad else (last + above) / 2


def preference_scores(
    docs: DataFrame,
    labels: DataFrame,
    train: Column,
    cut: float = 0.7,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    per_part: int = PART,
) -> DataFrame:
    """(``key``, held_out, score, predicted) for every row of ``docs``.

    Learns from all rows of ``labels`` (``key``, ``label`` 1 or 0) whose document
    is in ``train``, in parts of about ``per_part``.
    ``score`` (0 to 1) grows with the document's strength and is ``cut`` where
    good documents begin; ``predicted`` is 1 from there on. Null, empty and
    blank texts are measured as texts without words. Null labels and keys are
    not learned from, and null in ``train`` counts as false. If all labels
    are equal, all documents get that label, and without labels all score
    ``cut``. Repeated rows count as often as they occur; other columns are
    ignored; an empty table gives an empty table.
    """

    def measure(batches):
        for batch in batches:
            for part in ex.slices(batch, "t"):
                values = pa.array(text_measures(part.column("t")).reshape(-1))
                lists = pa.FixedSizeListArray.from_arrays(values, len(MEASURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("k"), part.column("held_out"), lists], ["k", "held_out", "measures"])
                ex.give_back()

    rows = docs.select(F.col(key).alias("k"), (~F.coalesce(train, F.lit(False))).alias("held_out"), F.col(text).alias("t"))
    kind = docs.schema[key].dataType.simpleString()
    measured = ex.in_small_batches(rows).mapInArrow(measure, f"k {kind}, held_out boolean, measures array<double>")
    measured = measured.persist(StorageLevel.DISK_ONLY)
    marks = labels.select(F.col(key).alias("k"), (F.col(label) == 1).alias("good")).where("good IS NOT NULL")
    labelled = measured.where("NOT held_out").join(marks, "k").select("k", "good", "measures").persist(StorageLevel.DISK_ONLY)
    weights, begin = learn_strength(labelled, per_part)
    labelled.unpersist()
    above = strength(weights) - F.lit(begin)
    score = 1 / (1 + F.exp(-above) * ((1 - cut) / cut))
    return measured.select(F.col("k").alias(key), "held_out", score.alias("score"), (score >= cut).cast("int").alias("predicted"))
