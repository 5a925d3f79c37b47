"""How far each source's words differ from the rest of its language.

Each task folds whole documents into hash stripes: for every term, the number
of documents and the occurrences in each source. Stripes are sent on whenever
they hold many entries, and merged by term. A merged stripe then says by itself
what its term adds to the divergence of every pair of sources.

Shares are whole numbers of parts per billion and divergences whole numbers
too, so results don't depend on the order of addition.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm import exchange as ex

LEAST_DOCS = 3
TOP_TERMS = 200
ENTRIES = 1_000_000  # of a task's stripes before they are sent on; only affects memory
CELLS = 1 << 20  # counts of one language laid out at once
PARTS = 1000, 1000, 1000  # of a whole, multiplied: a billion

# ASCII letters in lower case; other ASCII characters end a term
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the stripes: (lang, source, term, occurrences, docs)."""

    def stripes() -> defaultdict[tuple[str, str], tuple[Counter, Counter]]:
        return defaultdict(lambda: (Counter(), Counter()))

    def sent(held) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in held.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([source] * n, pa.string()),
                    pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                    pa.array(np.fromiter(occurrences.values(), np.int64, n)),
                    pa.array(np.fromiter(docs.values(), np.int64, n)),  # terms entered both counters in the same order
                ],
                ["lang", "source", "term", "occurrences", "docs"],
            )

    held, size = stripes(), 0
    for batch in batches:
        for part in ex.slices(batch, "text"):
            texts = part.column("text").cast(pa.large_binary())
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                terms = text.as_py().translate(_LETTERS).split()
                occurrences, docs = held[lang, source]
                size -= len(docs)
                occurrences.update(terms)
                docs.update(dict.fromkeys(terms).keys())
                size += len(docs)
                if size > ENTRIES:
                    yield from sent(held)
                    held, size = stripes(), 0
    yield from sent(held)


def share(occurrences: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (occurrences + 1) / total), exact for totals up to 9 * 10^15."""
    left = occurrences + 1
    parts = np.zeros_like(left)
    for step in PARTS:
        parts = parts * step + left * step // total
        left = left * step % total
    return parts + 1


def _laid_out(batches: Iterator[pa.RecordBatch], groups: dict[str, tuple[list[str], np.ndarray]]):
    """Each language's terms with their occurrences by source, some rows at a time."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            sources, _ = groups[lang]
            for low in range(0, own.num_rows, step := max(1, CELLS // len(sources))):
                rows = own.slice(low, step)
                entries = rows.column("stripe").flatten()
                term = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("stripe")).to_numpy())
                source = pc.index_in(entries.field("source"), pa.array(sources, pa.string())).to_numpy()
                table = np.zeros((rows.num_rows, len(sources)), np.int64)
                table[term, source] = entries.field("occurrences").to_numpy()
                yield lang, rows.column("term"), table


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_docs: int = LEAST_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language, and by which terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; each
    language keeps those in at least ``least_docs`` of its documents. A term's
    share of a source is ``share`` of its occurrences there, with the source's
    kept occurrences and the number of kept terms as total. Between shares p
    and q lies the divergence ``floor((p - q)^2 / q)``. Rows of part 'pair' hold
    the sum over all kept terms against each other source; rows of part 'term'
    hold the ``top_terms`` that the source uses more than its language does.
    Ranks go by value, largest first, then by item.

    Null texts, languages and sources count as ''. Repeated rows count as often
    as they occur; other columns are ignored; an empty table gives an empty
    table. The driver holds one number per language and source, of which the
    result has a row for each pair.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    entries = ex.in_small_batches(rows).mapInArrow(_fold, "lang string, source string, term string, occurrences bigint, docs bigint")
    merged = (
        entries.repartition("lang", "term")  # serves both groupings
        .groupBy("lang", "term", "source")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "occurrences")).alias("stripe"))
        .where(F.col("docs") >= least_docs)
        .select("lang", "term", "stripe")
        .persist(StorageLevel.DISK_ONLY)
    )
    kept = merged.select("lang", F.explode("stripe").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.occurrences").alias("n"))
    groups = rows.select("lang", "source").distinct()
    terms = {r["lang"]: r["count"] for r in merged.groupBy("lang").count().collect()}
    sizes = defaultdict(dict)
    for r in groups.join(kept, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sizes[r.lang][r.source] = r.n or 0
    totals = {k: (list(v), np.array(list(v.values()), np.int64) + terms.get(k, 0)) for k, v in sizes.items()}

    def pairs(batches):
        for key, _, table in _laid_out(batches, totals):
            sources, total = totals[key]
            p = share(table, total)
            for i, one in enumerate(sources):
                value = ((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0)
                n = len(sources)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n, pa.string()), pa.array([one] * n, pa.string()), pa.array(sources, pa.string()), pa.array(value)],
                    ["lang", "source", "item", "value"],
                )

    def gains(batches):
        for key, names, table in _laid_out(batches, totals):
            sources, total = totals[key]
            everywhere = table.sum(axis=1)
            n_terms = terms[key]
            q = share(everywhere, int(total.sum()) - n_terms * (len(sources) - 1))[:, None]
            p = share(table, total)
            row, column = np.nonzero((table > 0) & (p > q))
            value = (p - q) ** 2 // q
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(row), pa.string()), pa.array(sources, pa.string()).take(pa.array(column)), names.take(pa.array(row)), pa.array(value[row, column])],
                ["lang", "source", "item", "value"],
            )

    shape = "lang string, source string, item string, value bigint"
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    sums = merged.mapInArrow(pairs, shape).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    every = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    every = every.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    top = ranked(merged.mapInArrow(gains, shape), "term").where(F.col("rank") <= top_terms)
    return ranked(every, "pair").unionByName(top)
