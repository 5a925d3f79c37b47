"""Exact similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their sets of 5-word
shingles is 0.75 or more. If two sets are that similar, then under any fixed
order of all shingles their first quarters share one. Three orders are used
here: rarest first (the number of distinct texts holding each shingle is
counted over all documents), and by ascending and by descending hash, both
after the shingles that only one text holds. A pair is compared only if it
passes under every order. A shingle that no other
text holds can't be shared, so a document with more than a quarter of such
shingles drops out before any pair is formed.

Groups of near copies are not expanded into pairs. Each member is first
compared with the smallest member that shares a prefix shingle; only documents
still in different components are then compared pairwise, so no link that
would join two components is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import exchange as ex
from spendlens.llm.components import connected_components
from spendlens.llm.words import U64, mix, shingles_of, words_of

_LOW = U64(0xFFFF)  # shingles are counted by their upper 48 bits; counts can only come out too high


def _distinct_texts(rows: pa.RecordBatch, size: int):
    """Set size of every row, the row that stands for each row's set, and those rows' sets."""
    keys, row = shingles_of(words_of(rows.column(1)), size)
    bounds = np.searchsorted(row, np.arange(rows.num_rows + 1))
    ids = rows.column(0).to_pylist()
    n = np.zeros(rows.num_rows, np.int64)
    stands = np.arange(rows.num_rows)
    first: dict[bytes, int] = {}
    sets: dict[int, np.ndarray] = {}
    order = sorted((i for i in range(rows.num_rows)), key=lambda i: (ids[i] is None, ids[i]))
    for i in order:
        if bounds[i] == bounds[i + 1]:
            continue
        own = np.unique(keys[bounds[i] : bounds[i + 1]])
        n[i] = len(own)
        if ids[i] is None:
            continue
        stands[i] = first.setdefault(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), i)
        if stands[i] == i:
            sets[i] = own
    return ids, n, stands, sets


def _count_keys(sets: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    every = np.concatenate([*sets.values()]) if sets else np.zeros(0, U64)
    keys, inverse, counts = np.unique(every & ~_LOW, return_inverse=True, return_counts=True)
    return keys, inverse, counts.astype(np.uint32)


def _prefixes(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """Per document: set size, standing document, and the shingles it shares with others, rarest first.

    The first ``reach`` of the shared shingles, under any order, are the prefix under that order.
    """
    rows = docs.select(F.col(key).cast("long"), text)
    blocks = ex.to_blocks(rows, text, keep=False)

    def request(packed):
        _, _, _, sets = _distinct_texts(ex.unpack_rows(packed), size)
        keys, _, counts = _count_keys(sets)
        return keys, counts

    totals = ex.totals_by_key(blocks, request, np.uint32, lambda v, starts: np.add.reduceat(v, starts, dtype=np.uint32), texts=(rows, text))

    def prefixes(batches):
        for batch in batches:
            for packed, answer in zip(batch.column("rows"), batch.column("totals")):
                ids, n, stands, sets = _distinct_texts(ex.unpack_rows(packed.as_py()), size)
                _, inverse, _ = _count_keys(sets)
                held = ex.answer_array(ex.read(answer), np.uint32)[0][inverse] if sets else None
                shared, at = [None] * len(ids), 0
                lone, reaches = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int32)
                for i, own in sets.items():
                    df = held[at : at + len(own)]
                    at += len(own)
                    lone[i] = np.count_nonzero(df == 1)
                    reach = len(own) - (3 * len(own) + 3) // 4 + 1 - lone[i]
                    if reach <= 0:
                        continue
                    own, df = own[df > 1], df[df > 1]
                    reaches[i] = reach
                    shared[i] = own[np.lexsort((mix(own), df))].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(n),
                        pa.array([ids[i] for i in stands], pa.int64()),
                        pa.array(lone),
                        pa.array(reaches),
                        pa.array(shared, pa.list_(pa.int64())),
                    ],
                    ["doc", "n", "stands", "lone", "reach", "shared"],
                )

    return ex.with_answers(blocks, totals, "totals").mapInArrow(
        prefixes, "doc long, n long, stands long, lone long, reach int, shared array<long>"
    )


def _can_link(n1: Column, at1: Column, n2: Column, at2: Column) -> Column:
    """Whether sets of these sizes can be similar enough if their first common shingle is at these places."""
    needed = 3 * (n1 + n2)
    return (7 * (n1 - at1) >= needed) & (7 * (n2 - at2) >= needed)


def _compared(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those pairs (a, b) that pass under the other orders and whose similarity is 0.75 or more."""
    side = lambda x: rows.where("shared IS NOT NULL").select(*(F.col(c).alias(f"{c}_{x}") for c in ("doc", "n", "reach", "shared")))
    both = pairs.join(side("b"), F.col("b") == F.col("doc_b")).join(side("a"), F.col("a") == F.col("doc_a"))
    for ascending in (True, False):
        prefix = lambda x: F.slice(F.sort_array(f"shared_{x}", ascending), 1, F.col(f"reach_{x}"))
        both = both.where(F.arrays_overlap(prefix("a"), prefix("b")))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where(100 * common >= 75 * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _step(n: Column) -> Column:
    """Set sizes in steps of a tenth."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.1))).cast("int")


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5) -> DataFrame:
    """(``key``, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest document reachable over links, the
    document itself included. Words are compared without regard to A-Z case.
    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; null, empty and blank texts have none and link with nothing.
    Rows with a null key keep their set size and have no component. Rows that
    share a key count as one document. Other columns are ignored, and an
    empty table gives an empty table.
    """
    rows = _prefixes(docs, text, key, size).repartition(ex.partitions_of(docs), "doc").persist(StorageLevel.DISK_ONLY)
    places = (
        rows.where("shared IS NOT NULL")
        .select("doc", "n", "lone", F.posexplode(F.slice("shared", 1, F.col("reach"))).alias("i", "token"))
        .select("token", "doc", "n", (F.col("lone") + F.col("i")).alias("at"))
    )
    least = places.groupBy("token").agg(F.min(F.struct("doc", "n", "at")).alias("m"), F.count("*").alias("c")).where("c > 1")
    near = places.join(least.select("token", "m"), "token").where("doc <> m.doc")
    near = near.where(_can_link(F.col("n"), F.col("at"), F.col("m.n"), F.col("m.at")))
    tried = near.select(F.col("m.doc").alias("a"), F.col("doc").alias("b")).distinct().persist(StorageLevel.DISK_ONLY)
    links = _compared(tried, rows).persist(StorageLevel.DISK_ONLY)
    found = connected_components(links).withColumnRenamed("id", "doc")

    # what is still apart: every pair across components that shares a prefix shingle
    own = places.join(found, "doc", "left").withColumn("part", F.coalesce("component", "doc")).drop("component")
    mixed = own.groupBy("token").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("token")
    own = own.join(mixed, "token", "left_semi").persist(StorageLevel.DISK_ONLY)
    most = F.least(F.col("n"), F.floor((4 * F.col("n") - 7 * F.col("at")) / 3))
    least = F.ceil(F.col("n") * 3 / 4)
    larger = own.where(most >= least).withColumn("step", F.explode(F.sequence(_step(least), _step(most))))
    smaller = own.select("token", _step(F.col("n")).alias("step"), *(F.col(c).alias(f"{c}2") for c in ("doc", "n", "at", "part")))
    apart = larger.join(smaller, ["token", "step"]).where("part <> part2 AND (n > n2 OR n = n2 AND doc > doc2)")
    apart = apart.where(_can_link(F.col("n"), F.col("at"), F.col("n2"), F.col("at2")))
    apart = apart.select(F.least("doc", "doc2").alias("a"), F.greatest("doc", "doc2").alias("b")).distinct()
    rest = _compared(apart.join(tried, ["a", "b"], "left_anti"), rows)
    parts = connected_components(links.unionByName(rest))
    return (
        rows.select("doc", "n", "stands")
        .join(parts.withColumnRenamed("id", "stands"), "stands", "left")
        .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "stands").alias("component_id"))
    )
