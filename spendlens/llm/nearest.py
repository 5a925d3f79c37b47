"""Nearest vectors by inner product through collision counting.

Vectors are projected on a set of directions, and each direction keeps its own
sorted array. A query opens a window around its own value in every array and
counts, for each vector, the arrays in which it falls inside. Vectors that
collide with the query in most arrays are measured exactly.

How wide windows begin is learned from a few queries that are compared with
all rows: wide enough for nearly all of their nearest vectors. The more rows
there are, the nearer these lie and the fewer other vectors windows let in.
A query whose windows hold too few vectors widens them step by step.

All rows are indexed, a block at a time. Within a block, vectors are scaled to
a largest length of 1 and get one more coordinate that fills them up to
length 1; the order by distance from a query is then the order by inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
COLLISIONS = 0.85  # share of the arrays in which a candidate must fall inside the window
SAMPLE = 64  # queries compared with all rows to learn how wide windows begin
CAUGHT = 0.97  # share of these queries' nearest vectors that the first windows must hold
WIDEN = 1.15
STEPS = 256  # places in a sorted array are kept to a 256th of its length, in one byte
BLOCK_ROWS = 8192


def _pack(ids: str, vectors: str, size: int):
    """Valid vectors of one length, packed: null, zero and non-finite ones are left out."""

    def run(batches):
        for batch in batches:
            lists = batch.column(vectors)
            number = batch.column(ids).to_numpy(zero_copy_only=False)
            lengths = np.array([len(x) if x.is_valid else 0 for x in lists])
            for length in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero((lengths == length) & batch.column(ids).is_valid().to_numpy(zero_copy_only=False))
                values = lists.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(at), length)
                good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
                own, values = number[at[good]].astype(np.int64), values[good]
                for low in range(0, len(own), size):
                    part = values[low : low + size]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(length)], pa.int32()), pa.array([own[low : low + size].tobytes()], pa.binary()), pa.array([part.tobytes()], pa.binary())],
                        ["length", "ids", "vectors"],
                    )

    return run


class Block:
    """Vectors with their places in one sorted array per direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.repeats = len(np.unique(ids)) < len(ids)
        n, d = vectors.shape
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.sqrt((scaled**2).sum(axis=1).max())
        filled = np.concatenate([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))[:, None]], axis=1)
        directions, _ = np.linalg.qr(np.random.default_rng(d).normal(size=(d + 1, min(PROJECTIONS, d + 1))))
        self.directions = directions * np.sqrt(d + 1)
        self.values = (filled @ self.directions).T.copy()
        self.needed = int(np.ceil(COLLISIONS * len(self.values)))

    def sort(self) -> None:
        """Build the sorted arrays and note each vector's place in them."""
        m, n = self.values.shape
        order = np.argsort(self.values, axis=1)
        self.sorted = np.take_along_axis(self.values, order, axis=1)
        self.place = np.empty((m, n), np.uint8)
        np.put_along_axis(self.place, order, (np.arange(n) * STEPS // n).astype(np.uint8)[None, :], axis=1)
        self.offset, self.inside = np.empty((m, n), np.uint8), np.empty((m, n), bool)

    def centres(self, queries: np.ndarray) -> np.ndarray:
        """Each query's own value in every array."""
        unit = queries / np.abs(queries).max(axis=1, keepdims=True)
        return (unit / np.sqrt((unit**2).sum(axis=1, keepdims=True))) @ self.directions[:-1]

    def windows(self, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """First place and number of further places of each window, rounded outwards; one row per query."""
        n = self.values.shape[1]
        low = np.stack([np.searchsorted(s, c - reach) for s, c in zip(self.sorted, centres.T)], axis=1)
        high = np.stack([np.searchsorted(s, c + reach, side="right") for s, c in zip(self.sorted, centres.T)], axis=1)
        first = np.minimum(low, n - 1) * STEPS // n
        last = np.maximum(high - 1, 0) * STEPS // n
        return first.astype(np.uint8), np.maximum(last - first, 0).astype(np.uint8)

    def colliding(self, first: np.ndarray, further: np.ndarray) -> np.ndarray:
        """Positions of the vectors that fall inside enough of one query's windows."""
        # unsigned: places before the window wrap around to large numbers
        np.subtract(self.place, first[:, None], out=self.offset)
        np.less_equal(self.offset, further[:, None], out=self.inside)
        return np.flatnonzero(self.inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= self.needed)

    def best(self, found: np.ndarray, number: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the k nearest in ``found``, ties to the smaller id."""
        near = self.vectors[found]
        rough = near @ query
        if len(found) > k + 1 and not self.repeats:
            edge = np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1]
            kept = rough >= edge - 1e-9 * max(1.0, abs(edge))
            found, near = found[kept], near[kept]
        score = (near * query).sum(axis=1)
        order = np.lexsort((self.ids[found], -score))
        order = order[self.ids[found[order]] != number]
        if self.repeats:
            order = order[np.sort(np.unique(self.ids[found[order]], return_index=True)[1])]
        return found[order[:k]], score[order[:k]]

    def nearest(self, numbers: np.ndarray, queries: np.ndarray, k: int, reach: float, least: int):
        """For each query, the k nearest of at least ``least`` vectors that collide with it."""
        centres = self.centres(queries)
        first, further = self.windows(centres, reach)
        for i, (number, query) in enumerate(zip(numbers, queries)):
            found, wider = self.colliding(first[i], further[i]), reach
            while len(found) < least:
                wider *= WIDEN
                low, more = self.windows(centres[i : i + 1], wider)
                found = self.colliding(low[0], more[0])
            yield self.best(found, number, query, k)

    def reaches(self, numbers: np.ndarray, queries: np.ndarray, k: int):
        """For each query, its k nearest of all vectors and how wide windows must be to find each."""
        everything = np.arange(len(self.ids))
        for number, query, centre in zip(numbers, queries, self.centres(queries)):
            found, score = self.best(everything, number, query, k)
            apart = np.abs(self.values[:, found] - centre[:, None])
            yield found, score, np.partition(apart, self.needed - 1, axis=0)[self.needed - 1]


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors).reshape(len(numbers), -1)


def _first_reach(blocks: DataFrame, asked: DataFrame, k: int) -> dict[int, float]:
    """By length of vector, how wide windows begin, learned from SAMPLE queries and all rows."""
    sample = asked.orderBy(F.xxhash64("k"), "k").limit(SAMPLE).coalesce(1).mapInArrow(_pack("k", "v", SAMPLE), blocks.schema)
    queries: dict[int, list] = {}
    for r in sample.collect():
        queries.setdefault(r["length"], []).append(_unpack(r["ids"], r["vectors"]))

    def measure(batches):
        for batch in batches:
            for r in batch.to_pylist():
                block = Block(*_unpack(r["ids"], r["vectors"])) if r["length"] in queries else None
                for numbers, vectors in queries.get(r["length"], ()):
                    for number, (found, score, reach) in zip(numbers, block.reaches(numbers, vectors, k)):
                        yield pa.RecordBatch.from_pydict(
                            {"length": pa.array([r["length"]] * len(found), pa.int32()), "query_id": pa.array([number] * len(found), pa.int64()), "score": score, "reach": reach}
                        )

    near = blocks.mapInArrow(measure, "length int, query_id long, score double, reach double")
    order = Window.partitionBy("length", "query_id").orderBy(F.desc("score"), "reach")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    learned = near.groupBy("length").agg(F.percentile("reach", F.lit(CAUGHT)).alias("reach"))
    return {r["length"]: r["reach"] * (1 + 1e-9) + 1e-9 for r in learned.collect()}


def nearest_vectors(
    table: DataFrame, queries: Column, k: int = 20, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """(query_id, rank, ``key``, score) of each query's k nearest vectors.

    ``queries`` says which rows of ``table`` are queries. Every other row is a
    candidate; rows that share a query's key are not. ``score`` is the inner
    product in double precision, ties go to the smaller key, and a query with
    fewer than k candidates gets them all. Null keys and vectors that are
    null, empty, zero or hold null or non-finite numbers take no part; vectors
    of different lengths don't meet. Of rows that share a key, the nearest
    counts. Other columns are ignored, and an empty table gives an empty table.
    Starts jobs that learn how wide windows begin.
    """
    spark = table.sparkSession
    kind = "length int, ids binary, vectors binary"
    own = (F.col(key).cast("long").alias("k"), F.col(vector).alias("v"))
    blocks = table.select(*own).mapInArrow(_pack("k", "v", BLOCK_ROWS), kind).persist(StorageLevel.DISK_ONLY)
    asked = table.where(queries).select(*own)
    reach = _first_reach(blocks, asked, k)
    rows = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum(F.length("ids") / 8).alias("n")).collect()}

    def search(batches):
        built, block = None, None
        for batch in batches:
            for r in batch.to_pylist():
                if built != r["ids"]:
                    built, block = r["ids"], Block(*_unpack(r["ids"], r["vectors"]))
                    block.sort()
                numbers, vectors = _unpack(r["query_ids"], r["queries"])
                # this block's part of the candidates that a query needs, with room to spare
                least = min(len(block.ids), int(np.ceil(8 * (k + 1) * len(block.ids) / rows[r["length"]])))
                # a length that the sample lacks: windows that hold everything
                start = reach.get(r["length"], 4 * np.sqrt(r["length"] + 1))
                found = list(block.nearest(numbers, vectors, k, start, least))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(numbers, [len(x) for x, _ in found])),
                        pa.array(block.ids[np.concatenate([x for x, _ in found])]),
                        pa.array(np.concatenate([x for _, x in found])),
                    ],
                    ["query_id", "k", "score"],
                )

    # every query meets every block: blocks are spread over parts, and queries go to all of them
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.withColumn("part", F.pmod(F.monotonically_increasing_id() % 1000003, F.lit(parts)).cast("int"))
    asked = asked.mapInArrow(_pack("k", "v", BLOCK_ROWS), kind).select("length", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # a given number of partitions keeps these small but laborious parts from being merged into a few tasks
    met = blocks.repartition(parts, "length", "part").join(asked.repartition(parts, "length", "part"), ["length", "part"])
    found = met.mapInArrow(search, "query_id long, k long, score double").groupBy("query_id", "k").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "k")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("k").alias(key), "score")
