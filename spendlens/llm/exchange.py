"""Totals by key across all documents, returned to the documents that asked.

Documents are packed into blocks of a few megabytes. Each block sends its
distinct keys (hashed words, word runs, sentence spans) with a value once, the
keys are dealt over buckets by value range, each bucket combines what all
blocks sent for a key, and every block gets the combined value back for each
of its keys, in its own key order. A key that occurs in a third of all
documents therefore reaches its bucket at most once per block, and no step
holds more than one block or one bucket.

Blocks, and answers that also give statistics, are persisted on the executors'
disks with their lineage, so a lost executor's share is computed again.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
BLOCK_BYTES = 8 << 20
_PACK, _UNPACK = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
Fold = Callable[[np.ndarray, np.ndarray], np.ndarray]


def give_back() -> None:
    """Return freed memory to the system, as a worker's next task may need less of it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def planes(a: np.ndarray) -> bytes:
    """An array, compressed: all first bytes first, as near-constant bytes then take no room."""
    return _PACK.compress(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), -1).T.tobytes())


def unplanes(data: bytes, dtype: np.dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(_UNPACK.decompress(data), np.uint8).reshape(width, -1).T).view(dtype).reshape(-1)


def pack_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(data: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(data) as rows:
        return rows.read_next_batch()


def slices(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in runs of about ``size`` bytes of text, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < batch.num_rows:
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield batch.slice(low, high - low)
        low = high


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, which its session now hands to Python a block at a time.

    Spark's own limit on Arrow batches, 64 MB, is held once by the JVM and once
    by the worker for each running task. A limit set in the session stays.
    """
    conf, limit = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit, None) is None:
        conf.set(limit, str(BLOCK_BYTES))
    return docs


def partitions_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def settled(docs: DataFrame) -> DataFrame:
    """``docs`` such that reading it twice gives the same rows in the same partitions.

    A scan does; a plan with a shuffle may deal its rows out anew each time.
    """
    plan = docs._jdf.queryExecution().sparkPlan().toString() + docs._jdf.queryExecution().executedPlan().toString()
    return docs.persist(StorageLevel.DISK_ONLY) if "Exchange" in plan else docs


def _packing(text: str, pack: Callable[[pa.RecordBatch], bytes], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does to turn its rows into blocks."""

    def run(batches):
        task, k = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, text, size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(task << 32) + k], pa.int64()), pa.array([pack(part)], pa.binary())], ["block", "rows"]
                )
                k += 1

    return run


def to_blocks(
    docs: DataFrame, text: str, pack: Callable[[pa.RecordBatch], bytes] = pack_rows, keep: bool = True, size: int = BLOCK_BYTES
) -> DataFrame:
    """Rows (block, rows): all rows of ``docs``, packed by about ``size`` bytes of text at a time.

    With ``keep``, blocks are stored by block number, for several uses; else
    each use packs them again from ``settled`` documents.
    """
    run = _packing(text, pack, size)
    docs = in_small_batches(docs)
    if not keep:
        return settled(docs).mapInArrow(run, "block long, rows binary")
    blocks = docs.mapInArrow(run, "block long, rows binary")
    return blocks.repartition(2 * partitions_of(docs), "block").persist(StorageLevel.DISK_ONLY)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> U64(32)) * U64(buckets)) >> U64(32)


def totals_by_key(
    blocks: DataFrame,
    request: Callable[..., tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype | str,
    fold: Fold,
    statistics: Callable[[np.ndarray], np.ndarray] | None = None,
    texts: tuple[DataFrame, str] | None = None,
) -> DataFrame:
    """Combine one value per key over all blocks: rows (block, answer, statistics).

    ``request(rows, *answers)`` gives a block's distinct keys in ascending
    order and their values, of type ``dtype``. ``fold(values,
    starts)`` combines the values of each run beginning at ``starts``.
    ``answer`` holds, for each bucket in key order, the folded values followed
    by one flag per key that is set for exactly one of the blocks that sent
    the key. ``statistics`` sums an array over all distinct keys; each bucket
    puts its share on one of its rows. ``texts``, the documents and text column
    that ``to_blocks`` made unkept ``blocks`` of, lets one worker pack and read them.
    """
    buckets = 4 * partitions_of(blocks)
    columns = [c for c in blocks.columns if c != "block"]

    def send(batches):
        for batch in batches:
            for k, block in enumerate(batch.column("block").to_pylist()):
                keys, values = request(*(read(batch.column(c)[k]) for c in columns))
                if not len(keys):
                    continue
                cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1, dtype=U64))
                to = np.flatnonzero(np.diff(cuts))
                gaps = lambda i: planes(np.diff(keys[cuts[i] : cuts[i + 1]], prepend=U64(0)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(to, pa.int32()),
                        pa.array(np.full(len(to), block), pa.int64()),
                        pa.array([gaps(i) for i in to], pa.binary()),
                        pa.array([planes(values[cuts[i] : cuts[i + 1]]) for i in to], pa.binary()),
                    ],
                    ["bucket", "block", "keys", "vals"],
                )
                del keys, values
                give_back()

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")  # the same flags if a lost part is computed again
        keys = [np.cumsum(unplanes(x.as_py(), U64), dtype=U64) for x in table.column("keys")]
        sizes = [len(k) for k in keys]
        values = np.concatenate([unplanes(x.as_py(), dtype) for x in table.column("vals")])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        folded = fold(values[order], np.flatnonzero(new))
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        one = np.empty(len(keys), np.uint8)
        one[order] = new
        cuts = np.cumsum([0, *sizes])
        stats = [None] * len(sizes)
        if statistics is not None:
            stats[0] = statistics(folded).astype(float).tolist()
        flagged = np.empty(len(keys), [("total", dtype), ("one", "u1")])
        flagged["total"], flagged["one"] = folded[group], one
        answer = [planes(flagged[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "answer": pa.array(answer, pa.binary()),
                "stats": pa.array(stats, pa.list_(pa.float64())),
            }
        )

    shape = "bucket int, block long, keys binary, vals binary"
    if texts is None:
        sent = blocks.mapInArrow(send, shape)
    else:
        packed = _packing(texts[1], pack_rows, BLOCK_BYTES)
        sent = settled(texts[0]).mapInArrow(lambda batches: send(packed(batches)), shape)
    answers = sent.groupBy("bucket").applyInArrow(combine, "block long, bucket int, answer binary, stats array<double>")
    return answers if statistics is None else answers.persist(StorageLevel.DISK_ONLY)


def read(value: pa.Scalar):
    """A block's packed rows as they are, or its answers in bucket order."""
    if isinstance(value, pa.ListScalar):
        return [x["answer"] for x in value.as_py()] if value.is_valid else []
    return value.as_py()


def answer_array(parts: list[bytes], dtype) -> tuple[np.ndarray, np.ndarray]:
    """Folded values and flags for a block's keys, in the order it sent them."""
    if not parts:
        return np.zeros(0, dtype), np.zeros(0, bool)
    flagged = np.concatenate([unplanes(p, [("total", dtype), ("one", "u1")]) for p in parts])
    return np.ascontiguousarray(flagged["total"]), flagged["one"].astype(bool)


def with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Blocks with their answers as one more column."""
    dealt = answers.repartition(2 * partitions_of(blocks), "block")  # as the blocks are
    grouped = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias(name))
    return blocks.join(grouped, "block", "left")


def summed_statistics(answers: DataFrame) -> list[float]:
    """The statistics over all keys: a few numbers."""
    rows = answers.where("stats IS NOT NULL").select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    return [r.x for r in rows.orderBy("i").collect()]
