"""Alignment of two tokenizers' tokens over a whole corpus.

Texts are shuffled by their full content, so that each distinct text is cut by
both tokenizers once. Wherever tokens of both end at the same byte, a group
ends; within a group, each pair of tokens whose bytes overlap is a link. How
often a pair of token ids is linked is counted over all documents, copies
included, and each text is then measured by these counts.

Distinct texts are handled a few megabytes at a time. Such a block lists the
different pairs that it holds once, and its links as places in that list. The
blocks are stored as a table that is bucketed by block, so the totals come to
the blocks and the links never move.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import uuid

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm import exchange as ex
from spendlens.plans.workspace import fresh_root

# How the byte-level tokenizer cuts a text before merging: contractions, then letters, digits and others with one space before them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
TOGETHER = 1 << 20  # bytes of text aligned at once

TEXTS = "array<struct<text_id:string,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>>"


def _characters_of_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others moved up by 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens.

    The byte-level file's ids are in merge order, so they serve as ranks.
    """

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as f:
            described = json.load(f)
        special = {t["id"] for t in described["added_tokens"]}
        byte = _characters_of_bytes()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        size_a, size_b = max(ranks.values()) + 1, self.b.get_piece_size()
        self.length_a = np.zeros(size_a, np.int64)
        for token, i in ranks.items():
            self.length_a[i] = len(token)
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(size_b)))
        ]
        self.length_b = np.array([len(t) for t in self.bytes_b])
        # ids as text after the four marks that can stand before them
        self.written = [f"{mark}{i}".encode() for mark, size in ((",", size_a), (";", size_a), (",", size_b), ("|", size_b)) for i in range(size)]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Token ids of each text by both tokenizers; none if the pieces don't give the text's own bytes, as byte-level tokens always do."""
        a = [self.a.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, t in enumerate(texts):
            if not t or b"".join(map(self.bytes_b.__getitem__, b[i])) != b" " + t.encode():
                a[i], b[i] = a[i][:0], []
        return a, b

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[str]]:
        """Linked pairs in text order, numbers per text (tokens by either, groups, links), and the digest of each text's groups.

        A pair is ``b * size_a + a``. The texts are aligned as one sequence: each ends with tokens of both.
        """
        ids_a, ids_b = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
        a = np.concatenate(ids_a).astype(np.int64)
        b = np.fromiter(itertools.chain.from_iterable(ids_b), np.int64, n_b.sum())
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        both = np.concatenate([end_a, end_b])
        both.sort(kind="stable")
        last = np.ones(len(both), bool)
        last[:-1] = both[1:] != both[:-1]
        cuts = both[last]  # between two cuts lies what one token of each shares
        at_a, at_b = np.searchsorted(end_a, cuts), np.searchsorted(end_b, cuts)
        pairs = b[at_b] * len(self.length_a) + a[at_a]
        closes = (end_a[at_a] == cuts) & (end_b[at_b] == cuts)
        group_a, group_b = at_a[closes], at_b[closes]  # last token of each group
        text_end = np.cumsum(n_a) - 1
        groups = np.diff(np.searchsorted(group_a, text_end, side="right"), prepend=0)
        links = np.diff(np.searchsorted(at_a, text_end, side="right"), prepend=0)
        return pairs, [n_a, n_b, groups, links], self._digests(a, b, group_a, group_b, n_a + n_b)

    def _digests(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = len(self.length_a), len(self.length_b)
        first_a, first_b = np.concatenate([[0], group_a[:-1] + 1]), np.concatenate([[0], group_b[:-1] + 1])
        marked_a, marked_b = a.copy(), b + 2 * size_a
        marked_a[first_a[: len(group_a)]] += size_a
        marked_b[first_b[: len(group_b)]] += size_b
        order = np.empty(len(a) + len(b), np.int64)
        per_a, per_b = group_a - first_a[: len(group_a)] + 1, group_b - first_b[: len(group_b)] + 1
        order[np.arange(len(a)) + np.repeat(first_b[: len(group_b)], per_a)] = marked_a
        order[np.arange(len(b)) + np.repeat(group_a + 1, per_b)] = marked_b
        ends = np.cumsum(sizes).tolist()
        codes = order.tolist()
        return [
            hashlib.sha256(b"".join(map(self.written.__getitem__, codes[end - n : end]))[1:]).hexdigest() if n else ""
            for end, n in zip(ends, sizes.tolist())
        ]


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    return Tokenizers(SparkFiles.get(byte_level), SparkFiles.get(pieces))


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def align_tokenizers(
    docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(``key``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    A is the byte-level tokenizer, applied to a space and the text, and B the
    one of word pieces, which adds that space itself. ``n_best`` counts the
    links whose pair of ids is, over all documents, linked at least as often as
    any other pair with the same id of B; ``count_sum`` adds up these counts
    over the text's links. ``groups_sha256`` is a digest of the groups' ids.
    Special tokens in a text are ordinary text. Null and empty texts, and
    texts that either tokenizer doesn't give back byte for byte, have no
    tokens: all numbers are 0 and the digest is ''. Repeated rows count as
    often as they occur; other columns are ignored; an empty table gives an
    empty table. Files default to those in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    files = [byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE),
             piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)]
    for path in files:
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in files]

    def tokenize(batches):
        tokenizers, k = _tokenizers(*names), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in ex.slices(batch, "t"):
                aligned = [tokenizers.align(some.column("t").to_pylist()) for some in ex.slices(part, "t", TOGETHER)]
                numbers = np.concatenate([np.array(n) for _, n, _ in aligned], axis=1)
                copies = np.repeat(np.repeat(part.column("copies").to_numpy(), 1), numbers[3])
                found = pa.array(np.concatenate([p for p, _, _ in aligned])).dictionary_encode()
                pairs, place = found.dictionary.to_numpy(), found.indices.to_numpy()
                counts = np.bincount(place, weights=copies, minlength=len(pairs)).astype(np.int64)
                frequent = np.argsort(-counts, kind="stable")  # small places for frequent pairs take less room
                rank = np.empty(len(pairs), np.uint32)
                rank[frequent] = np.arange(len(pairs), dtype=np.uint32)
                digests = pa.array([d for _, _, ds in aligned for d in ds], pa.string())
                texts = pa.StructArray.from_arrays(
                    [part.column("text_id"), *map(pa.array, numbers), digests], ["text_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k]), _one_list(texts), pa.array([ex.planes(rank[place])], pa.binary()), _one_list(pa.array(pairs[frequent])), _one_list(pa.array(counts[frequent]))],
                    ["block", "texts", "links", "pairs", "counts"],
                )
                k += 1
                del aligned, copies, place
                ex.give_back()

    def measure(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                texts, totals = batch.column("texts")[i].values, batch.column("totals")[i].values
                links = ex.unplanes(batch.column("links")[i].as_py(), np.uint32)
                ends = np.cumsum(texts.field("n_links").to_numpy())
                sums = []
                for name in ("best", "total"):
                    of_place = np.zeros(len(totals) if totals is not None else 0, np.int64)
                    if len(of_place):
                        of_place[totals.field("place").to_numpy()] = totals.field(name).to_numpy()
                    upto = np.concatenate([[0], np.cumsum(of_place[links])])
                    sums.append(pa.array(np.diff(upto[ends], prepend=0)))
                fields = [texts.field(c) for c in ("text_id", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays(
                    [*fields, *sums, texts.field("groups_sha256")],
                    ["text_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    own = F.sha2(F.col(text).cast("binary"), 256)
    distinct = ex.in_small_batches(docs).where(F.length(text) > 0).groupBy(F.col(text).alias("t")).agg(F.count("*").alias("copies"))
    blocks = distinct.select(F.sha2(F.col("t").cast("binary"), 256).alias("text_id"), "t", "copies").mapInArrow(
        tokenize, f"block bigint, texts {TEXTS}, links binary, pairs array<bigint>, counts array<bigint>"
    )
    table = f"aligned_texts_{uuid.uuid4().hex}"
    blocks.write.bucketBy(ex.partitions_of(docs), "block").option("path", fresh_root(spark, "alignment")).saveAsTable(table)
    blocks = spark.table(table)

    size_a = _tokenizer_size(files[0])
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x")).select("block", "place", "x.pairs", "x.counts")
    totals = held.groupBy("pairs").agg(F.sum("counts").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.expr(f"pairs div {size_a}")))
    totals = totals.withColumn("best", (F.col("total") == most).cast("bigint"))
    answers = held.drop("counts").join(totals, "pairs").groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("totals"))
    measured = blocks.select("block", "texts", "links").join(answers, "block", "left").mapInArrow(
        measure, "text_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    rows = docs.select(F.col(key), own.alias("text_id"))
    return rows.join(measured, "text_id", "left").select(key, *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def _tokenizer_size(byte_level: str) -> int:
    with open(byte_level, encoding="utf-8") as f:
        described = json.load(f)
    special = {t["id"] for t in described["added_tokens"]}
    return max(i for i in described["model"]["vocab"].values() if i not in special) + 1
