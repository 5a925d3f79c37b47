"""Byte-level BPE by replaying merges over many words at once.

The distinct words of a batch of documents are laid out as one sequence of
symbols. An index from merge rank to positions says where each merge applies;
merges are replayed over all words in rank order, and after each one only the
neighbours of merged symbols are looked up again. Words don't influence each
other, so replaying a batch gives what replaying the whole corpus would.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from spendlens.llm import exchange as ex

# Contractions, letters, digits and other characters with one space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_WORDS = 400_000  # encoded words a task keeps; only affects speed
SLICE_BYTES = 4 << 20  # text encoded at once
NO_PAIR = np.int64(1) << 40


class Vocabulary:
    """Tokens by rank, and the rank each pair of tokens merges to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_rank = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array(sorted(pairs), np.int64)
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(np.array([pairs[k] for k in keys.tolist()], np.int64), NO_PAIR)
        self.split = regex.compile(PATTERN)
        self.encoded: dict[str, bytes] = {}

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, NO_PAIR where there is none; symbol -1 never pairs."""
        key = left << 32 | right
        at = np.searchsorted(self._keys, key)
        return np.where((self._keys[at] == key) & (right >= 0) & (left >= 0), self._ranks[at], NO_PAIR)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n = int(sizes.sum())
        symbol = np.append(self.byte_rank[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(sizes)
        after[ends - 1] = n  # position n stands for the end of a word
        after[n] = n
        before[ends - sizes] = n
        alive = np.ones(n + 1, bool)
        rank = self.merge_rank(symbol, symbol[after])
        index: dict[int, list[np.ndarray]] = {}
        ready: list[int] = []

        def file(at: np.ndarray) -> None:
            own = rank[at]
            at, own = at[own < NO_PAIR], own[own < NO_PAIR]
            order = np.argsort(own, kind="stable")
            at, own = at[order], own[order]
            cuts = np.flatnonzero(np.diff(own)) + 1
            for r, part in zip(own[np.concatenate([[0], cuts])].tolist() if len(own) else (), np.split(at, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(ready, r)
                index[r].append(part)

        file(np.arange(n))
        while ready:
            r = heapq.heappop(ready)
            at = np.unique(np.concatenate(index.pop(r)))
            at = at[alive[at] & (rank[at] == r)]
            if not len(at):
                continue
            # in a row of equal symbols every other pair merges, from the left
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            if chained.any():
                begin = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - begin) % 2 == 0]
            gone = after[at]
            symbol[at] = r
            alive[gone] = False
            after[at] = after[gone]
            before[after[at]] = at
            near = np.concatenate([at, before[at]])
            near = near[(near < n) & alive[near]]
            rank[near] = self.merge_rank(symbol[near], symbol[after[near]])
            file(near)
        alive = alive[:n]
        data = symbol[:n][alive].astype("<u4").tobytes()
        cuts = (4 * np.concatenate([[0], np.cumsum(np.add.reduceat(alive, ends - sizes, dtype=np.int64))])).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> Iterable[bytes]:
        """Each text's token ids, as little-endian 32-bit integers."""
        split = [self.split.findall(text) for text in texts]
        new = set().union(*split)
        if len(self.encoded) + len(new) > KEPT_WORDS:
            self.encoded.clear()
        words = [w for w in new if w not in self.encoded]
        self.encoded.update(zip(words, self.replay([w.encode() for w in words])))
        for own in split:
            yield b"".join(map(self.encoded.__getitem__, own))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The ranks in a file of lines "base64-encoded token, rank"."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@functools.lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as f:
        return Vocabulary(read_ranks(f.read()))


def encode_documents(docs: DataFrame, rank_file: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, n_tokens, ids, decoded) for every row of ``docs``.

    ``ids`` holds the token ids as little-endian 32-bit integers and
    ``decoded`` the bytes they stand for, which are the text's own. Special
    tokens in a text count as ordinary text. Null and empty texts have no
    tokens. Other columns are ignored; an empty table gives an empty table.
    ``rank_file`` (default: the multilingual file in the folder TOKENIZER_DIR)
    is sent to every executor.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def run(batches):
        vocabulary = _vocabulary(name)
        for batch in batches:
            for part in ex.slices(batch, "t", SLICE_BYTES):
                ex.give_back()
                ids = list(vocabulary.encode([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(map(vocabulary.decode, ids), pa.binary()),
                    ],
                    ["k", "n_tokens", "ids", "decoded"],
                )
        vocabulary.encoded.clear()  # the worker's next task may be another step's
        ex.give_back()

    kind = docs.schema[key].dataType.simpleString()
    rows = ex.in_small_batches(docs).selectExpr(f"`{key}` AS k", f"`{text}` AS t")
    return rows.mapInArrow(run, f"k {kind}, n_tokens long, ids binary, decoded binary").withColumnRenamed("k", key)
