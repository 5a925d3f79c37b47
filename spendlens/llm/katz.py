"""Katz backoff language model over words, learned from and applied to whole corpora.

Words seen up to five times in a context have their counts discounted by
Good-Turing estimates; the probability this frees is shared among the words
not seen in that context, in proportion to the model of the next shorter
context:

    P(w | context) = d(c) * c / total                       if c > 0
                   = backoff(context) * P(w | shorter)      otherwise

Backoff weights come from exact sums over every word seen in a context, so the
probabilities of all words and one unknown word add up to 1. Counts, context
totals and backoff weights are tables partitioned by key; each block of
documents looks up the entries of its own word sequences and evaluates the
recursion for all its tokens at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import exchange as ex
from spendlens.llm.words import U64, mix, words_of

END, BEGIN = U64(1), U64(2)
TOP = 5  # counts above this are trusted as they are
_KEY = ~U64(0xFFF)  # sequences are told apart by 52 bits, single words by all 64
CONTEXT = np.dtype([("left", "<f4"), ("below", "<f8")])


def _pack(rows: pa.RecordBatch) -> bytes:
    """A block as distinct words and each token's index among them."""
    w = words_of(rows.column(1))
    n = rows.num_rows
    ends = np.cumsum(np.bincount(w.row, minlength=n)) + np.arange(n)
    tokens = np.empty(len(w.hash) + n, U64)
    tokens[np.arange(len(w.hash)) + w.row] = w.hash
    tokens[ends] = END
    words, index = np.unique(tokens, return_inverse=True)
    train = rows.column(2).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
    gaps = np.diff(words, prepend=U64(0))
    return pickle.dumps((rows.column(0).to_pylist(), train, ends, ex.planes(gaps), ex.planes(index.astype(np.uint32))))


class _Block:
    """A block's tokens with the answers received so far."""

    def __init__(self, packed: bytes):
        self.ids, train, self.ends, gaps, index = pickle.loads(packed)
        self.words, self.index = np.cumsum(ex.unplanes(gaps, U64), dtype=U64), ex.unplanes(index, np.uint32)
        self.begins = np.concatenate([[0], self.ends[:-1] + 1]).astype(np.int64)
        self.train = np.repeat(train, self.ends - self.begins + 1)
        self.held_out = ~train
        self._sequence = {1: self.words[self.index]}

    def sequence(self, length: int) -> np.ndarray:
        """Key of the last ``length`` tokens at every token."""
        if length not in self._sequence:
            self._sequence[length] = mix(self.context(length - 1) * U64(0x9E3779B97F4A7C15) + self._sequence[1]) & _KEY
        return self._sequence[length]

    def context(self, length: int) -> np.ndarray:
        """Key of the ``length`` tokens before every token."""
        keys = np.empty(len(self.index), U64)
        keys[1:] = self.sequence(length)[:-1]
        keys[self.begins] = BEGIN
        return keys

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        return (self.words, self.index) if length == 1 else np.unique(self.sequence(length), return_inverse=True)


def _rounded(sums: np.ndarray) -> np.ndarray:
    """Sums to eleven digits, whose last two bytes are zero and take no room when packed."""
    return (sums.astype(np.float64).view(U64) & ~U64(0xFFFF)).view(np.float64)


def _add(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if values.dtype.names is None:
        return np.add.reduceat(values, starts, dtype=values.dtype)
    out = np.empty(len(starts), values.dtype)
    for name in values.dtype.names:
        out[name] = _rounded(np.add.reduceat(values[name], starts, dtype=np.float64))
    return out


def _count_statistics(counts: np.ndarray) -> np.ndarray:
    """How many keys were seen, how often in all, and how many once, twice, ..."""
    return np.array([np.count_nonzero(counts), counts.sum(dtype=np.int64), *np.bincount(np.minimum(counts, TOP + 2), minlength=TOP + 3)[1 : TOP + 2]])


def discounts(times_seen: Sequence[float]) -> np.ndarray:
    """Discount per count 0..TOP, then 1 for larger ones.

    ``times_seen`` says how many entries were seen once, twice, ..., TOP + 1
    times. Where these are too few for Good-Turing estimates between 0 and 1,
    a constant is taken off each count instead.
    """
    n = np.array([0.0, *times_seen])
    r = np.arange(1, TOP + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (TOP + 1) * n[TOP + 1] / n[1]
        d = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common)
    if not np.all((d > 0) & (d < 1)):
        taken = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        d = (r - taken) / r
    return np.concatenate([[1.0], d, [1.0]])


def _probabilities(block: _Block, order: int, counts: list, contexts: list, stats: list) -> np.ndarray:
    """P of every token given at most ``order - 1`` tokens before it."""
    seen = counts[0][block.index]
    n = stats[0][1]
    d = discounts(stats[0][2:])
    kept = d[np.minimum(seen, TOP + 1)] * seen
    lost = sum((1 - d[r]) * r * stats[0][1 + r] for r in range(1, TOP + 1))
    p = np.where(seen > 0, kept / max(n, 1), lost / n if n else 1.0)
    for k in range(2, order + 1):
        seen = counts[k - 1][block.distinct(k)[1]]
        d = discounts(stats[k - 1][2:])
        sums = contexts[k - 2][np.unique(block.context(k - 1), return_inverse=True)[1]]
        left, below = (sums[c].astype(np.float64) for c in CONTEXT.names)
        # some token follows every word, so a context's total is its own count, and the number of texts where one begins
        total = np.empty(len(seen))
        total[1:] = counts[k - 2][block.distinct(k - 1)[1]][:-1]
        total[block.begins] = counts[0][block.index[block.ends[0]]]
        none_left = (total > 0) & (left < 1e-6)  # every word seen often: one more sighting stands for the rest
        total, left = total + none_left, np.where(none_left, 1.0, left)
        known = total > 0
        backoff = np.where(known, left / np.maximum(total, 1) / np.maximum(1 - below, 1e-12), 1.0)
        p = np.where(seen > 0, d[np.minimum(seen, TOP + 1)] * seen / np.maximum(total, 1), backoff * p)
    return p


def katz_scores(docs: DataFrame, train: Column, text: str = "text", key: str = "doc_id", order: int = 2) -> DataFrame:
    """Log10 probability of every text, and of a smoothed word-frequency model beside it.

    Learns from the rows where ``train`` is true. Tokens are the words, with
    A-Z in lower case, and one end per text, so null, empty and blank texts
    have one token. Returns, for every row of ``docs``: ``key``, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (each token's training count plus 0.1 over all of them) and score. Rows
    with null in ``train`` are scored and not learned from. With nothing to
    learn from, every token is the unknown word with probability 1. Repeated
    rows count as often as they occur; other columns are ignored; an empty
    table gives an empty table.
    """
    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"), train.alias("l"))
    blocks = ex.to_blocks(rows, "t", _pack, keep=False)
    stats: list[list[float]] = []
    known = blocks

    def parts(columns):
        """The packed block, its counts by order, and its context sums."""
        packed, *answers = columns
        counts = [ex.answer_array(a, np.int64) for a in (answers[:1] + answers[1::2])]
        return _Block(packed), counts, [ex.answer_array(a, CONTEXT)[0] for a in answers[2::2]]

    for k in range(1, order + 1):

        def count(packed, k=k):
            block = _Block(packed)
            keys, index = block.distinct(k)
            return keys, np.bincount(index, weights=block.train, minlength=len(keys)).astype(np.int64)

        counted = ex.totals_by_key(blocks, count, np.int64, _add, _count_statistics)
        known = ex.with_answers(known, counted, f"counts{k}")
        stats.append(ex.summed_statistics(counted) or [0.0] * (TOP + 3))
        if k == 1:
            continue

        def context_sums(*columns, k=k, stats=list(stats)):
            block, counts, contexts = parts(columns)
            total, mine = counts[k - 1]
            _, first = np.unique(block.sequence(k), return_index=True)
            first = first[mine & (total > 0)]
            seen = total[mine & (total > 0)].astype(np.float64)
            below = _probabilities(block, k - 1, [c for c, _ in counts], contexts, stats)[first]
            keys, index = np.unique(block.context(k - 1), return_inverse=True)
            out = np.zeros(len(keys), CONTEXT)
            left = (1 - discounts(stats[k - 1][2:])[np.minimum(seen, TOP + 1).astype(int)]) * seen
            for name, values in (("left", left), ("below", below)):
                out[name] = _rounded(np.bincount(index[first], weights=values, minlength=len(keys)))
            return keys, out

        known = ex.with_answers(known, ex.totals_by_key(known, context_sums, CONTEXT, _add), f"contexts{k}")

    names = [c for c in known.columns if c != "block"]

    def score(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block, counts, contexts = parts([ex.read(batch.column(c)[i]) for c in names])
                counts = [c for c, _ in counts]
                p = _probabilities(block, order, counts, contexts, stats)
                seen = counts[0][block.index]
                types, total = stats[0][:2]
                base = np.log10((seen + 0.1) / (total + 0.1 * (types + 1)))
                each = lambda x: np.add.reduceat(x, block.begins)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.ids, pa.int64()),
                        pa.array(block.held_out),
                        pa.array(block.ends - block.begins + 1),
                        pa.array(each((seen > 0).astype(np.int64))),
                        pa.array(np.full(len(block.ids), int(total))),
                        pa.array(each(base)),
                        pa.array(each(np.log10(p))),
                    ],
                    ["k", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )
                del block, counts, contexts, p, seen, base
                ex.give_back()

    out = known.mapInArrow(
        score, "k long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return out.withColumnRenamed("k", key)
