"""Removing passages that repeat across or within documents.

A passage repeats if ``min_words`` or more consecutive words also stand
elsewhere, wherever its sentences begin and end. Its first place in the corpus
(smallest document, then position) keeps it; at all later places it is removed
to its full length, word by word.

Runs of half that length serve as seeds: of all seeds in ``min_words`` words,
the one with the smallest hash is counted over the corpus. Equal passages have
the same seed, so only runs of ``min_words`` words whose seed occurs twice are
looked up, and none that repeats is missed.

Words are compared without regard to A-Z case and spacing. In scripts written
without spaces, such as Chinese or Thai, each character counts as a word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm import exchange as ex
from spendlens.llm.words import U64, Words, mix, words_of, _BASE

MIN_WORDS = 25
PLACE = np.dtype([("doc", "<i8"), ("at", "<i8")])


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, from those of runs half as long."""
    if size == 1 or len(words) < size:
        return words[: max(0, len(words) - size + 1)]
    half = size // 2
    part = _run_hashes(words, half)
    out = part[:-half] * U64(pow(_BASE, half, 1 << 64)) + part[half:]
    return out if size % 2 == 0 else out[:-1] * U64(_BASE) + words[size - 1 :]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the smallest of every ``size`` consecutive values, the last one of equals."""
    at, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] <= values[left], right, left)
        reach += step
    return at


class Seeds(NamedTuple):
    """Runs by their first word, the distinct seeds and how often each occurs, and each run's seed."""

    begin: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    of_run: np.ndarray


def _seeds(w: Words, min_words: int) -> Seeds:
    size = (min_words + 1) // 2
    begin = np.arange(max(0, len(w.hash) - min_words + 1))
    begin = begin[w.row[begin] == w.row[begin + min_words - 1]]
    if not len(begin):
        return Seeds(begin, np.zeros(0, U64), begin, begin)
    hashes = mix(_run_hashes(w.hash, size))
    at, of_run = np.unique(_lowest(hashes, min_words - size + 1)[begin], return_inverse=True)
    keys, key_of, counts = np.unique(hashes[at], return_inverse=True, return_counts=True)
    return Seeds(begin, keys, counts, key_of[of_run])


def _twice(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of counts, where 2 stands for all above."""
    return np.minimum(np.add.reduceat(counts, starts, dtype=np.int64), 2).astype(np.uint8)


def _places(rows: pa.RecordBatch, counted, text: str, key: str, min_words: int):
    """The block's words, the hashes of all runs, and those runs that may repeat: first word, hash and place, sorted."""
    w = words_of(rows.column(text), characters=True)
    seeds = _seeds(w, min_words)
    total, _ = ex.answer_array(counted, np.uint8)
    low = seeds.begin[total[seeds.of_run] > 1]
    every = mix(_run_hashes(w.hash, min_words))
    hashes = every[low]
    ids = rows.column(key).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    place = np.empty(len(low), PLACE)
    place["doc"], place["at"] = ids[w.row[low]] if len(low) else 0, low - np.searchsorted(w.row, w.row[low])
    order = np.lexsort((place["at"], place["doc"], hashes))
    return w, every, low[order], hashes[order], place[order]


def _firsts(hashes: np.ndarray) -> np.ndarray:
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return np.flatnonzero(new)


def _earliest(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    group = np.zeros(len(values), np.int64)
    group[starts[1:]] = 1
    order = np.lexsort((values["at"], values["doc"], np.cumsum(group)))
    return values[order][starts]


def remove_repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; same rows and columns.

    The first place of a passage keeps it, by the smallest ``key`` and then
    the position. ``key`` is an integer; rows with a null key come last, and
    rows that share a key count as the same document, so the passages they
    share at the same position stay in all of them. Null and empty texts stay
    as they are; a document that consists of repeated passages keeps its row
    with an empty text. An empty table gives an empty table. Other columns of
    any name pass through.
    """
    schema = docs.schema
    blocks = ex.to_blocks(docs, text)

    def count_seeds(packed):
        seeds = _seeds(words_of(ex.unpack_rows(packed).column(text), characters=True), min_words)
        return seeds.keys, np.minimum(seeds.counts, 2).astype(np.uint8)

    blocks = ex.with_answers(blocks, ex.totals_by_key(blocks, count_seeds, np.uint8, _twice), "seeds")

    def request(packed, counted):
        _, _, _, hashes, place = _places(ex.unpack_rows(packed), counted, text, key, min_words)
        first = _firsts(hashes)
        return hashes[first], place[first]

    firsts = ex.totals_by_key(blocks, request, PLACE, _earliest)

    def cut(batches):
        for batch in batches:
            for packed, counted, answer in zip(batch.column("rows"), batch.column("seeds"), batch.column("firsts")):
                rows = ex.unpack_rows(packed.as_py())
                w, every, low, hashes, place = _places(rows, ex.read(counted), text, key, min_words)
                earliest, _ = ex.answer_array(ex.read(answer), PLACE)
                starts = _firsts(hashes)
                earliest = np.repeat(earliest, np.diff(np.append(starts, len(hashes))))
                later = earliest != place
                low, hashes, place, earliest = low[later], hashes[later], place[later], earliest[later]
                # a run that overlaps its own first place leaves that place whole
                back = np.where(earliest["doc"] == place["doc"], place["at"] - earliest["at"], min_words)
                overlaps = (back < min_words) & (every[low - np.minimum(back, low)] == hashes)
                yield _without(rows, text, w, np.where(overlaps, low - back, low) + min_words * overlaps, low + min_words)

    return ex.with_answers(blocks, firsts, "firsts").mapInArrow(cut, schema)


def _without(rows: pa.RecordBatch, text: str, w: Words, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """The rows with words low..high of each span cut out, with the space after them."""
    if not len(low):
        return rows
    depth = np.zeros(len(w.hash) + 1, np.int64)
    np.add.at(depth, low, 1)
    np.add.at(depth, high, -1)
    gone = np.cumsum(depth[:-1]) > 0
    edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
    texts = rows.column(text).to_pylist()
    pieces: dict[int, list[bytes]] = {}
    at: dict[int, int] = {}
    data = w.data.tobytes()
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        while a < b:  # a span of removed words may run over several rows
            row = int(w.row[a])
            stop = min(b, int(np.searchsorted(w.row, row, side="right")))
            after = stop < len(w.hash) and w.row[stop] == row
            begin, end = int(w.start[a]), int(w.start[stop]) if after else int(w.offsets[row + 1])
            pieces.setdefault(row, []).append(data[at.get(row, int(w.offsets[row])) : begin])
            at[row] = end
            a = stop
    for row, kept in pieces.items():
        texts[row] = b"".join([*kept, data[at[row] : int(w.offsets[row + 1])]]).decode("utf-8", "replace")
    i = rows.schema.get_field_index(text)
    columns = list(rows.columns)
    columns[i] = pa.array(texts, rows.schema.field(i).type)
    return pa.RecordBatch.from_arrays(columns, schema=rows.schema)
