"""Language identification by cross-parsing.

A suffix automaton holds a sample of labelled text for each language. A
document is cut from left to right into the longest phrases that occur in the
sample; the language that needs the fewest phrases, each weighed by the bits it
takes to point into the sample, is the closest. Letters count without case,
everything else as one space.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spendlens.llm.exchange import give_back, in_small_batches, slices

SAMPLE_ROWS = 12  # labelled texts per language to learn from, each of them whole
LONG = 10_000  # characters beyond which a text is learned from only if there are too few others
WINDOW = 512  # phrases end at every so many characters, so that windows are parsed side by side
UNKNOWN = "und"
_MISS = np.int32(1) << 30


@functools.lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """Lower-case code point per code point; a space for all that aren't letters."""
    codes = np.full(0x110000, 0x20, np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            codes[c] = ord(low) if len(low := s.lower()) == 1 else c
    return codes


def letters(text: str) -> np.ndarray:
    """A text's letters in lower case with single spaces between words."""
    x = _codes()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    space = x == 0x20
    return x[~(space & np.concatenate([[True], space[:-1]]))]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions per state of the smallest automaton of all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return moves


class Parser:
    """Counts phrases against the samples of several languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [letters(t) for _, t in samples]
        self.bits = np.log2([max(2, len(t)) for t in texts])
        alphabet = np.unique(np.concatenate(texts))
        self.width = len(alphabet) + 1  # class 0: characters in no sample
        self.classes = np.zeros(0x110000, np.uint8 if self.width < 256 else np.uint16)
        self.classes[alphabet] = np.arange(1, self.width)
        tables = []
        for t in texts:
            moves = suffix_automaton(self.classes[t].tolist())
            table = np.zeros((len(moves), self.width), np.int32)
            for state, out in enumerate(moves):
                table[state, list(out)] = list(out.values())
            # no way on: the phrase ends and the character begins the next one
            missing = table == 0
            table = np.where(missing, table[0], table) * self.width
            tables.append((table | np.where(missing, _MISS, 0)).astype(np.int32).reshape(-1))
        self.tables = tables

    def phrases(self, windows: np.ndarray) -> np.ndarray:
        """Phrases per window and language; ``windows`` has a column per window, padded with class -1."""
        counts = np.zeros((len(self.tables), windows.shape[1]), np.int32)
        for k, table in enumerate(self.tables):
            state = np.zeros(windows.shape[1], np.int32)
            for c in windows:
                if c[-1] < 0:  # windows are sorted by length, longest first
                    keep = int(np.searchsorted(-c, 1))
                    if not keep:
                        break
                    c = c[:keep]
                now = table[(state[: len(c)] & ~_MISS) + c]
                counts[k, : len(c)] += now >> 30
                state[: len(c)] = now
            counts[k] += 1
        return counts

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Closest language of each text, and its share of the likelihood that phrase lengths give."""
        own = [letters(t or "") for t in texts]
        size = np.array([len(x) for x in own])
        has = np.array([bool(np.any(x != 0x20)) for x in own], bool)
        cost = np.zeros((len(texts), len(self.tables)))
        cuts = [(i, a) for i, x in enumerate(own) for a in range(0, len(x), WINDOW)]
        lengths = np.array([min(WINDOW, size[i] - a) for i, a in cuts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        for low in range(0, len(order), 8192):
            some = order[low : low + 8192]
            windows = np.full((len(some), WINDOW), -1, np.int32)
            for j, at in enumerate(some):
                i, a = cuts[at]
                windows[j, : lengths[at]] = self.classes[own[i][a : a + WINDOW]]
            counts = self.phrases(np.ascontiguousarray(windows.T))
            np.add.at(cost, [cuts[at][0] for at in some], counts.T * self.bits)
        best = np.argmin(cost, axis=1)
        share = 1 / np.exp2(np.minimum(0, cost.min(axis=1, keepdims=True) - cost)).sum(axis=1)
        return [self.languages[b] if h else UNKNOWN for b, h in zip(best, has)], np.where(has, share, 0.0)


@functools.lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def language_samples(docs: DataFrame, train: Column, text: str = "text", lang: str = "lang", key: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """(language, sample) from the labelled rows where ``train`` is true.

    Takes the whole texts of up to SAMPLE_ROWS rows per language, picked by a
    hash of ``key``, long ones last: the only step that doesn't look at every
    document.
    """
    first = Window.partitionBy("lang").orderBy(F.length("t") > LONG, "h", "t")
    rows = (
        docs.where(train & F.col(lang).isNotNull() & (F.length(text) > 0))
        .select(F.col(lang).alias("lang"), F.xxhash64(F.lit(1), key).alias("h"), F.col(text).alias("t"))
        .withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= SAMPLE_ROWS)
        .orderBy("lang", "n")
        .collect()
    )
    samples: dict[str, str] = {}
    for r in rows:
        samples[r.lang] = samples.get(r.lang, "") + " " + r.t
    return tuple((lang, t) for lang, t in samples.items() if any(map(str.isalpha, t)))


def identify_languages(
    docs: DataFrame,
    train: Column,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    samples: tuple[tuple[str, str], ...] | None = None,
    names: tuple[str, str] = ("lang_pred", "lang_score"),
) -> DataFrame:
    """``docs`` plus lang_pred and lang_score, or what ``names`` calls them.

    Learns from the rows where ``train`` is true and ``lang`` isn't null; null
    in ``train`` counts as false. ``samples`` from ``language_samples`` are used
    instead, if given. ``lang_score`` (0 to 1) is the predicted
    language's share of the likelihood. Null texts and texts without a letter
    get "und" and 0, as do all texts if there is nothing to learn from. Columns
    of ``docs`` that have one of the new names are replaced. An empty table
    gives an empty table.
    """
    if samples is None:
        samples = language_samples(docs, train, text, lang, key)
    docs = in_small_batches(docs.drop(*names))

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).to_pylist()
                if samples:
                    found, share = _parser(samples).score(texts)
                else:
                    found, share = [UNKNOWN] * len(texts), np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.string()), pa.array(share)], [*part.schema.names, *names]
                )
                give_back()

    schema = StructType([*docs.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return docs.mapInArrow(run, schema)
