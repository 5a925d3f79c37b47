"""Filtering URLs by rules and by character models of accepted and rejected URLs.

URLs that a rule decides teach two character models, one for accepted and one
for rejected addresses. Each gives the next character's probability after up
to ORDER characters, every longer context smoothed by the next shorter one.
All other URLs are judged by the difference of the two log-probabilities per
character, against the value that best separates the URLs with a known verdict.

Every context and every context with its character has a count of its own, so
the models grow with the table; each block of URLs gets only the counts of its
own contexts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spendlens.llm import exchange as ex
from spendlens.llm.words import U64, mix, text_bytes

ORDER = 5
URL_BYTES = 1 << 19  # addresses in a block; each character takes part in 2 * (ORDER + 1) counts
COUNTS = np.dtype([("accepted", "<i8"), ("rejected", "<i8")])
BINS = 512
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for addresses without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null.

    A rule ``example.org/es/`` fits its host and all hosts below it, if the
    path begins with the rule's path.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row of each character, and hashes of its contexts by length, first alone and then with the character.

    Digits count as one character, so numbers teach their place and length only.
    """
    data, offsets = text_bytes(column)
    data = np.where((data >= 0x30) & (data <= 0x39), 0x30, data)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.arange(len(data)) - offsets[row]
    before = np.zeros(len(data), U64)
    out = np.empty((2, ORDER + 1, len(data)), U64)
    for k in range(ORDER + 1):
        if k:
            earlier = np.where(place >= k, np.concatenate([np.zeros(min(k, len(data)), data.dtype), data[:-k]])[: len(data)], 0)
            before = mix(before * U64(257) + earlier.astype(U64) + U64(1))
        out[0, k] = mix(before + U64(k))
        out[1, k] = mix(out[0, k] + data.astype(U64) + U64(1))
    return row, out


def _own_counts(urls: pa.Array, verdicts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct contexts, and how often accepted and rejected URLs have them."""
    row, contexts = _contexts(urls)
    keys, which = np.unique(contexts, return_inverse=True)
    known = np.array(verdicts.to_pylist(), object)[row]
    counts = np.zeros(len(keys), COUNTS)
    for name, verdict in (("accepted", ALLOW), ("rejected", BLOCK)):
        counts[name] = np.bincount(which.reshape(contexts.shape)[:, :, known == verdict].reshape(-1), minlength=len(keys))
    return keys, counts


def _add(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), COUNTS)
    for name in COUNTS.names:
        out[name] = np.add.reduceat(counts[name], starts)
    return out


def _differences(urls: pa.Array, totals: np.ndarray) -> np.ndarray:
    """Log-probability of each URL as accepted minus as rejected, per character; 0 for empty ones."""
    row, contexts = _contexts(urls)
    which = np.unique(contexts, return_inverse=True)[1].reshape(contexts.shape)
    logs = []
    for name in COUNTS.names:
        p = np.full(len(row), 1 / 256)
        for context, gram in zip(*which):
            # as much weight for the shorter context as three sightings
            p = (totals[name][gram] + 3 * p) / (totals[name][context] + 3)
        logs.append(np.log(p))
    size = np.bincount(row, minlength=len(urls))
    return np.bincount(row, weights=logs[0] - logs[1], minlength=len(urls)) / np.maximum(size, 1)


def _threshold(judged: DataFrame) -> float:
    """The difference that gets the largest share of accepted plus rejected URLs right; the lowest without both."""
    cell = F.floor((F.greatest(F.least("diff", F.lit(3.999)), F.lit(-4.0)) + 4) * (BINS / 8))
    rows = judged.groupBy(cell.alias("cell")).agg(F.count_if(F.col("verdict") == ALLOW).alias("a"), F.count_if(F.col("verdict") == BLOCK).alias("b")).collect()
    accepted, rejected = np.zeros(BINS + 1), np.zeros(BINS + 1)
    for r in rows:
        accepted[r.cell + 1], rejected[r.cell + 1] = r.a, r.b
    if not accepted.sum() or not rejected.sum():
        return float("-inf")
    right = np.cumsum(rejected) / rejected.sum() - np.cumsum(accepted) / accepted.sum()
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 / (BINS / 8) - 4)  # the middle of an empty gap


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", key: str = "page_id") -> DataFrame:
    """(``key``, host, path, rule, verdict, score) for every row of ``pages``.

    ``rules`` are pairs of a rule and its verdict, "allow" or "block"; the
    longest that fits decides. Else the models decide: "allow" if ``score``,
    the difference per character, reaches the calibrated value. Null and empty
    URLs have score 0. Without URLs of both verdicts to learn from, all others
    are allowed. Repeated URLs count once per row; other columns are ignored;
    an empty table gives an empty table.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    hit = deciding_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("hit", hit).select("_key", "url", "host", "path", "hit.rule", "hit.verdict")
    blocks = ex.to_blocks(rows, "url", size=URL_BYTES)

    def request(packed):
        part = ex.unpack_rows(packed)
        return _own_counts(part.column("url"), part.column("verdict"))

    def judge(batches):
        for batch in batches:
            for packed, answer in zip(batch.column("rows"), batch.column("counts")):
                part = ex.unpack_rows(packed.as_py())
                totals, _ = ex.answer_array(ex.read(answer), COUNTS)
                score = _differences(part.column("url"), totals)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score, pa.float64())], [*part.schema.names, "score"])

    counted = ex.with_answers(blocks, ex.totals_by_key(blocks, request, COUNTS, _add), "counts")
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    judged = counted.mapInArrow(judge, schema).persist(StorageLevel.DISK_ONLY)
    cut = _threshold(judged.where("verdict IS NOT NULL").select("verdict", F.col("score").alias("diff")))
    return judged.select(
        F.col("_key").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("score") >= cut, ALLOW).otherwise(BLOCK)).alias("verdict"),
        "score",
    )
