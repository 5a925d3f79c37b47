"""Finding license notices in text by MinHash bands over text windows.

Words (runs of letters and digits, without case) form 5-word shingles. Texts
and templates are cut into overlapping windows of shingles, and a template is
looked up when the smallest hash of one of its windows, under any of several
hash functions, is that of a window in the text. A template's windows start at
every shingle, so a verbatim notice always holds a window that agrees under all
functions; a window that shares three quarters of its shingles agrees under at
least one with a probability above 99.9%. A match is then confirmed by the
exact share of the template's shingles that the text holds. Notices of related
licenses differ in a word or two, so the text must also hold the shingles with
the notice's numbers, and those that set it apart from each similar notice.

All steps are Spark expressions on one row, without user functions or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINED = 0.75
BANDS = 8
WINDOWS = ((1, 1), (6, 3))  # shingles in a window, and from one window to the next

# Usual notices by license, as they stand in texts and file headers.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "LGPL-2.0": [
        "GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; none for shorter texts."""
    return F.transform(
        F.array(_words(text)),
        lambda w: F.when(F.size(w) < 5, F.array().cast("array<long>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(5))))
        ),
    )[0]


def _hashed(shingles: Column) -> list[Column]:
    """The shingles under each hash function; each serves twice, for its smallest and its largest value."""
    return [shingles] + [F.transform(shingles, partial(_seeded, k)) for k in range(1, BANDS // 2)]


def _seeded(seed: int, x: Column) -> Column:
    return F.xxhash64(x, F.lit(seed))


def _bands(hashed: list[str], size: int, step: int) -> Column:
    """Every window's smallest and largest value under each function, told apart by function."""
    if size == 1:
        return F.col(hashed[0])
    ends = []
    for k, name in enumerate(hashed):
        x = F.col(name)
        starts = F.sequence(F.lit(1), F.greatest(F.size(x) - size + 1, F.lit(1)), F.lit(step))
        for j, end in enumerate((F.array_min, F.array_max)):
            ends.append(F.transform(starts, partial(_end_of_window, end, x, size, 2 * k + j)))
    return F.filter(F.concat(*ends), lambda x: x.isNotNull())


def _end_of_window(end: Callable[[Column], Column], values: Column, size: int, band: int, start: Column) -> Column:
    return end(F.slice(values, start, size)).bitwiseXOR(F.lit(band))


def _with_hashes(rows: DataFrame, text: Column) -> tuple[DataFrame, list[str]]:
    rows = rows.withColumn("_h0", _shingles(text))
    names = [f"_h{k}" for k in range(BANDS // 2)]
    return rows.withColumns(dict(zip(names[1:], _hashed(F.col("_h0"))[1:]))), names


class Template(NamedTuple):
    license: str
    shingles: list[int]
    bands: list[int]
    telling: list[list[int]]  # groups of shingles that a text must hold as well


def _templates(rows: DataFrame, notices: Mapping[str, list[str]]) -> list[Template]:
    """Each notice of a fixed short list, hashed by the same expressions as the texts."""
    spark = rows.sparkSession
    table = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts], "license string, notice string")
    hashed, names = _with_hashes(table, F.col("notice"))
    (one, _), (size, _) = WINDOWS
    short = F.size("_h0") < 2 * size  # too short to be sure of a whole long window
    bands = F.when(short, _bands(names, one, 1)).otherwise(_bands(names, size, 1))
    found = hashed.select("license", "_h0", F.array_distinct(bands).alias("bands"), _words(F.col("notice")).alias("words")).collect()
    out = []
    for r in found:
        own = set(r["_h0"])
        numbers = {h for i, h in enumerate(r["_h0"]) if any(w.isdigit() for w in r["words"][i : i + 5])}
        others = [own - set(x["_h0"]) for x in found if x["license"] != r["license"]]
        apart = [x for x in others if len(own) - len(x) >= CONTAINED * len(own)]
        telling = {tuple(sorted(x)) for x in [numbers, *apart] if x}
        out.append(Template(r["license"], sorted(own), r["bands"], [list(x) for x in sorted(telling)]))
    return out


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """(``key``, licenses, containment) for every row of ``docs``.

    ``licenses`` lists the licenses whose notices the text holds to at least
    CONTAINED of their shingles, and as much of those that tell a notice from
    similar ones, in the order of ``notices``; ``containment``
    is the largest such share, or 0. Null and empty texts and texts of fewer
    than five words hold none. Other columns are ignored; an empty table gives
    an empty table.
    """
    templates = _templates(docs, notices)
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<long>")
    rows, names = _with_hashes(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), F.coalesce(F.col("_text"), F.lit("")))
    every = longs(sorted({b for t in templates for b in t.bands}))
    found = F.concat(*(F.array_intersect(_bands(names, size, step), every) for size, step in WINDOWS))
    rows = rows.select("_key", "_h0", found.alias("_found"))
    share = lambda own: F.size(F.array_intersect(F.col("_h0"), longs(own))) / len(own)
    fits = lambda t: reduce(and_, (share(x) >= CONTAINED for x in t.telling), F.arrays_overlap("_found", longs(t.bands)))
    checked = F.array(
        *(
            F.struct(F.lit(t.license).alias("license"), F.when(fits(t), share(t.shingles)).otherwise(0.0).alias("share"))
            for t in templates
        )
    )
    none = F.array().cast("array<struct<license:string,share:double>>")
    held = F.filter(F.when(F.size("_found") > 0, checked).otherwise(none), lambda x: x["share"] >= CONTAINED)
    return rows.select("_key", held.alias("_held")).select(
        F.col("_key").alias(key),
        F.array_distinct(F.col("_held.license")).alias("licenses"),
        F.coalesce(F.array_max("_held.share"), F.lit(0.0)).alias("containment"),
    )
