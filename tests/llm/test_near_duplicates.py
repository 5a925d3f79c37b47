"""Made-up words stand in for prose in these tests."""

import random
import re

from spendlens.llm.components import connected_components
from spendlens.llm.near_duplicates import similar_documents

SPACE = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows):
    sets = {}
    for i, text in rows:
        w = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                part[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k : k + 1] = rng.choice([[], [f"x{rng.random()}"], [words[k], f"y{rng.random()}"]])
    return words


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmno") + rng.choice("aeiou") * rng.randint(1, 3)
    rows = []
    passage = [word() for _ in range(40)]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 12, 40, 90]))]
        for _ in range(12):
            rows.append(edited(rng, base, rng.randint(0, max(1, len(base) // 12))))
    chain = [word() for _ in range(80)]
    for _ in range(25):  # each close to the one before, far from the first
        chain = edited(rng, chain, 1)
        rows.append(chain)
    rows += [[word() for _ in range(rng.randint(2, 30))] + passage for _ in range(40)]
    rows += [["One"], ["one"], ["one", "two"], ["One", "TWO"], []]
    rng.shuffle(rows)
    rows = [(1000 - 3 * i, " ".join(w)) for i, w in enumerate(rows)] + [(5000, None), (5001, " \n"), (5002, "É e"), (5003, "é e")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(5)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df).collect()}
    assert out == brute_force(rows)


def test_null_key_and_empty_table(spark):
    schema = "doc_id long, text string"
    out = similar_documents(spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b")], schema)).collect()
    assert sorted(map(tuple, out), key=str) == [(4, 1, 4), (None, 1, None), (None, 1, None)]
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    out = {r.id: r.component for r in connected_components(links).collect()}
    assert out == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
