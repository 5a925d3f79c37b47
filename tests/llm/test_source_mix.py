import random

from pyspark.sql import functions as F

from spendlens.llm.source_mix import mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, total = {}, set(names), float(sum(sizes.values()))
    while True:
        room = total - sum(full.values())
        now = {s: room * w[s] / sum(w[x] for x in left) for s in left}
        over = [s for s in left if now[s] > most * sizes[s]]
        if not over:
            return {**full, **now}
        for s in over:
            full[s] = most * sizes[s]
            left.remove(s)


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 5, 9):
        sizes = {f"s{i}": rng.choice([0, 1, 10, 500, 9000]) + i for i in range(n)} | {None: 40, "É": 3}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long").repartition(3)
        out = {r.source: r.target for r in source_targets(df).collect()}
        expected = shares(sizes)
        assert out.keys() == expected.keys()
        assert all(abs(out[s] - expected[s]) < 1e-6 for s in out)


def test_taken_words_are_near_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * min(300, int(rng.paretovariate(1))), rng.choice(["a", "a", "a", "b", "c", "d", None]), "x") for i in range(3000)]
    rows += [(9001, None, "a", ""), (9002, "", "e", ""), (9003, "one two", "f", ""), (9003, "one two", "f", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = mix_sources(df).collect()
    assert len(out) == len(rows)
    sources = {}
    for (i, text, source, _) in rows:
        sources[i] = source
    taken, target, largest = {}, {}, {}
    for r in out:
        s = sources[r.doc_id]
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        largest[s] = max(largest.get(s, 0), r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in taken)
    again = mix_sources(df.repartition(7)).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_empty_table_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    out = mix_sources(spark.createDataFrame([(1, None, None, None), (None, " ", "a", None)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in out] == [(0, 0.0, 0)] * 2


def test_draw_equals_ranking_by_odds(spark):
    """One source with a target of half its size, ranked and filled one document after another."""
    rng = random.Random(9)
    sizes = {i: rng.choice([1, 5, 40, 400]) for i in range(500)}
    rows = [(i, "w " * n, "a", "") for i, n in sizes.items()] + [(1000, "w " * sum(sizes.values()), "b", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = {r.doc_id: r for r in mix_sources(docs, weights=(1, 3)).collect()}
    u = {r.doc_id: r.u for r in docs.select("doc_id", ((F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 11) + 0.5) / 2.0**53).alias("u")).collect()}
    mean, want = sum(sizes.values()) / len(sizes), out[0].target
    assert want == sum(sizes.values()) / 2
    filled, taken = 0, set()
    for i in sorted(sizes, key=lambda i: u[i] / (1 - u[i]) / (sizes[i] / mean) ** 0.5):
        if filled + sizes[i] / 2 > want:
            break
        filled += sizes[i]
        taken.add(i)
    assert {i for i in sizes if out[i].copies} == taken
    long, short = ([i in taken for i, n in sizes.items() if n == size] for size in (400, 1))
    assert sum(long) / len(long) > sum(short) / len(short)


def test_rows_keep_their_columns_whatever_their_keys(spark):
    rows = [(None if i % 2 else i, f"text {i} " * 9, "ab"[i % 2], str(i)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").withColumn("size", F.lit("x"))
    for table, n in ((docs, 200), (docs.unionByName(docs), 400)):
        mixed = mixed_documents(table)
        assert mixed.columns == docs.columns
        found = mixed.collect()
        assert abs(len(found) - n) <= 4
        assert {tuple(r)[:4] for r in found} <= set(rows)
    assert mixed_documents(docs.limit(0)).count() == 0
