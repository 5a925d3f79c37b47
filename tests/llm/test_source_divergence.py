"""Documents are runs of made-up words; each source prefers some of them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from spendlens.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, least=3, top=200):
    docs, counts, groups = Counter(), Counter(), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs.update((lang, t) for t in set(terms))
        counts.update((lang, source, t) for t in terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for x, t in docs if x == lang and docs[x, t] >= least]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        own = {s: {t: counts[lang, s, t] for t in kept} for s in sources}
        q = shares({t: sum(own[s][t] for s in sources) for t in kept})
        p = {s: shares(own[s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def corpus():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("the", "Ou", "été", "漢", "zu", "x") for b in ("", "r", "Ing", "ß", "é")]
    rows = []
    for i in range(150):
        lang, source = rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "s3", "S2", None])
        own = rng.sample(words, 8) + words[: 5 * len(source or "")]
        rows.append((i, rng.choice([" ", "-1-", "\n"]).join(rng.choice(own) for _ in range(rng.randrange(60))), lang, source))
    return rows + [(900, None, "cc", "s1"), (901, "12", "cc", "s2"), (902, "lone", "dd", "s1"), *rows[:5]]


def results(spark, rows, **options):
    return sorted(map(tuple, sd.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), **options).collect()))


def test_equals_the_formula(spark):
    rows = corpus()
    assert results(spark, rows) == by_hand(rows)
    assert results(spark, rows, least_docs=1, top_terms=4) == by_hand(rows, 1, 4)


def test_stripes_sent_on_early_merge_to_the_same(spark, monkeypatch):
    batch = sd.pa.RecordBatch.from_pydict({"lang": ["a"] * 3, "source": ["s"] * 3, "text": ["x y", "y z", "y"]})
    whole = [r for b in sd._fold([batch]) for r in b.to_pylist()]
    monkeypatch.setattr(sd, "ENTRIES", 1)
    early = [r for b in sd._fold([batch]) for r in b.to_pylist()]
    assert len(early) > len(whole)
    total = lambda rows, c: {t: sum(r[c] for r in rows if r["term"] == t) for t in "xyz"}
    assert all(total(early, c) == total(whole, c) for c in ("occurrences", "docs"))


def test_shares_of_very_large_counts():
    counts = [0, 5 * 10**12, 8 * 10**15]
    assert sd.share(np.array(counts), 9 * 10**15).tolist() == [1 + 10**9 * (c + 1) // (9 * 10**15) for c in counts]


def test_empty_table(spark):
    assert results(spark, []) == []
