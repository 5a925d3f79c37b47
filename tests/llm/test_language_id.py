"""Made-up words stand in for prose in these tests."""

import random

from pyspark.sql import functions as F

from spendlens.llm.language_id import WINDOW, Parser, identify_languages, letters, suffix_automaton

SYLLABLES = {"xa": ["tha", "ing", "ou", "sh", "er"], "xb": ["eur", "ça", "tion", "é", "oi"], "xc": ["ung", "sch", "ü", "keit", "er"]}
SCHEMA = "doc_id long, text string, lang string, lang_note string"


def prose(rng, lang, n):
    word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    return " ".join(word() for _ in range(n)) + ". 123"


def test_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.choice([4, 30, 900])), lang, None) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(1000, None, "xa", ""), (1001, "", None, ""), (1002, "12 %% \n", "xb", ""), (1003, prose(rng, "xc", 9), None, ""), (1004, "Ω≈ 中文", None, "")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    out = {r.doc_id: r for r in identify_languages(df, F.col("doc_id") % 2 == 0).collect()}
    assert len(out) == len(rows) + len(odd)
    assert sum(out[i].lang_pred == lang for i, _, lang, _ in rows if i % 2) >= 88
    assert [out[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xc"]
    assert out[1004].lang_pred in SYLLABLES
    assert all(0 <= r.lang_score <= 1 for r in out.values())


def test_phrases_are_the_longest_matches():
    rng = random.Random(5)
    samples = tuple((lang, prose(rng, lang, 300)) for lang in SYLLABLES)
    parser = Parser(samples)
    for lang in SYLLABLES:
        text = prose(rng, lang, 40)
        own = "".join(map(chr, letters(text)))[:WINDOW]
        for k, (_, sample) in enumerate(samples):
            known, phrases, begin = "".join(map(chr, letters(sample))), 1, 0
            for at in range(1, len(own) + 1):
                if own[begin:at] not in known and at - begin > 1:
                    phrases, begin = phrases + 1, at - 1
                elif own[begin:at] not in known:
                    phrases, begin = phrases + 1, at
            costs = parser.phrases(parser.classes[letters(own)].astype("int32")[:, None])
            assert abs(costs[k, 0] - phrases) <= sum(c not in known for c in own)


def test_automaton_accepts_all_substrings_only():
    text = [ord(c) for c in "abracadabra abba"]
    moves = suffix_automaton(text)

    def accepts(s):
        state = 0
        for c in s:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    assert all(accepts(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1))
    assert not accepts([ord(c) for c in "abrab"])


def test_nothing_to_learn_from_and_empty_table(spark):
    df = spark.createDataFrame([(1, "some text", None, "")], SCHEMA)
    assert [(r.lang_pred, r.lang_score) for r in identify_languages(df, F.lit(True)).collect()] == [("und", 0.0)]
    assert identify_languages(df.limit(0), F.lit(True)).count() == 0
