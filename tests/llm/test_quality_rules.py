"""Made-up words stand in for prose in these tests."""

import random
import re
from collections import Counter

from spendlens.llm.quality_rules import quality_verdicts

SCHEMA = "doc_id long, text string, n_words string"


def measures(text):
    w = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "a a a a a", "é# b*\nx\r\nx\n\nx\n x", "a b\u0085c d\x1ce"]
    for n in (10, 60, 400, 3000):
        words = [rng.choice(["the", "of", "and", "#x", "<b>", "ñu", "word", "more", "rain"]) + rng.choice(["", "", str(rng.randint(0, n))]) for _ in range(n)]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words))
    out = quality_verdicts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(out) == len(texts)
    for r in out:
        m = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == m, texts[r.doc_id]
        assert r.base_failed == (m[0] < 50 or 100 * m[4] > 50 * m[0])
        assert not (r.base_failed and r.kept)


def test_prose_is_kept_and_noise_is_not(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 9)))
    prose = " ".join(rng.choice(["the", "of", "and", word(), word(), word()]) for _ in range(200))
    noise = " ".join(word() + "###" for _ in range(200))
    out = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame([(1, prose, ""), (2, noise, "")], SCHEMA)).collect()}
    assert out == {1: True, 2: False}


def test_no_user_functions_and_empty_table(spark, capsys):
    df = quality_verdicts(spark.createDataFrame([], SCHEMA))
    assert df.count() == 0
    df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_lines_of_rare_line_ends_hold_words(spark):
    """U+0085 and U+2028 end lines for a pattern's `$`, but are word characters here."""
    text = "\u0085\n\u0085\n\u2028\n\u2028\n \n \n"
    assert quality_verdicts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().n_dup_lines == 2
