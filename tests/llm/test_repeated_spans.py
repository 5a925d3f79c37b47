"""Made-up words stand in for prose in these tests."""

import random

from spendlens.llm.repeated_spans import remove_repeated_spans


def prose(seed: int, sentences: int) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randint(2, 8)))
    return " ".join(" ".join(word() for _ in range(rng.randint(4, 14))).capitalize() + "." for _ in range(sentences))


def cleaned(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, block string")
    return {r.doc_id: r for r in remove_repeated_spans(df, **options).collect()}


def test_shared_passage_stays_in_its_first_document_only(spark):
    shared = prose(99, 7)
    rows = [
        (3, f"{prose(1, 4)} {shared} {prose(2, 4)}", "x"),
        (1, f"{prose(3, 3)} and so on {shared}", "y"),
        (7, f"{shared}\n{prose(4, 2)}", None),
        (8, prose(5, 30), "z"),
        (9, None, "n"),
        (10, "", "e"),
        (11, "\n  \t", "s"),
    ]
    out = cleaned(spark, rows)
    assert out[1].text == rows[1][1] and out[8].text == rows[3][1]
    assert out[3].text == f"{prose(1, 4)} {prose(2, 4)}"
    assert out[7].text == prose(4, 2)
    assert out[9].text is None and out[10].text == "" and out[11].text == "\n  \t"
    assert out[7].block is None and out[3].block == "x"


def test_copies_and_repeats_within_a_document(spark):
    text = prose(7, 12)
    out = cleaned(spark, [(2, text, ""), (1, text, ""), (5, f"{prose(8, 6)} {prose(8, 6)}", "")])
    assert out[1].text == text and out[2].text == ""
    assert out[5].text.strip() == prose(8, 6)


def test_short_common_sentences_stay(spark):
    rows = [(i, f"{prose(i, 3)} Released under the same terms. {prose(50 + i, 3)}", "") for i in range(20)]
    out = cleaned(spark, rows)
    assert all(out[i].text == text for i, text, _ in rows)


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randint(4, 9))) for _ in range(n))


def test_passages_are_cut_to_the_word_wherever_sentences_end(spark):
    for n in (25, 26, 40, 81):
        shared = words(n, n)
        out = cleaned(spark, [(1, f"{words(1, 9)} {shared} {words(2, 9)}", ""), (2, f"{words(3, 30)} {shared} {words(4, 7)}", "")])
        assert shared in out[1].text and out[2].text == f"{words(3, 30)} {words(4, 7)}"
    shared = words(5, 24)
    assert shared in cleaned(spark, [(1, f"{words(1, 9)} {shared}", ""), (2, f"{words(3, 9)} {shared}", "")])[2].text


def test_scripts_without_spaces_or_with_other_sentence_marks(spark):
    rng = random.Random(3)
    chinese = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n)) + "\u3002"
    hindi = lambda n: " ".join("".join(chr(rng.randrange(0x915, 0x939)) for _ in range(5)) for _ in range(n)) + "\u0964"
    for write, gap in ((chinese, ""), (hindi, " ")):
        shared, a, b, c = gap.join([write(20), write(20)]), write(12), write(12), write(12)
        out = cleaned(spark, [(1, gap.join([a, shared]), ""), (2, gap.join([b, shared, c]), "")])
        assert out[1].text == gap.join([a, shared]) and out[2].text == gap.join([b, c])


def test_a_phrase_said_over_and_over_keeps_its_first_place(spark):
    out = cleaned(spark, [(1, "row " * 90, ""), (2, "so " + "row " * 50, ""), (None, "on and " * 40, "")])
    assert out[1].text.split() == ["row"] * 25 and out[2].text.split() == ["so"]
    assert out[None].text.split() == (["on", "and"] * 13)[:25]


def test_empty_table(spark):
    assert cleaned(spark, []) == {}
