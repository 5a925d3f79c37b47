import pytest
from pyspark.sql import functions as F

from spendlens.functions import guarded_ratio, is_vaccine, parse_decimal, parse_whole, squash_text
from spendlens.profile import VACCINE_FRAGMENTS, VACCINE_WORDS


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


WHOLE = {
    "7,045,112": 7045112,
    "  88": 88,
    "31.0": 31,
    "640.75": 640,
    "-640.75": -640,
    "+5": 5,
    "2e4": 20000,
    "9223372036854775807": 9223372036854775807,
    "9223372036854775808": None,
    "6e22": None,
    "Infinity": None,
    "NaN": None,
    "\t88": None,
    "88\n": None,
    "8.8.8": None,
    "<11": None,
    "unknown": None,
    "": None,
    None: None,
}
DECIMAL = {
    "903.07": 903.07,
    "1,250,000.5": 1250000.5,
    " 0 ": 0.0,
    ".25": 0.25,
    "8.": 8.0,
    "6e22": 6e22,
    "6e999": None,
    "-Infinity": None,
    "NaN": None,
    "8f": None,
    "$9.10": None,
    "": None,
    None: None,
}


def test_whole_numbers(spark):
    assert _one(spark, parse_whole, list(WHOLE)) == list(WHOLE.values())


def test_decimal_numbers(spark):
    assert _one(spark, parse_decimal, list(DECIMAL)) == list(DECIMAL.values())


def test_text_squash(spark):
    no_break = "north\u00a0shore"
    cases = {"East  \t End ": "East End", "\x0b\fQuay\r\n7": "Quay 7", " \t ": None, "": None, None: None, no_break: no_break}
    assert _one(spark, squash_text, list(cases)) == list(cases.values())
    assert _one(spark, lambda c: squash_text(c, upper=True), ["naïve  étude", "or"]) == ["NAÏVE ÉTUDE", "OR"]


VACCINES = ["MARSH FEVER VACCINE", "RIVER POX VAC,LIVE", "DUSK COUGH TOXOID", "OWL FLU VACC 2021/PF", "ELM RASH ANTIGEN"]
NOT_VACCINES = ["VACORIL", "SORBITREL SODIUM", "EVACUOL", "VACCINES", None]


def test_vaccine_rule(spark):
    rule = lambda c: is_vaccine(c, VACCINE_WORDS, VACCINE_FRAGMENTS)
    assert _one(spark, rule, VACCINES) == [True] * len(VACCINES)
    assert not any(_one(spark, rule, NOT_VACCINES))
    # Accented letters are word characters too.
    assert _one(spark, rule, ["ÉVAC", "VAC-É"]) == [False, True]


@pytest.mark.parametrize("num,den,expected", [(10.0, 4.0, 2.5), (1.0, 0.0, None), (1.0, -2.0, None), (1.0, None, None)])
def test_guarded_ratio(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n double, d double")
    assert df.select(guarded_ratio("n", "d")).first()[0] == expected


def test_numbers_at_the_edges(spark):
    from spendlens.functions import parse_decimal, parse_whole

    cases = {"9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-12.9": -12, "+5": 5, "1e3": 1000, "": None, " ,": None,
             "000000000000000000007": 7, "1e999": None, "-1e999": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_whole("t").alias("w"), parse_decimal("t").alias("d"))
    rows = {r.t: r for r in df.collect()}
    assert {t: r.w for t, r in rows.items()} == cases
    assert rows["1e999"].d is None and rows["-1e999"].d is None and rows["-12.9"].d == -12.9 and rows[""].d is None
