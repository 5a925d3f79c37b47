import os

from spendlens.sources.delimited import parse_csv_lines, read_raw_csv

COLS = ("a", "b", "c")


def test_parse_lines_quotes_and_short_lines(spark):
    # Made-up lines: a quoted field with a comma and doubled quotes, blanks, short and long lines.
    lines = [
        ("f1", 1, "A,B,C"),
        ("f1", 2, '0012,"Smith, ""Jr""", x '),
        ("f1", 3, ',\t,'),
        ("f1", 4, "only"),
        ("f1", 5, "1,2,3,4,5"),
        ("f1", 6, "0012,\"Smith, \"\"Jr\"\"\", x "),
        ("f2", 1, "A,B,C"),
        ("f2", 2, '"",n/a, '),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r["file_name"], r["line_no"]): (r["a"], r["b"], r["c"]) for r in parse_csv_lines(df, COLS).collect()}
    assert len(got) == 6
    assert got[("f1", 2)] == ("0012", 'Smith, "Jr"', " x ")
    assert got[("f1", 3)] == (None, "\t", None)
    assert got[("f1", 4)] == ("only", None, None)
    assert got[("f1", 5)] == ("1", "2", "3")
    assert got[("f1", 6)] == got[("f1", 2)]
    assert got[("f2", 2)] == (None, "n/a", " ")


def test_csv_file_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Prscrbr_NPI,Name,Tot\n")
        fh.write('0012345678,"Doe, ""J""",  7 \n')
    df = read_raw_csv(spark, path)
    assert df.columns == ["prscrbr_npi", "name", "tot"]
    assert tuple(df.first()) == ("0012345678", 'Doe, "J"', "  7 ")
