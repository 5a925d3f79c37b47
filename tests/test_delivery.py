"""Made-up deliveries of a few lines each."""

import csv
import io

import pytest

from spendlens.plans.stages import RAW_SCHEMA, Layout, Pipeline
from spendlens.profile import RAW_COLUMNS
from spendlens.sources.tables import TableStore
from tests.rows import DEFAULT_RAW

LINES = "file_name string, line_no bigint, line string"


def written(name, columns, rows):
    """A file's lines, with its columns in the given order."""
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([columns, *([{**DEFAULT_RAW, **r}.get(c.lower(), "x") for c in columns] for r in rows)])
    return [(name, i + 1, line) for i, line in enumerate(out.getvalue().splitlines())]


ROWS = [{}, {"prscrbr_last_org_name": 'Quill, "Q"', "tot_drug_cst": "1,000.25"}, {"tot_clms": "0"}, {}]


@pytest.fixture()
def pipe(spark, scratch_dir):
    return Pipeline(spark, TableStore(scratch_dir), Layout())


def test_column_order_does_not_matter(spark, pipe):
    plain = written("a.csv", RAW_COLUMNS, ROWS)
    turned = written("a.csv", [c.title() for c in reversed(RAW_COLUMNS)], ROWS)
    reports, stored = [], []
    for lines in (plain, turned):
        reports.append(pipe.accept_delivery(spark.createDataFrame(lines, LINES), 2022).collect())
        stored.append(sorted(pipe.store.read(spark, pipe.layout.bronze(2022), RAW_SCHEMA).collect(), key=repr))
    assert reports[0] == reports[1] == [("a.csv", 4, 0, [], [], True, 3, 412.80 * 2 + 1000.25)]
    assert stored[0] == stored[1] and len(stored[0]) == 4
    assert 'Quill, "Q"' in {r["prscrbr_last_org_name"] for r in stored[0]}


def test_files_are_judged_by_their_headers(spark, pipe):
    unneeded = [c for c in RAW_COLUMNS if c != "ge65_tot_clms"]
    lines = [
        *written("extra.csv", [*unneeded, "Note", "Area", "NOTE"], ROWS[:1]),
        *written("lacking.csv", [c for c in RAW_COLUMNS if c != "tot_clms"], ROWS),
        *written("twice.csv", [*RAW_COLUMNS, "GNRC_Name"], ROWS),
        *written("header_only.csv", RAW_COLUMNS, []),
        ("headless.csv", 2, "1,2"),
        *written("ragged.csv", RAW_COLUMNS, ROWS[:1]),
        ("ragged.csv", 3, 'only,"two, fields"'),
    ]
    found = {r[0]: tuple(r)[1:] for r in pipe.accept_delivery(spark.createDataFrame(lines, LINES), 2022).collect()}
    assert found == {
        "extra.csv": (1, 0, ["ge65_tot_clms"], ["area", "note"], True, 1, 412.8),
        "lacking.csv": (4, 0, ["tot_clms"], [], False, None, None),
        "twice.csv": (4, 0, ["gnrc_name"], [], False, None, None),
        "header_only.csv": (0, 0, [], [], True, 0, 0.0),
        "headless.csv": (1, 1, sorted(RAW_COLUMNS), [], False, None, None),
        "ragged.csv": (2, 1, [], [], True, 1, 412.8),
    }
    assert pipe.store.read(spark, pipe.layout.bronze(2022), RAW_SCHEMA).count() == 3


def test_rejected_delivery_leaves_the_year_alone(spark, pipe):
    pipe.accept_delivery(spark.createDataFrame(written("a.csv", RAW_COLUMNS, ROWS), LINES), 2022)
    report = pipe.accept_delivery(spark.createDataFrame(written("b.csv", ["Prscrbr_NPI"], ROWS), LINES), 2022)
    assert [r["accepted"] for r in report.collect()] == [False]
    assert pipe.store.read(spark, pipe.layout.bronze(2022), RAW_SCHEMA).count() == 4
    assert pipe.accept_delivery(spark.createDataFrame([], LINES), 2022).count() == 0
