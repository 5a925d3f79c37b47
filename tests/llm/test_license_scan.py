"""Made-up words stand in for prose in these tests."""

import random

from spendlens.llm.license_scan import NOTICES, scan_licenses

SCHEMA = "doc_id long, text string, license string"


def test_every_notice_is_found_anywhere_and_prose_is_clean(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows, expected = [], {}
    for name, notices in NOTICES.items():
        for notice in notices:
            for before in (0, 1, 2, 3, 4, 200):
                expected[len(rows)] = name
                rows.append((len(rows), f"{prose(before)} {notice.upper()}\n{prose(before)}", "x"))
    clean = len(rows)
    rows += [(clean + i, t, None) for i, t in enumerate([None, "", "the MIT License", "released under the", prose(5000), "under the terms of the license"])]
    out = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == len(rows)
    assert all(out[i].licenses == [name] for i, name in expected.items())
    assert all(out[i].licenses == [] and out[i].containment == 0 for i in range(clean, len(rows)))


def test_edited_notice(spark):
    notice = NOTICES["BSD"][0].replace("Redistribution and use", "Use")
    out = scan_licenses(spark.createDataFrame([(1, f"a b {notice} c d", "")], SCHEMA)).first()
    assert out.licenses == ["BSD"] and 0.75 <= out.containment < 1


def test_other_versions_and_relatives_are_not_taken_for_a_license(spark):
    gpl, mpl = NOTICES["GPL-3.0"], NOTICES["MPL-2.0"][0]
    texts = {
        gpl[0].replace("version 3", "version 1"): [],
        mpl.replace("2.0", "1.1"): [],
        gpl[1].replace("GNU", "GNU Lesser"): ["LGPL-3.0"],
        gpl[1].replace("GNU", "GNU Affero"): ["AGPL-3.0"],
        f"{gpl[0]} {NOTICES['GPL-2.0'][0]}": ["GPL-3.0", "GPL-2.0"],
    }
    out = scan_licenses(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [r.licenses for r in sorted(out, key=lambda r: r.doc_id)] == list(texts.values())


def test_no_user_functions_and_empty_table(spark, capsys):
    df = scan_licenses(spark.createDataFrame([], SCHEMA))
    assert df.count() == 0
    df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
