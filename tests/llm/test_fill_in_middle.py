"""Fill-in-the-middle texts: exact round trips and cuts between units."""

import re

from pyspark.sql import functions as F

from creditspark.llm.fill_in_middle import fill_in_middle, original_text, unit_ends

TEXTS = [None, "", "a", "\n", "two words", "naïve café 12\t", "a<P>b", "<", "<P", "x" * 3000, "日本 語 ok", "P><S <M x>" * 9, "a b " * 5000]


def test_unit_ends_do_not_depend_on_the_pieces():
    for text in filter(None, TEXTS):
        want = [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        assert [unit_ends(text, most).tolist() for most in (1, 7, 1 << 20)] == [want] * 3


def test_texts_come_back_and_cuts_fall_between_units(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(400)] + [(None, "no id", "x"), (7, TEXTS[7], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(table).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    forms = set()
    for (own, text, _), row in zip(sorted(rows, key=str), sorted(made, key=lambda r: str((r["doc_id"], r["back"] or None)))):
        assert row["back"] == (TEXTS[own % len(TEXTS)] or "" if own is not None else "no id")
        forms.add(row["form"])
        borders = [0, *unit_ends(row["back"])]
        assert row["n"] == len(borders) - 1
        if row["form"] == "plain":
            assert row["prefix_chars"] is row["middle_chars"] is None
        else:
            assert {row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]} <= set(borders)
            assert "<P>" not in row["back"]
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0
