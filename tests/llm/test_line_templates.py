"""Boilerplate goes, prose and copied documents stay."""

from __future__ import annotations

import random

from tsreduce.llm.line_templates import drop_recurring_lines


def prose(draw: random.Random, words: int = 12) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def test_varying_templates_go_and_copies_stay(spark):
    draw = random.Random(2)
    rows = []
    for i in range(40):
        notice = f"Copyright by user{i} who keeps all rights reserved here"
        rows.append((i, "\n".join([prose(draw), notice, "", prose(draw), "Yes."]), i % 3))
    copied = "\n".join(prose(draw) for _ in range(5))
    rows += [(100 + i, copied, 0) for i in range(30)]
    rows += [(200, None, 1), (201, "", 1), (202, "\n \n", None), (202, "\n \n", None), (None, copied, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line long")
    result = drop_recurring_lines(docs)
    assert result.columns == [*docs.columns, "dropped_lines"]
    found = result.collect()
    assert len(found) == len(rows)
    before = {r[0]: r[1] for r in rows}
    for row in found:
        if row.doc_id is not None and row.doc_id < 40:
            assert row.dropped_lines == 1
            assert row.text == "\n".join(x for x in before[row.doc_id].split("\n") if not x.startswith("Copyright"))
        else:
            assert (row.text, row.dropped_lines) == (before[row.doc_id], 0)
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_refrain_of_one_document_stays(spark):
    draw = random.Random(3)
    song = "\n".join(f"{prose(draw)}\nand so we sail away" for _ in range(30))
    docs = spark.createDataFrame([(1, song)] + [(i, prose(draw)) for i in range(2, 20)], "doc_id long, text string")
    assert drop_recurring_lines(docs).filter("dropped_lines > 0").count() == 0


def test_passages_of_several_lines_go_and_edited_copies_stay(spark):
    draw = random.Random(4)
    passage = "All rights are with us\nask before you print this\nor write to our office"
    rows = [(i, f"{prose(draw, 40)}\n{passage}") for i in range(12)]
    original = [prose(draw, 20) for _ in range(6)]
    for i in range(100, 300):  # made-up copies, each with one word changed
        lines = [x.split() for x in original]
        draw.choice(lines)[draw.randrange(20)] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, lines))))
    dropped = {r.doc_id: r.dropped_lines for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert dropped == {i: 3 if i < 100 else 0 for i, _ in rows}


def test_fields_vary_also_where_each_value_is_frequent(spark):
    draw = random.Random(5)
    rows = [(i, f"{prose(draw, 30)}\nPosted by user{i % 30} on day{i // 30} from mobile") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert drop_recurring_lines(docs).filter("dropped_lines = 1").count() == 600
