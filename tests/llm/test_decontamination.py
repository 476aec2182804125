"""Edit distances against a full table, and leaks that were put into texts."""

from __future__ import annotations

import random

from tsreduce.llm.decontamination import drop_contaminated, find_leaks, least_distance


def by_table(pattern: str, text: str) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_distance_equals_the_full_table():
    draw = random.Random(3)
    for _ in range(300):
        pattern = "".join(draw.choices("abc", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abc", k=draw.randint(0, 120)))
        assert least_distance(pattern, text) == by_table(pattern, text)


def test_leaks_are_found_with_edits_and_clean_texts_stay(spark):
    draw = random.Random(9)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefghijklm", k=draw.randint(2, 8))) for _ in range(n))

    items = [(i, prose(30)) for i in range(20)] + [(50, None), (51, ""), (52, "too short"), (3, None)]
    edited = items[4][1][:40] + "zz" + items[4][1][41:90] + items[4][1][92:]
    texts = [prose(200), prose(50) + " " + items[0][1] + " " + prose(50), items[1][1].upper().replace(" ", "\n  "), prose(20) + edited + prose(5),
             None, "", items[2][1][:60], "too short", prose(20_000) + items[5][1] + " " + items[6][1]]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(1, texts[1], 1)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in find_leaks(docs, bench).collect()}
    assert found == {(1, 0): 0, (2, 1): 0, (3, 4): found[3, 4], (8, 5): 0, (8, 6): 0} and 1 <= found[3, 4] <= 5
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6, 7]
    assert find_leaks(docs.limit(0), bench).count() == find_leaks(docs, bench.limit(0)).count() == 0
    assert drop_contaminated(docs, bench.limit(0)).count() == len(texts) + 1
