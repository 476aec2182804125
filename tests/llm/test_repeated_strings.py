"""Removed bytes against a dictionary of all strings."""

from __future__ import annotations

import random

import pytest

from tsreduce.llm import repeated_strings
from tsreduce.llm.repeated_strings import LENGTH, remove_repeated_strings


def by_dictionary(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, bytes]]:
    seen, result = set(), {}
    for doc, text in sorted({(doc, text or "") for doc, text in docs}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if data[i:i + LENGTH] in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(data[i:i + LENGTH])
        spans = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        result[doc] = (len(data), sum(gone), spans, bytes(x for x, y in zip(data, gone, strict=True) if not y))
    return result


@pytest.mark.parametrize(("largest", "slice_bytes"), [(10_000, 1 << 20), (2, 1 << 20), (10_000, 150)])
def test_removed_bytes_equal_those_of_a_dictionary(spark, monkeypatch, largest, slice_bytes):
    monkeypatch.setattr(repeated_strings, "SLICE", slice_bytes)
    draw = random.Random(12)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdé", k=draw.randint(2, 6))) for _ in range(n))

    passages = [prose(40) for _ in range(6)]
    texts = [None, "", "short", prose(15)[:99], "ab" * 400, "x" * 300, "Again and " * 60, "ab" * 60]
    for _ in range(60):
        parts = [draw.choice([prose(draw.randint(1, 60)), draw.choice(passages), draw.choice(passages)[draw.randint(0, 60):]]) for _ in range(draw.randint(1, 5))]
        texts.append(" ".join(parts))
    for _ in range(20):
        copy = list(draw.choice(texts[8:60]))
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = "Z"
        texts.append("".join(copy))
    ids = draw.sample(range(1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    rows += [rows[20], rows[20], (None, passages[0])]
    docs = spark.createDataFrame([(doc, text, 0) for doc, text in rows], "doc_id long, text string, span int").repartition(7)
    wanted = by_dictionary(rows[:-1])
    found = remove_repeated_strings(docs, largest=largest).collect()
    assert len(found) == len(rows) - 1
    for row in found:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == wanted[row.doc_id]
    assert remove_repeated_strings(docs.limit(0)).count() == 0
