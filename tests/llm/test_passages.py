"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tsreduce.llm import passages, texts
from tsreduce.llm.passages import PassageAutomaton, document_repeated_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def directly(rows: list[tuple[int, str | None]]) -> set[tuple]:
    first: dict[tuple, int] = {}
    split = [(doc, WORD.findall(text or "")) for doc, text in rows]
    for doc, found in split:
        for i in range(len(found) - 12):
            window = tuple(found[i:i + 13])
            first[window] = min(first.get(window, doc), doc)
    result = set()
    for doc, found in split:
        gone = {j for i in range(len(found) - 12) if first[tuple(found[i:i + 13])] < doc for j in range(i, i + 13)}
        result.add((doc, len(found), len(gone), " ".join(word for j, word in enumerate(found) if j not in gone)))
    return result


def made_up_rows() -> list[tuple[int, str | None]]:
    draw = random.Random(8)
    vocabulary = [*"abcdefgh", "é", "Ω x", "12,"]

    def text(n: int) -> list[str]:
        return [draw.choice(vocabulary) + str(draw.randrange(40)) for _ in range(n)]

    shared = [text(n) for n in (13, 14, 20, 60, 300)]
    rows = []
    for i in range(150):
        parts = text(draw.randrange(15))
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            cut = draw.randrange(len(passage))
            parts += passage[cut:] if draw.random() < 0.3 else passage
            parts += text(draw.randrange(9))
        rows.append((draw.randrange(10_000), draw.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(20_000, None), (20_001, ""), (20_002, " \n"), (20_003, "one two"), (20_004, "la " * 500), (-5, "la " * 30), (20_005, "la " * 12), rows[3], rows[3]]
    return rows + [(rows[5][0], "another text with the same id " + " ".join(shared[3]))]


@pytest.mark.parametrize(("largest", "together", "batch"), [(20_000, 200_000, 4 << 20), (2, 200_000, 4 << 20), (20_000, 50, 4 << 20), (20_000, 200_000, 300)])
def test_removed_words_equal_those_of_a_dictionary(spark, monkeypatch, largest, together, batch):
    monkeypatch.setattr(passages, "TOGETHER", together)
    monkeypatch.setattr(passages, "PATTERNS", 40)
    monkeypatch.setattr(passages, "BATCH_BYTES", batch)
    monkeypatch.setattr(texts.pieces, "__defaults__", ("text", batch))
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x") for row in rows] + [(None, "no id", None)], "doc_id long, text string, spans string").repartition(5)
    found = remove_repeated_passages(docs, largest=largest).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found} == directly(rows)


def test_automaton_tells_the_first_document_of_each_window():
    known = [b"%d" % i for i in range(20)]
    automaton = PassageAutomaton()
    automaton.add(known, 7)
    automaton.add(known[3:17], 2)
    assert automaton.ready().firsts([b"new", *known[:15], b"19"]) == {7: 0b01110}
    assert automaton.firsts(known) == {7: 0b11100111, 2: 0b00011000}


def test_common_stretches_are_located_once(spark):
    line = "a line that very many documents share word for word at the end of theirs"
    docs = spark.createDataFrame([(i, f"{i} {line} {line} {i}") for i in range(3000)], "doc_id long, text string")
    spans = passages.repeated_windows(docs, largest=100)
    assert 2999 <= spans.count() == spans.distinct().count()


def test_empty_table_and_checksums_of_the_job(spark, tmp_path):
    docs = spark.createDataFrame([(1, " ".join("abcdefghijklmnop")), (2, "x " + "\n".join("abcdefghijklmnop") + " y")], "doc_id long, text string")
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in document_repeated_passages(spark, str(tmp_path)).collect()}
    assert found == {1: (16, 0, hashlib.sha256(" ".join("abcdefghijklmnop").encode()).hexdigest()), 2: (18, 16, hashlib.sha256(b"x y").hexdigest())}
