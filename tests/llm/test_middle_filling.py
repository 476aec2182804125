"""Cuts, forms and restored texts against a direct reading of each text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tsreduce.llm import middle_filling
from tsreduce.llm.middle_filling import ChunkMemory, Units, document_middle_filling, fill_in_middle, original_text

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def directly(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["alpha", "Beta", "é", "naïve", "x1", "12", "  ", "\n", "😀", "<", "P>", "<S", "."]
    shared = " ".join(draw.choice(words) for _ in range(4000))
    texts: list[str | None] = [None, "", "a", "é", " ", "abc", "<P>", "a<M>b", "<<P", "x" * 50_000, "é" * 20_000, "ab" * 9000 + "é" + "cd" * 9000]
    texts += [f"{i} {shared[draw.randrange(99):]}" for i in range(20)]
    return texts + ["".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(300)]


def test_exercises_equal_a_direct_reading_and_can_be_undone(spark):
    texts = made_up_texts()
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(1_000_000_007, texts[20], None)] * 2 + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) - 1
    wanted = {doc: (directly(doc, text), text or "") for doc, text, _ in rows}
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert (tuple(row[1:6]), row.back) == wanted[row.doc_id]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shared_chunks_are_read_once(monkeypatch):
    draw = random.Random(1)
    shared = "".join(draw.choice("abc def. ") for _ in range(60_000))
    texts = [f"{'x' * i} {shared}".encode() for i in range(5)]
    read = []
    count = middle_filling.unit_starts
    monkeypatch.setattr(middle_filling, "unit_starts", lambda data: read.append(len(data)) or count(data))
    units = Units(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), ChunkMemory())
    assert units.count.tolist() == [len(UNIT.findall(text.decode())) for text in texts]
    assert sum(read) < 1.2 * len(shared)


def test_job_gives_checksums_of_exercise_and_text(spark, tmp_path):
    texts = ["One two, three.", None, "vier <S> fünf"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_middle_filling(spark, str(tmp_path)).collect():
        *first, output = directly(row.doc_id, texts[row.doc_id])
        assert tuple(row[1:5]) == tuple(first)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
