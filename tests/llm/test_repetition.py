"""Counts and repeats against plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tsreduce.llm.repetition import covered, longest_repeats, repetition_rules


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_longest_repeats_equal_a_search_of_all_pairs():
    draw = random.Random(6)
    for _ in range(200):
        docs = [[draw.randint(0, 2) for _ in range(draw.randint(1, 25))] for _ in range(4)]
        wanted = []
        for doc in docs:
            for i in range(len(doc)):
                best = 0
                for j in range(len(doc)):
                    n = 0
                    while i != j and max(i, j) + n < len(doc) and doc[i + n] == doc[j + n]:
                        n += 1
                    best = max(best, n)
                wanted.append(best if best > 1 else 0)
        found = longest_repeats(np.concatenate(docs).astype(np.int64), np.repeat(np.arange(4), [len(x) for x in docs]))
        assert found.tolist() == wanted
    assert covered(np.array([0, 2, 0, 0, 1])).tolist() == [False, True, True, False, True]


def test_measures_and_verdicts_of_odd_texts(spark):
    draw = random.Random(7)
    clean = " ".join(f"w{i}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n\t", "a\nb\na\n\na \nb", "é# ö* | <x>\nß", clean, f"{passage} {clean} {passage}", f"{clean} {passage} x {passage}" * 2,
             "spam " * 5000, "\n".join(draw.choice(["one two three", "four", "#"]) for _ in range(200))]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(5, clean, None)], "doc_id long, text string, kept string")
    rows = repetition_rules(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        own = counted(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == own
        assert row.base_failed == (own[0] < 50 or own[4] * 2 > own[0])
    assert {row.doc_id for row in rows if row.kept} == {5}
    assert {row.doc_id: row.n_covered_words for row in rows}[6] == 120
    assert repetition_rules(docs.limit(0)).count() == 0
