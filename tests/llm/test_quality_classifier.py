"""Held-out accuracy on made-up good and bad texts, and defined scores for odd input."""

from __future__ import annotations

import random

from tsreduce.llm.quality_classifier import keep_good, score_quality


def test_unseen_documents_are_told_apart(spark):
    draw = random.Random(11)
    syllables = ["ta", "ro", "mi", "sel", "un", "per", "ka", "lo"]
    rows, labels = [], []
    for i in range(600):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(draw.randint(20, 200))]
        bad = i % 3 == 0
        rows.append((i, " ".join(word + draw.choice(["###", "$$"]) for word in words) if bad else " ".join(words) + ".", i))
        labels.append((i, int(not bad)))
    rows += [(1000, None, 0), (1001, "", 0), (1001, "", 0), (1002, rows[1][1] * 500, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = spark.createDataFrame([x for x in labels if x[0] % 2] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, known).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    predicted = {r.doc_id: r.predicted for r in scored}
    unseen = [x for x in labels if x[0] % 2 == 0]
    assert sum(predicted[i] == quality for i, quality in unseen) >= 0.97 * len(unseen)
    kept = keep_good(docs, known)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in scored if r.predicted)
    assert {r.score for r in score_quality(docs, known.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), known).count() == 0
