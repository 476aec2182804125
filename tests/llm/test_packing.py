"""Bucket bounds against all choices, and batches that hold every document once."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

from tsreduce.llm.packing import best_bounds, pack, pack_documents


def padding(histogram: dict[int, int], bounds) -> int:
    return sum(count * (min(b for b in bounds if b >= length) - length) for length, count in histogram.items())


def test_bounds_cost_the_least_padding():
    draw = random.Random(3)
    for _ in range(200):
        histogram = {draw.randint(0, 60): draw.randint(1, 9) for _ in range(draw.randint(1, 9))}
        buckets = draw.randint(1, 5)
        choices = (c for n in range(buckets) for c in itertools.combinations(sorted(histogram)[:-1], n))
        best = min(padding(histogram, (*c, max(histogram))) for c in choices)
        bounds = best_bounds(histogram, buckets)
        assert len(bounds) <= buckets and padding(histogram, bounds) == best
    assert best_bounds({}, 4) == []


def test_batches_hold_all_rows_within_the_budget(spark):
    draw = random.Random(4)
    rows = [(i // 2, draw.choice([0, 1, 5, 9, 40, 41, 300, 5000])) for i in range(3000)]
    batches = defaultdict(list)
    for row in pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), budget=1000, buckets=4).collect():
        assert row.n_tokens <= row.padded_length
        batches[row.batch].append(row)
    assert sorted((r.doc_id, r.n_tokens) for b in batches.values() for r in b) == sorted(rows)
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1
        assert sorted(r.place for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 1000


def test_missing_texts_and_empty_tables_are_packed(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (2, "", 7), (3, "word " * 9000, 7)], "doc_id long, text string, place long")
    assert sorted((r.doc_id, r.n_tokens) for r in pack_documents(docs, ranks).collect()) == [(1, 1), (2, 1), (2, 1), (3, 9002)]
    assert pack_documents(docs.limit(0), ranks).count() == 0
