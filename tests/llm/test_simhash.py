"""Fingerprints and their groups against plain loops."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tsreduce.llm.simhash import fingerprint, keep_one_of_each_group, near_duplicate_groups, near_pairs, smallest_reachable


def groups_by_loops(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_fingerprint_sets_the_bits_of_most_shingles():
    text = "One two\tTHREE four é"
    shingles = ["one two three", "two three four", "three four é"]
    values = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    assert fingerprint(text) == sum(1 << i for i in range(64) if sum(v >> i & 1 for v in values) > 1.5)
    assert fingerprint("a B") == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(" \n") == fingerprint("") == 0


@pytest.mark.parametrize("largest", [20_000, 8])
def test_links_join_all_codes_within_three_bits(spark, largest):
    draw = random.Random(5)
    prints = [0, 1 << 63, (1 << 64) - 1]
    for _ in range(60):
        code = draw.getrandbits(64)
        for _ in range(draw.randint(1, 8)):
            code ^= sum(1 << i for i in draw.sample(range(64), draw.randint(0, 4)))
            prints.append(code)
    prints = list(dict.fromkeys(prints))
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    found = smallest_reachable(near_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 3, largest))
    root = {r.node: r.root for r in found.collect()}
    wanted = groups_by_loops(dict(enumerate(prints)), 3)
    assert len({*wanted.values()}) < len(prints)
    for i in wanted:
        for j in wanted:
            assert (wanted[i] == wanted[j]) == (root.get(signed[i], signed[i]) == root.get(signed[j], signed[j]))


def test_long_chains_shrink_to_their_smallest_node(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert smallest_reachable(links).filter("root = 0").count() == 500


def test_groups_of_odd_rows_and_the_document_that_stays(spark):
    draw = random.Random(1)
    long = " ".join(draw.choice(["ab", "cd", "ef", "gh", "ij"]) + str(draw.randint(0, 99)) for _ in range(400))
    rows = [(9, long, "x"), (4, long, "x"), (5, long + " end", None), (5, long + " end", None), (6, None, "y"), (7, "", "y"),
            (8, "quite another text", "z"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {
        (9, 4), (4, 4), (5, 4), (6, 6), (7, 6), (8, 8)}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 6, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
