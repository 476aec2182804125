"""Near copies of documents by 64-bit fingerprints that differ in few bits.

Fingerprints within d bits agree fully on at least one of d + 1 bands. Each distinct fingerprint is
therefore rotated once per band, so that the band comes first, and sorted by Gray rank: numbers
that share leading bits stay together, and neighbours differ in few of the others. Over such a
sorted block lies a tree whose nodes keep the bits that all fingerprints below them share. A search
adds up differences to those shared bits from the top and leaves out a whole group once there are
too many. Linked fingerprints are then joined to groups by rounds of star contraction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import id_and_text, pieces
from tsreduce.operators.materialize import materialize
from tsreduce.sources.tables import table

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BITS = 64
# Children of a tree node, and pairs of fingerprint and node that are compared at once.
FAN, PAIRS = 16, 1 << 20
# Codes that a task searches at once, beside groups that are larger.
TOGETHER = 1 << 17


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Bits that over half of the XXH64 values of a text's word shingles have set; 0 without words."""
    found = _WORD.findall(text.encode().lower())  # bytes lower only A-Z
    if not found:
        return 0
    hashed = xxhash.xxh64_intdigest
    values = np.array([hashed(b" ".join(x), seed) for x in zip(*(found[i:] for i in range(shingle)), strict=False)]
                      or [hashed(b" ".join(found), seed)], "<u8")
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(values), 4096):
        ones += np.unpackbits(values[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


class GrayTree:
    """Shared bits of groups of Gray-sorted codes, level above level, up to at most ``FAN`` nodes."""

    def __init__(self, codes: np.ndarray):
        self.levels = [(codes, np.full(len(codes), ~np.uint64(0)))]  # value and mask of each node
        while len(self.levels[-1][0]) > FAN:
            value, mask = self.levels[-1]
            first = np.arange(0, len(value), FAN)
            ones, zeros = np.bitwise_and.reduceat(value & mask, first), np.bitwise_or.reduceat(value | ~mask, first)
            self.levels.append((ones, ones | ~zeros))

    def near(self, codes: np.ndarray, distance: int, alike: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a place in ``codes`` and a place in the tree's codes within the distance, with the
        same first ``alike`` bits."""
        first = ~np.uint64(0) << np.uint64(_BITS - alike) if alike else np.uint64(0)
        step = max(1, PAIRS // FAN ** 2)
        for start in range(0, len(codes), step):
            code = np.arange(start, min(start + step, len(codes)))
            top = len(self.levels[-1][0])
            yield from self._down(codes, np.repeat(code, top), np.tile(np.arange(top), len(code)), len(self.levels) - 1, distance, first)

    def _down(self, codes, code, node, level, distance, first) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(code), PAIRS):
            c, n = code[at:at + PAIRS], node[at:at + PAIRS]
            value, mask = self.levels[level]
            apart = (codes[c] ^ value[n]) & mask[n]
            close = (np.bitwise_count(apart) <= distance) & (apart & first == 0)
            c, n = c[close], n[close]
            if not level:
                yield c, n
            elif len(c):
                below = (n[:, None] * FAN + np.arange(FAN)).reshape(-1)
                real = below < len(self.levels[level - 1][0])
                yield from self._down(codes, np.repeat(c, FAN)[real], below[real], level - 1, distance, first)


def _spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index that each of n items reaches over the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        a, b = a[a != b], b[a != b]
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(batches: Iterator[pa.RecordBatch], distance: int, alike: int) -> Iterator[pa.RecordBatch]:
    """For each code the smallest one that it reaches in its group, whose first ``alike`` bits are the same.

    Rows are sorted by turn and Gray rank, so a group lies together; groups are searched many at a time.
    """

    def settle(rows: np.ndarray) -> pa.RecordBatch:
        prints = rows[:, 2]
        codes = rows[:, 1].view(np.uint64)
        root = _spanning(len(rows), GrayTree(codes).near(codes, distance, alike))
        linked = root != np.arange(len(rows))
        a, b = prints[linked], prints[root[linked]]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    held = np.zeros((0, 3), np.int64)  # group, code, fingerprint
    for batch in batches:
        held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns], 1)])
        starts = np.flatnonzero(held[1:, 0] != held[:-1, 0]) + 1
        if len(held) >= TOGETHER and len(starts):
            yield settle(np.ascontiguousarray(held[:starts[-1]].T).T)
            held = held[starts[-1]:]
    if len(held):
        yield settle(np.ascontiguousarray(held.T).T)


def _turned(frame: DataFrame, free: int, bands: int, width: int) -> DataFrame:
    """Each code once per band of its last ``free`` bits, rotated so that the band comes first."""
    low = F.col("code").bitwiseAND(F.lit((1 << free) - 1 if free < _BITS else -1))
    high = F.col("code").bitwiseXOR(low)

    def rotated(by: int):
        if not by:
            return F.col("code")
        turned = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, free - by))
        return high.bitwiseOR(turned.bitwiseAND(F.lit((1 << free) - 1 if free < _BITS else -1)))

    turns = F.array(*(F.struct((F.col("turn") * bands + i).alias("turn"), rotated(i * width).alias("code")) for i in range(bands)))
    each = frame.select("fingerprint", F.explode(turns).alias("x")).select("fingerprint", "x.turn", "x.code")
    return each.withColumn("group", F.xxhash64("turn", F.shiftrightunsigned("code", free - width)))


def near_pairs(prints: DataFrame, distance: int, largest: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    ``prints`` has a column ``fingerprint`` without repeats. A band value with over ``largest``
    fingerprints is split again by bands of the bits that are left, and so on. The last split
    leaves so few free bits that a group is bounded.
    """
    bands, free, found = distance + 1, _BITS, None
    level = prints.select("fingerprint", F.col("fingerprint").alias("code"), F.lit(0).cast("long").alias("turn"))
    while level is not None:
        width = free // bands
        level, free = _turned(level, free, bands, width), free - width
        large = materialize(level.groupBy("group").count().filter(F.col("count") > largest).select("group"))
        last = free <= 20 or large.isEmpty()
        ready = level if last else level.join(large, "group", "left_anti")
        gray = F.col("code")
        for shift in (1, 2, 4, 8, 16, 32):
            gray = gray.bitwiseXOR(F.shiftrightunsigned(gray, shift))
        links = (ready.withColumn("gray", gray).repartition("group").sortWithinPartitions("turn", "gray")
                 .select("group", "code", "fingerprint")
                 .mapInArrow(partial(_links, distance=distance, alike=_BITS - free), "a long, b long"))
        found = links if found is None else found.union(links)
        level = None if last else level.join(large, "group", "left_semi").select("fingerprint", "code", "turn")
    return found


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``: the smallest node that each linked one reaches.

    Rounds of large-star and small-star contraction: every node hands its neighbours to the
    smallest of them, until only stars are left. The number of rounds grows with the logarithm of
    the longest chain. Each round is checkpointed, so no lineage builds up.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        links = materialize(small.filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        prints = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of each row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links. Missing and empty texts
    have fingerprint 0 and are linked like others. Copies share a fingerprint and are compared once.
    Rows without an id are left out.
    """
    prints = materialize(id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _fingerprints(batches, shingle), "doc_id long, fingerprint long"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = smallest_reachable(near_pairs(distinct, distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group of near copies, each once."""
    groups = near_duplicate_groups(docs, id_col, **options)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, with fingerprints in hexadecimal."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
