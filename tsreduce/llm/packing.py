"""Training batches of documents of similar length, with as little padding as can be.

Each document is padded to the upper bound of its length bucket. Dynamic programming over the
histogram of all lengths finds the bounds with the least padding in total, and each bucket is cut
into batches whose padded size fits a token budget.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.llm.byte_level import rank_file
from tsreduce.llm.texts import id_and_text, pieces
from tsreduce.operators.materialize import materialize
from tsreduce.sources.tables import table

# Documents of a bucket that are numbered in one task.
_NUMBERED = 100_000


def best_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that cost the least padding for the counted lengths.

    With C and S the running counts and summed lengths, a bucket of the lengths i+1..j costs
    L[j] * (C[j] - C[i]) - (S[j] - S[i]). For growing j the best i is found on the lower hull of
    lines of slope -C[i], so each bucket takes one pass over the distinct lengths.
    """
    lengths = sorted(histogram)
    counts, sums = [0], [0]
    for length in lengths:
        counts.append(counts[-1] + histogram[length])
        sums.append(sums[-1] + histogram[length] * length)
    n = len(lengths)
    if not n:
        return []
    cost = [0] + [lengths[j] * counts[j + 1] - sums[j + 1] for j in range(n)]  # with one bucket
    came = [[0] * (n + 1)]
    for _ in range(1, min(buckets, n)):
        hull: list[tuple[int, int, int]] = []  # slope, height, i
        first, new, origin = 0, [0] * (n + 1), [0] * (n + 1)
        for j in range(1, n + 1):
            i = j - 1
            slope, height = -counts[i], cost[i] + sums[i]
            while len(hull) - first >= 2:
                (a, b, _), (c, d, _) = hull[-2], hull[-1]
                if (height - b) * (a - c) > (d - b) * (a - slope):
                    break
                hull.pop()
            hull.append((slope, height, i))
            x = lengths[j - 1]
            while len(hull) - first >= 2 and hull[first + 1][0] * x + hull[first + 1][1] <= hull[first][0] * x + hull[first][1]:
                first += 1
            new[j] = hull[first][0] * x + hull[first][1] + x * counts[j] - sums[j]
            origin[j] = hull[first][2]
        cost = new
        came.append(origin)
    bounds, j = [], n
    for origin in reversed(came):
        if j:
            bounds.append(lengths[j - 1])
            j = origin[j]
    return bounds[::-1]


def pack(lengths: DataFrame, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """A bucket and a batch for each row of ``doc_id`` and ``n_tokens``.

    Returns ``doc_id``, ``n_tokens``, ``padded_length``, ``batch`` (the bucket's bound, a section of
    the bucket and a number, as text) and ``place`` in the batch. All rows of a batch together have
    at most ``budget`` padded tokens; only a document longer than that has a batch of its own that
    exceeds it. Only a section's last batch may be unfilled. Repeated rows are packed each.
    """
    lengths = materialize(lengths.select("doc_id", "n_tokens"))
    # There are at most about sqrt(2 * all tokens) distinct lengths.
    histogram = {row[0]: row[1] for row in lengths.groupBy("n_tokens").count().collect()}
    bounds = best_bounds(histogram, buckets)
    if not bounds:
        return lengths.select("doc_id", "n_tokens", F.col("n_tokens").alias("padded_length"),
                              F.lit("").alias("batch"), F.lit(0).cast("long").alias("place"))
    held = dict.fromkeys(bounds, 0)
    bucket = 0
    for length in sorted(histogram):
        bucket += length > bounds[bucket]
        held[bounds[bucket]] += histogram[length]
    padded = F.lit(bounds[-1])
    sections = F.lit(held[bounds[-1]] // _NUMBERED + 1)
    for bound in reversed(bounds[:-1]):
        padded = F.when(F.col("n_tokens") <= bound, bound).otherwise(padded)
        sections = F.when(F.col("n_tokens") <= bound, held[bound] // _NUMBERED + 1).otherwise(sections)
    order = Window.partitionBy("padded_length", "section").orderBy("spread", "doc_id")
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.lit(1), F.col("padded_length")))).cast("long")
    spread = F.xxhash64("doc_id", F.monotonically_increasing_id())  # also for repeated ids
    return (lengths.withColumn("padded_length", padded.cast("long")).withColumn("spread", spread)
            .withColumn("section", F.pmod("spread", sections))
            .withColumn("at", F.row_number().over(order) - 1)
            .select("doc_id", "n_tokens", "padded_length",
                    F.concat_ws("-", "padded_length", "section", F.floor(F.col("at") / fits)).alias("batch"),
                    (F.col("at") % fits).cast("long").alias("place")))


def token_lengths(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` (with one end token) under a byte-level vocabulary; a missing text is empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = rank_file(ranks).encode_ordinary
        for batch in pieces(batches):
            counts = [len(encode(text)) + 1 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_tokens long")


def pack_documents(docs: DataFrame, ranks: str | None = None, **options) -> DataFrame:
    """Batches of whole documents for a trainer; ``options`` are those of ``pack``."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_lengths(docs, ranks), **options)


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length buckets and token-budget batches for all documents."""
    return pack_documents(table(spark, folder, "documents"))
