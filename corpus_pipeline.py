"""From raw documents to training batches, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the same columns; the last one returns batches. A stage's result is written and read again before
the next one starts, so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.decontamination import drop_contaminated
from tsreduce.llm.line_templates import drop_recurring_lines
from tsreduce.llm.packing import pack_documents
from tsreduce.llm.quality_classifier import held_out, keep_good
from tsreduce.llm.simhash import keep_one_of_each_group
from tsreduce.session import new_output_dir
from tsreduce.sources.tables import table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a quarter of the labels stays unseen."""
    return keep_good(docs, table(spark, sf_dir, "labels").filter(~held_out("doc_id", 4, 2)))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut boilerplate lines out of the texts; every document stays."""
    cut = drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def make_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Length buckets and token-budget batches of what is left."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("boilerplate", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("batches", make_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; stages are written below the shared folder."""
    out = new_output_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
