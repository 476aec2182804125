"""Cut lineage of an intermediate table that several branches of a job reuse.

``materialize`` suits small tables; ``as_table`` suits hourly ones, of which every branch reads a few columns.

``DataFrame.checkpoint`` writes to the session's reliable checkpoint folder (shared storage on a
cluster), so a lost executor never forces a recomputation from the raw tables. The table is
persisted first: the checkpoint's count fills the cache and the checkpoint files are written from
it, so the plan runs once rather than once for the count and again for the files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tsreduce.session import ensure_checkpoint_dir, new_output_dir
from tsreduce.sources.tables import read_back


def materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = df.checkpoint(eager=True)
    df.unpersist()
    return stored


def as_table(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as a Parquet table on shared storage.

    Checkpoints hold whole rows, uncompressed: about ten times as much for hourly values, read in full by every branch.
    """
    path = new_output_dir(df.sparkSession, "stored")
    df.write.mode("errorifexists").parquet(path)
    return read_back(df, path)
