"""Readers of the corpus tables, and settings that bound the memory of Python workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.session import scratch_dir

# A batch sent to a Python worker holds at most this many rows and about this many bytes, so
# that a run of very long texts cannot fill a worker's memory.
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``<root>/<name>.parquet``."""
    bound_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts lineage and survives lost executors."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_of(rows: int, total: int) -> float:
    """The share of ``total`` rows that gives about ``rows``."""
    return min(1.0, rows / max(total, 1))


def in_share(key: str, share) -> Column:
    """Whether a row belongs to a sample of ``share`` (0 to 1), spread evenly by a hash of ``key``.

    The hash is compared with 53 bits, so a share of one in a million billion still works.
    """
    return F.shiftrightunsigned(F.xxhash64(key), 11) * F.lit(2.0**-53) < share


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of a table of any size, always the same ones."""
    return df.where(in_share(key, share_of(rows, df.count())))


def held_out(key: str, folds: int, fold: int):
    """Whether a row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
