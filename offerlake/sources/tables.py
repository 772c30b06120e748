"""Readers of the raw tables kept under one root folder.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames; projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.session import configure

OFFER_HISTORY = "offer_history"
RESULT_PAGES = "result_pages"
POSTAL_CODES = "postal_codes"
SEARCH_KEYS = "search_keys"
SWEEP_PAGES = "sweep_pages"
BACKFILL_PAGES = "backfill_pages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; the session gets the pipeline's settings (UTC instants) first."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded version of every offer, one row each."""
    return read_table(spark, root, OFFER_HISTORY)


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed API requests, one row per request (a request may land twice)."""
    return read_table(spark, root, RESULT_PAGES)


def sweep_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the full searches, one row per request (a request may land twice)."""
    return read_table(spark, root, SWEEP_PAGES)


def backfill_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of a first load searched by creation windows, one row per request (a request may land twice)."""
    return read_table(spark, root, BACKFILL_PAGES)


def postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw postal lookup with every column as text."""
    raw = read_table(spark, root, POSTAL_CODES)
    return raw.select([F.col(c).cast("string").alias(c) for c in raw.columns])


def search_keys(spark: SparkSession, root: str) -> DataFrame:
    """The search keys every ingestion run must request."""
    return read_table(spark, root, SEARCH_KEYS)


def postal_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The postal lookup as a ``;``-delimited file with a header line.

    Columns bind by header name and stay strings: schema inference would turn
    ``01000`` into ``1000`` and fail on ``2A``.
    """
    return (
        spark.read.option("header", "true")
        .option("sep", ";")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path`` (local, HDFS or an object store) and the path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, without listing what is under it."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def paths_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches ``pattern``."""
    fs, hadoop_path = _file_system(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see only once it is complete."""
    fs, hadoop_path = _file_system(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hadoop_path.getParent(), f"_{hadoop_path.getName()}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(hidden, hadoop_path):
        raise FileExistsError(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def history_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table exists at ``path``.

    Only a missing path counts as "no history yet"; a path that exists but
    cannot be read raises later, so a broken table is never mistaken for a
    first run.
    """
    return path_exists(spark, path)
