"""History maintenance: rewrite the partitioned history without exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.plans.history import row_digest
from offerlake.session import configure, scratch_dir
from offerlake.sources import tables

KEY = schemas.PARTITION_COLUMN
OUTPUT = ["id", "dateCreation", "dateActualisation", schemas.SEARCH_KEY_COLUMN, KEY, "copies"]
# Days with more rows are rewritten in several parts.
PART_ROWS = 200_000


def partitions_with_repeats(history: DataFrame) -> DataFrame:
    """Partitions holding at least one exact repeated row, and in how many parts to rewrite each.

    Found by counting distinct 128-bit row digests, so only 16 bytes per row
    are shuffled.  A digest collision could only make a partition look
    repeated (it is then rewritten exactly, harmlessly); a real repeat is
    never missed.
    """
    digests = history.select(KEY, row_digest(history).alias("digest")).groupBy(KEY, "digest").agg(F.count(F.lit(1)).alias("n"))
    return (
        digests.groupBy(KEY)
        .agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
        .where("most > 1")
        .select(KEY, F.ceil(F.col("rows") / PART_ROWS).alias("parts"))
    )


def rewrite_history(history: DataFrame, target: str, affected: DataFrame) -> None:
    """Write the ``affected`` partitions without their exact repeats to the new folder ``target``.

    No other partition is read or written, and the given history is left alone.  The folder's
    partitions appear together when the write is complete; :func:`with_rewritten` reads them in
    place of the old ones.  Beside the fields of the history, its files hold each row's number of
    ``copies``.

    Whole rows are shuffled once: equal rows meet in one part of their day, which is also how the
    files are written.
    """
    part = F.pmod(row_digest(history)["h1"], F.col("parts")).alias("part")
    rows = history.join(F.broadcast(affected), KEY).select(*history.columns, part).repartition(KEY, "part")
    distinct = rows.groupBy(*history.columns, "part").agg(F.count(F.lit(1)).alias("copies")).drop("part")
    distinct.write.partitionBy(KEY).parquet(target)


def with_rewritten(history: DataFrame, target: str) -> DataFrame:
    """The history with the partitions of ``target`` in place of its own."""
    rewritten = history.sparkSession.read.schema(history.schema).parquet(target)
    days = rewritten.select(KEY).distinct()
    return history.join(days, KEY, "left_anti").select(history.columns).unionByName(rewritten)


def rewrite_without_repeats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Distinct versions of the history with their copy counts; partitions with repeats are rewritten.

    The rewritten partitions go to the new folder ``target``; they are found once, with row digests.
    """
    configure(spark)
    work = scratch_dir(spark, "dedup")
    source = tables.offer_history(spark, root)
    partitions_with_repeats(source).write.parquet(f"{work}/affected")
    affected = spark.read.parquet(f"{work}/affected")
    target = target or f"{work}/history"
    rewrite_history(source, target, affected)
    clean = source.join(F.broadcast(affected), KEY, "left_anti").withColumn("copies", F.lit(1).cast("long"))
    schema = source.select(*OUTPUT[:-1]).schema.add("copies", "long")
    return clean.select(*OUTPUT).unionByName(spark.read.schema(schema).parquet(target).select(*OUTPUT))


HISTORY_DEDUP_REWRITE_SQL = """
SELECT id, dateCreation, dateActualisation, departement_recherche, date_creation, copies
FROM (SELECT *, count(*) AS copies FROM offer_history GROUP BY ALL)
"""
