"""Exact copies by a distributed radix partitioning, most significant characters first.

Every round splits the groups that are left by a longer beginning of their texts (and by the
texts' length).  A group of one text is settled, and so is a group whose texts have ended; the
rest go to the next round.  Texts are compared themselves, never digests of them.  Groups are
counted before they are shuffled, so copies of one text, however many, never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.corpus import written

# Characters compared in the first round; each later round compares so many times more.
FIRST_CHARS = 64
WIDEN = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest key stays; rows with a null key come last, and of
    rows that share text and key exactly one stays.  Null texts count as empty.  With ``carry``
    the input row comes along as the struct ``row``, so names never clash.
    """
    row = F.struct(*docs.columns) if carry else F.lit(None).cast("string")
    left = docs.select(
        F.col(key).alias("doc_id"),
        F.sha2(normalized(F.col(text)), 256).alias("text_sha256"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        normalized(F.col(text)).alias("rest"),
        row.alias("row"),
    )
    settled, width = [], FIRST_CHARS
    while True:
        split = ["chars", "beginning"]
        keyed = left.withColumn("beginning", F.left("rest", F.lit(width)))
        groups = keyed.groupBy(*split).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        done = (F.col("group_size") == 1) | (F.col("chars") <= width)
        level = written(
            keyed.join(groups, split)
            .withColumn("done", done)
            .withColumn("rest", F.when(~F.col("done"), F.col("rest")))
            .drop("beginning"),
            "copies",
        )
        settled.append(level.where("done").drop("rest", "chars", "done"))
        left = level.where("not done").select("doc_id", "text_sha256", "chars", "rest", "row")
        if left.isEmpty():
            break
        width *= WIDEN
    result = settled[0]
    for level in settled[1:]:
        result = result.unionByName(level)
    return _one_of_each(result, carry)


def _one_of_each(rows: DataFrame, carry: bool) -> DataFrame:
    """Mark the row that stays; where copies share the largest key too, the first of them as written."""
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] + ["row"] * carry
    marked = rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    kept = marked.where(F.col("kept") & (F.col("group_size") > 1))
    if kept.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return marked.select(columns)
    # The number tells such rows apart; it is stored so that it stays the same from here on.
    numbered = written(marked.withColumn("number", F.monotonically_increasing_id()), "numbered")
    others = (
        numbered.where("kept")
        .withColumn("place", F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("number")))
        .where("place > 1")
        .select("number", F.lit(True).alias("surplus"))
    )
    return (
        numbered.join(others, "number", "left")
        .withColumn("kept", F.col("kept") & F.col("surplus").isNull())
        .select(columns)
    )
