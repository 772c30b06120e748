"""Picking rows per group: first row by an order, top-k, most frequent value.

All three run as one shuffle on the group key.  ``first_per_key`` and
``top_k_per_group`` are a ``row_number`` filter, which Spark plans as a
``WindowGroupLimit`` on both sides of the exchange: each map task keeps only
its best k rows per key before shuffling, so a key holding a large share of
the rows is cut down before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _cols(names: str | Sequence[str | Column]) -> list[Column]:
    if isinstance(names, str):
        names = [names]
    return [F.col(n) if isinstance(n, str) else n for n in names]


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (one row per key)."""
    window = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k."""
    window = Window.partitionBy(*_cols(group)).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(window))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("long"))


def most_frequent(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    alias: str,
    null_wins_last: bool = True,
) -> DataFrame:
    """Per group, the value occurring in the most rows; ties go to the smallest.

    NULL is a candidate only when every value of the group is NULL (or, with
    ``null_wins_last=False``, NULL competes like any other value).  Counting
    runs as a partial then final aggregate on (group, value); the pick then
    aggregates the much smaller per-value counts on the group alone.
    """
    keys = [group] if isinstance(group, str) else list(group)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    null_rank = F.col(value).isNull() if null_wins_last else F.lit(False)
    # Struct ordering compares fields left to right: non-NULL first, then the
    # highest count, then the smallest value (NULLs order first among equals).
    best = F.min(F.struct(null_rank.alias("a"), (-F.col("__n")).alias("b"), F.col(value).alias("c")))
    return counts.groupBy(*keys).agg(best.getField("c").alias(alias))
