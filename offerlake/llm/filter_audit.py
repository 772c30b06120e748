"""How quality filters interact: what each one removes in every order, alone and on average.

Five filters are judged on every document.  A document fails the same filters whatever their
order, so the documents are counted once, by the set of filters that they fail; 32 counts per part
of the corpus then tell how many documents any coalition of filters removes.  From these 32
removals follow

- every step of every order: the difference of two coalitions that one filter tells apart;
- each filter's Shapley value, its mean removal over all orders: the solution of a least-squares
  problem that weights coalitions by size and makes the shares add up to all removed documents,
  solved in exact fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial
from string import ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A: few words, B: few distinct words, C: many capitals, D: symbols, E: a copy of an earlier text.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
COPY = 1 << FILTERS.index("E")
# The id that a missing one counts as: later than all others.
LAST_ID = (1 << 63) - 1

STEP_TYPE = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_by_text(text: Column) -> Column:
    """Bit set of the filters A to D that a text fails; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    fails = [
        n_words < 200,
        F.size(F.array_distinct(words)).cast("long") * 100 < n_words.cast("long") * 50,
        capitals.cast("long") * 100 > F.length(text).cast("long") * 3,
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, F.lit(1 << k)).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``part``, ``failed``, ``n``, ``good``, ``toxic``): documents by the set of filters they fail.

    Copies are found by the digest of their whole text.  They are counted per text before they
    meet, so a text with any number of copies is a few rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        failed_by_text(F.col("text")).alias("failed"),
    )
    alike = (
        judged.join(marks, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
        .groupBy("digest", "part", "good", "toxic", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit(LAST_ID))).alias("first_id"))
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first_id", "part", "good", "toxic"))
    first = F.when(place == 1, F.lit(1)).otherwise(0)
    split = alike.withColumn("first", first).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct(F.col("failed").alias("failed"), F.col("first").cast("long").alias("n")),
                F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - F.col("first")).alias("n")),
            )
        ),
    )
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def removals(counts: dict[int, int]) -> list[int]:
    """Documents removed by every coalition of filters, from the counts by failed filters."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(ALL + 1)]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's share of all removed documents, by constrained least squares.

    Minimises the sum over coalitions S of w(|S|) * (removed(S) - sum of the shares in S)^2, where
    the shares of all filters add up to removed(all); that condition gives the last row and column
    of the normal equations.
    """
    m = len(FILTERS)
    rows = [[Fraction(0)] * (m + 2) for _ in range(m + 1)]
    for coalition in range(1, ALL):
        size = coalition.bit_count()
        weight = Fraction(m - 1, comb(m, size) * size * (m - size))
        inside = [k for k in range(m) if coalition >> k & 1]
        for i in inside:
            rows[i][-1] += weight * removed[coalition]
            for j in inside:
                rows[i][j] += weight
    for i in range(m):
        rows[i][m] = rows[m][i] = Fraction(1)
    rows[m][-1] = Fraction(removed[ALL])
    return solve(rows)[:m]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solution of linear equations, each row ending with its right side, by exact elimination."""
    for k in range(len(rows)):
        pivot = next(r for r in range(k, len(rows)) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(len(rows)):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[-1] for row in rows]


def steps(part: str, counts: pd.DataFrame) -> Iterator[tuple]:
    """A row of STEP_TYPE for every step of every order, from one part's counts by failed filters."""
    tables = {c: dict(zip(counts["failed"].tolist(), counts[c].tolist())) for c in ("n", "good", "toxic")}
    removed, good, toxic = (removals(tables[c]) for c in ("n", "good", "toxic"))
    total = sum(tables["n"].values())
    orders = factorial(len(FILTERS))
    shapley = [int(share * orders) for share in shapley_values(removed)]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            own = 1 << k
            after = before | own
            here = removed[after] - removed[before]
            yield (
                part,
                "".join(FILTERS[f] for f in order),
                step,
                total - removed[after],
                here,
                removed[own] - here,
                removed[ALL] - removed[ALL ^ own],
                good[after] - good[before],
                toxic[after] - toxic[before],
                shapley[k],
            )
            before = after


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the filters remove from ``docs`` (``doc_id``, ``text``, ``lang``): rows of STEP_TYPE.

    One row per part (language; null counts as empty), order and step.  ``kept`` documents are left
    after the step, ``removed`` go in it, ``redundant`` fail its filter but went before,
    ``unique_fails`` fail its filter only; ``good_lost`` and ``toxic_lost`` of the removed ones are
    marked so in ``labels`` (``doc_id``, ``quality``, ``toxic``; any of several rows counts);
    ``shapley`` is the filter's removals summed over all orders.

    Of rows with the same text one with the smallest id is the original, and all others are copies,
    also where they share that id; a null id comes last.  An empty table gives no rows.
    """

    def audit(key: tuple[str], counts: pd.DataFrame) -> pd.DataFrame:
        columns = [field.split()[0] for field in STEP_TYPE.split(", ")]
        return pd.DataFrame(list(steps(key[0], counts)), columns=columns)

    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, STEP_TYPE)
