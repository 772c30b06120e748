"""Gap-free grids: every (day, member) pair, with counts filled in or zero.

The grid is generated per member with ``sequence``/``explode`` rather than a
cross join of two relations, so it is produced where the member rows are and
its size is exactly the output size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_range(start: dt.date, end: dt.date) -> F.Column:
    """Array of every day from ``start`` to ``end`` inclusive (empty if end < start)."""
    if end < start:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def iso_weeks(start: dt.date, end: dt.date) -> F.Column:
    """Array of the Monday of every ISO week containing a day of [start, end]."""
    if end < start:
        return F.array().cast("array<date>")
    first_monday = start - dt.timedelta(days=start.weekday())
    last_monday = end - dt.timedelta(days=end.weekday())
    return F.sequence(F.lit(first_monday), F.lit(last_monday), F.expr("INTERVAL 7 DAYS"))


def densify(
    members: DataFrame,
    slots: F.Column,
    slot_name: str,
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
) -> DataFrame:
    """Expand each member row to one row per slot and attach ``counts``.

    ``members`` holds the distinct member keys, ``slots`` an array column of
    slot values (days or weeks), and ``counts`` the sparse counts keyed by the
    member keys plus ``slot_name``.  Missing counts become 0.  Counts must be
    aggregated before calling, so the join sees at most one row per grid cell.
    """
    grid = members.select(*keys, F.explode(slots).alias(slot_name))
    joined = grid.join(counts, on=[*keys, slot_name], how="left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long"))
