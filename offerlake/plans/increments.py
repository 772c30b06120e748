"""Incremental upkeep of the daily regional offer count, with retraction.

A newer version of an offer takes the old one off its day and region and counts on its own.  The
metric also repeats an offer for every label of its qualification and every sector of its industry
code, as the star join does, so a run may change counts of offers that it does not hold.  All of
this follows from one table, the cube: how many current offers share a day, region and the codes
and labels that decide on repeats.  A run adds signed rows to it.

Any number of runs is worked out together.  ``step`` is a run's place among them, and ``BEFORE`` the
step of all that was known earlier; windows in the order of steps give the state after each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.functions import parse_instant, utc_day
from offerlake.plans.models import CALENDAR_START, conform
from offerlake.streaming.state import version_key

QUALIFICATION = ("qualification_id", "qualification_label")
SECTOR = ("naf_id", "sector_code", "sector_label")
BEFORE = -1
CELL = ("date", "region_name", *QUALIFICATION, *SECTOR)


def best_versions(rows: DataFrame) -> DataFrame:
    """(``step``, ``id``, ``best``): the current version per offer among each step's ``rows`` of the history.

    ``best`` starts with the order of versions, so the smallest one is current.
    """
    rows = conform(rows, schemas.HISTORY_SCHEMA)
    order = version_key(
        parse_instant("dateActualisation"), F.col(schemas.SEARCH_KEY_COLUMN), F.col("intitule"), F.col("dateCreation")
    )
    offer = F.struct(
        utc_day(parse_instant("dateCreation")).alias("date"),
        F.col("lieuTravail.codePostal").alias("postal_code"),
        F.col("qualificationCode").alias("qualification_id"),
        F.col("qualificationLibelle").alias("qualification_label"),
        F.col("codeNAF").alias("naf_id"),
        F.col("secteurActivite").alias("sector_code"),
        F.col("secteurActiviteLibelle").alias("sector_label"),
    )
    versions = rows.select("step", "id", F.struct(order.alias("order"), offer.alias("offer")).alias("best"))
    return versions.groupBy("step", "id").agg(F.min("best").alias("best"))


def replacements(candidates: DataFrame, known: DataFrame | None) -> DataFrame:
    """(``step``, ``id``, ``best``, ``old``): candidates that are new or replace the best version before their step.

    Only ``known`` versions of the candidates' offers are grouped, so the work follows the runs' size.
    """
    versions = candidates.select("step", "id", "best")
    if known is not None:
        same = F.col("k.id").eqNullSafe(F.col("c.id"))
        met = known.alias("k").join(candidates.select("id").distinct().alias("c"), same, "left_semi")
        before = met.groupBy("id").agg(F.min("best").alias("best"))
        versions = versions.unionByName(before.withColumn("step", F.lit(BEFORE)))
    earlier = Window.partitionBy("id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    compared = versions.withColumn("old", F.min("best").over(earlier))
    return compared.where((F.col("step") > BEFORE) & (F.col("old").isNull() | (F.col("best") < F.col("old"))))


def cube_changes(replaced: DataFrame, postal: DataFrame, last: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Signed rows of the cube per step: each new version counts 1, each one it replaces -1.

    Offers without an id, a known region or a day of the calendar have a null ``date``: they count
    nowhere, but their labels still repeat other offers.
    """
    signed = replaced.select(
        "step",
        "id",
        F.inline(
            F.array(
                F.struct(F.col("best.offer").alias("offer"), F.lit(1).alias("n")),
                F.struct(F.col("old.offer").alias("offer"), F.when(F.col("old").isNotNull(), -1).otherwise(0).alias("n")),
            )
        ),
    ).where("n <> 0")
    located = signed.select("step", "id", "n", "offer.*").join(postal.select("postal_code", "region_name"), "postal_code", "left")
    counted = F.col("id").isNotNull() & F.col("region_name").isNotNull() & F.col("date").between(F.lit(start), F.lit(last))
    return (
        located.withColumn("date", F.when(counted, F.col("date")))
        .withColumn("region_name", F.when(counted, F.col("region_name")))
        .groupBy("step", *CELL)
        .agg(F.sum("n").alias("n"))
        .where("n <> 0")
    )


def _so_far(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("step")


def _repeats(cells: DataFrame, code: str, *labels: str) -> DataFrame:
    """(code, ``step``, times): the rows that the code's dimension has from each step on at which they change."""
    used = cells.where(F.col(code).isNotNull()).groupBy(code, *labels, "step").agg(F.sum("n").alias("n"))
    used = used.withColumn("used", (F.sum("n").over(_so_far(code, *labels)) > 0).cast("int"))
    turned = F.col("used") - F.coalesce(F.lag("used").over(_so_far(code, *labels)), F.lit(0))
    steps = used.withColumn("turned", turned).groupBy(code, "step").agg(F.sum("turned").alias("turned")).where("turned <> 0")
    return steps.select(code, "step", F.sum("turned").over(_so_far(code)).alias(f"{code}_times"))


def count_changes(cube: DataFrame | None, changes: DataFrame) -> DataFrame:
    """(``step``, ``date``, ``region_name``, ``before``, ``after``): every count that ``changes`` to the cube alter.

    A cell changes at the steps that change its offers, and at those that change the repeats of one
    of its codes.
    """
    cells = changes.select("step", *CELL, "n")
    if cube is not None:
        cells = cells.unionByName(cube.groupBy(*CELL).agg(F.sum("n").alias("n")).where("n <> 0").withColumn("step", F.lit(BEFORE)))
    codes = (QUALIFICATION[0], SECTOR[0])
    place = ("date", "region_name", *codes)
    events = cells.where(F.col("date").isNotNull()).groupBy(*place, "step").agg(F.sum("n").alias("n"))
    counted = events.select(*place).distinct()
    for code, *labels in (QUALIFICATION, SECTOR):
        events = events.unionByName(counted.join(_repeats(cells, code, *labels), code), allowMissingColumns=True)
    times = [f"{code}_times" for code in codes]
    events = events.groupBy(*place, "step").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.max(t).alias(t) for t in times])
    total = F.sum("n").over(_so_far(*place))
    for t in times:
        total = total * F.coalesce(F.last(t, ignorenulls=True).over(_so_far(*place)), F.lit(1))
    change = F.col("total") - F.coalesce(F.lag("total").over(_so_far(*place)), F.lit(0))
    per_day = events.withColumn("total", total).withColumn("change", change).where("change <> 0")
    per_day = per_day.groupBy("step", "date", "region_name").agg(F.sum("change").alias("change")).where("change <> 0")
    after = per_day.withColumn("after", F.sum("change").over(_so_far("date", "region_name")))
    return after.where(F.col("step") > BEFORE).select("step", "date", "region_name", (F.col("after") - F.col("change")).alias("before"), "after")
