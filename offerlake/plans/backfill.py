"""First load by creation windows: which searches worked, what they cover and what is left to search.

One search asks one key for the offers created in one window; its pages list the newest offers
first and end at the offer ceiling.  A search that reached the ceiling has therefore seen only the
newest part of its window.  All bounds are whole seconds and included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.functions import parse_instant
from offerlake.plans.ingest import FIRST_FAILED_STATUS, OK_STATUSES, PAGE_SIZE

SEARCH = ("search_id", "departement", "created_from", "created_to")


def _with_offers(pages: DataFrame) -> DataFrame:
    """``offers``: the JSON text of each offer of a page; ``broken``: the request failed or its body is unreadable."""
    ok = F.col("status").isin(*OK_STATUSES)
    return pages.select(
        *SEARCH,
        "status",
        F.when(ok, F.from_json("body", "resultats array<string>")["resultats"]).alias("offers"),
        ((F.col("status") >= FIRST_FAILED_STATUS) | (ok & F.try_parse_json("body").isNull())).alias("broken"),
    )


def searches(pages: DataFrame) -> DataFrame:
    """One row per search: ``failed``, ``capped`` (reached the ceiling) and the seconds ``first`` to ``last`` it covers.

    A search that covers nothing has ``first`` after ``last``.  Pages that landed twice change nothing.
    """
    created = F.transform("offers", lambda o: parse_instant(F.get_json_object(o, "$.dateCreation")))
    complete = (F.col("status") == 204) | F.col("offers").isNull() | (F.size("offers") < PAGE_SIZE)
    found = (
        _with_offers(pages)
        .groupBy(*SEARCH)
        .agg(F.max("broken").alias("failed"), F.max(complete).alias("complete"), F.min(F.array_min(created)).alias("earliest"))
    )
    last = F.unix_seconds("created_to")
    first = (
        F.when(F.col("failed"), last + 1)
        .when(F.col("complete"), F.unix_seconds("created_from"))
        .otherwise(F.greatest(F.unix_seconds("created_from"), F.coalesce(F.unix_seconds("earliest"), last) + 1))
    )
    return found.select(*SEARCH, "failed", (~F.col("failed") & ~F.col("complete")).alias("capped"), first.alias("first"), last.alias("last"))


def offer_elements(pages: DataFrame) -> DataFrame:
    """The JSON text of every offer that searches without a failure list, with its search key."""
    failed = searches(pages).where("failed").select(*SEARCH)
    loaded = _with_offers(pages).join(failed, list(SEARCH), "left_anti")
    return loaded.select(F.col("departement").alias(schemas.SEARCH_KEY_COLUMN), F.explode("offers").alias("offer"))


def _gaps(found: DataFrame) -> DataFrame:
    """(``departement``, ``start``, ``end``): longest runs of searched seconds that no search covers, without ``end``.

    The bounds of all windows cut a key's time into segments, and running sums tell how many
    windows and how many covered parts each segment lies in.
    """

    def bound(at: Column, windows: int, covered: int) -> Column:
        return F.struct(at.alias("at"), F.lit(windows).alias("windows"), F.lit(covered).alias("covered"))

    after = F.col("last") + 1
    bounds = F.array(
        bound(F.unix_seconds("created_from"), 1, 0), bound(after, -1, 0), bound(F.least("first", after), 0, 1), bound(after, 0, -1)
    )
    steps = found.select("departement", F.inline(bounds)).groupBy("departement", "at").agg(F.sum("windows").alias("w"), F.sum("covered").alias("c"))
    time = Window.partitionBy("departement").orderBy("at")
    is_open = (F.sum("w").over(time) > 0) & (F.sum("c").over(time) == 0)
    segments = steps.select("departement", "at", F.lead("at").over(time).alias("next"), is_open.alias("open"))
    run = F.sum(F.when(F.col("open"), 0).otherwise(1)).over(time)
    return (
        segments.withColumn("run", run)
        .where("open")
        .groupBy("departement", "run")
        .agg(F.min("at").alias("start"), F.max("next").alias("end"))
        .drop("run")
    )


def windows_left(found: DataFrame) -> DataFrame:
    """Windows still to be searched, from the result of :func:`searches`.

    A gap that searches at the ceiling left is cut, from its newest end, into pieces half as long
    as the shortest time that filled one of these searches, so none is expected to fill another.
    """
    gaps = _gaps(found).alias("g")
    capped = found.where("capped").select("departement", F.unix_seconds("created_from").alias("from"), "first", "last").alias("c")
    meets = (F.col("g.departement") == F.col("c.departement")) & (F.col("c.from") < F.col("g.end")) & (F.col("c.last") >= F.col("g.start"))
    shortest = F.min(F.col("c.last") + 1 - F.col("c.first"))
    sized = gaps.join(capped, meets, "left").groupBy("g.departement", "g.start", "g.end").agg(shortest.alias("shortest"))
    length = F.col("end") - F.col("start")
    piece = F.when(F.col("shortest").isNull(), length).otherwise(F.greatest(F.lit(1), F.floor(F.col("shortest") / 2)))
    ends = F.sequence(F.col("end"), F.col("start") + 1, -F.col("piece"))
    return (
        sized.withColumn("piece", piece.cast("long"))
        .select("departement", "start", "piece", F.explode(ends).alias("end"))
        .select(
            "departement",
            F.timestamp_seconds(F.greatest("start", F.col("end") - F.col("piece"))).alias("created_from"),
            F.timestamp_seconds(F.col("end") - 1).alias("created_to"),
        )
    )
