"""What full searches tell about the history: withdrawn, outdated and still open offers.

A full search lists every offer online for a key on one day.  A (day, key) pair is conclusive if
its pages are complete: no failed request, no unreadable body, and no full page at the last
offset that the search serves.  Only a conclusive search can show that an offer is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.functions import parse_instant, utc_day
from offerlake.plans.ingest import FIRST_FAILED_STATUS, OFFER_CAP, OK_STATUSES, PAGE_SIZE
from offerlake.plans.models import latest_versions

LISTING = "struct<resultats:array<struct<id:string,dateActualisation:string>>>"
HORIZON_DAYS = 28


def _decoded(sweeps: DataFrame) -> DataFrame:
    """Pages with their ``offers``, and whether a page that should list offers is ``unreadable``."""
    listing = F.col("status").isin(*OK_STATUSES)
    readable = F.try_parse_json("body").isNotNull()
    return sweeps.select(
        "swept_on",
        "departement",
        "status",
        "range_start",
        F.when(listing & readable, F.from_json("body", LISTING)["resultats"]).alias("offers"),
        (listing & ~readable).alias("unreadable"),
    )


def listings(sweeps: DataFrame) -> DataFrame:
    """Every listed offer: ``id``, ``swept_on``, ``departement``, ``dateActualisation``."""
    return _decoded(sweeps).select("swept_on", "departement", F.inline("offers")).where("id IS NOT NULL")


def conclusive_days(sweeps: DataFrame) -> DataFrame:
    """Per search key: its conclusive ``days``, one array entry for each."""
    ceiling = (F.col("range_start") == OFFER_CAP - PAGE_SIZE) & (F.coalesce(F.size("offers"), F.lit(0)) >= PAGE_SIZE)
    bad = (F.col("status") >= FIRST_FAILED_STATUS) | F.col("unreadable") | ceiling
    return (
        _decoded(sweeps)
        .groupBy("departement", "swept_on")
        .agg(F.max(bad).alias("bad"))
        .where("NOT bad")
        .groupBy("departement")
        .agg(F.collect_list("swept_on").alias("days"))
    )


def withdrawn_offers(history: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Offers of the history that a later conclusive search of their key did not list."""
    key = schemas.SEARCH_KEY_COLUMN
    created = history.groupBy("id").agg(F.min(parse_instant("dateCreation")).alias("created_at"))
    seen = listings(sweeps).groupBy("id").agg(F.max("swept_on").alias("last_seen"))
    offers = latest_versions(history).select("id", key).join(created, "id").join(seen, "id", "left")
    since = F.greatest(utc_day("created_at"), "last_seen")
    missed = F.filter("days", lambda day: (day > since) & F.col("created_at").isNotNull())
    return (
        offers.join(conclusive_days(sweeps).withColumnRenamed("departement", key), key)
        .withColumn("missed", missed)
        .where(F.size("missed") > 0)
        .select(
            "id",
            key,
            "created_at",
            "last_seen",
            F.array_min("missed").alias("missing_since"),
            F.size("missed").cast("long").alias("misses"),
        )
    )


def offers_to_refetch(history: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Offers still online that the history lacks or holds only in an older version."""
    latest_day = F.min(F.struct((-F.unix_date("swept_on")).alias("day"), "departement"))
    listed = (
        listings(sweeps)
        .groupBy("id")
        .agg(latest_day.alias("last"), F.max("swept_on").alias("last_seen"), F.max(parse_instant("dateActualisation")).alias("listed_update"))
        .select("id", F.col("last.departement").alias("departement"), "last_seen", "listed_update")
    )
    searched = conclusive_days(sweeps).select("departement", F.array_max("days").alias("last_search"))
    loaded = history.groupBy("id").agg(F.max(parse_instant("dateActualisation")).alias("loaded_update"), F.lit(True).alias("loaded"))
    newer = F.col("listed_update").isNotNull() & F.coalesce(F.col("listed_update") > F.col("loaded_update"), F.lit(True))
    reason = F.when(F.col("loaded").isNull(), "missing").when(newer, "outdated")
    return (
        listed.join(searched, "departement", "left")
        .where("last_search IS NULL OR last_search <= last_seen")
        .join(loaded, "id", "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .select("id", "departement", "reason", "last_seen", "listed_update", "loaded_update")
    )


def open_offers_by_region(mart: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Loaded, withdrawn and open offers of each region; an offer repeated in the mart counts once."""
    offers = mart.groupBy("job_offer_id").agg(F.min("region_name").alias("region_name"), F.max("number_of_positions").alias("positions"))
    gone = withdrawn.select(F.col("id").alias("job_offer_id"), F.lit(1).alias("gone"))
    is_open = F.col("gone").isNull()
    return (
        offers.join(gone, "job_offer_id", "left")
        .groupBy("region_name")
        .agg(
            F.count("job_offer_id").alias("loaded"),
            F.count("gone").alias("withdrawn"),
            F.count(F.when(is_open, F.col("job_offer_id"))).alias("open"),
            F.coalesce(F.sum(F.when(is_open, F.col("positions"))), F.lit(0)).cast("long").alias("open_positions"),
        )
    )


def _survival(steps: Column) -> Column:
    """Kaplan-Meier estimate over (``days``, ``ended``, ``offers``) in order of days."""
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda n, s: n + s["offers"])
    start = F.struct(
        total.alias("left"),
        F.lit(1.0).alias("online"),
        F.lit(1.0).alias("at_horizon"),
        F.lit(None).cast("long").alias("median"),
    )

    def step(state: Column, s: Column) -> Column:
        online = state["online"] * (1 - s["ended"].cast("double") / state["left"])
        half = F.when((s["ended"] > 0) & (online <= 0.5 + 1e-9), s["days"].cast("long"))
        return F.struct(
            (state["left"] - s["offers"]).alias("left"),
            online.alias("online"),
            F.when(s["days"] <= HORIZON_DAYS, online).otherwise(state["at_horizon"]).alias("at_horizon"),
            F.coalesce(state["median"], half).alias("median"),
        )

    return F.aggregate(steps, start, step)


def time_online(history: DataFrame, sweeps: DataFrame) -> DataFrame:
    """How long the offers of each occupation stay online, offers still open counted as such."""
    created = history.groupBy("id").agg(utc_day(F.min(parse_instant("dateCreation"))).alias("created"))
    seen = listings(sweeps).groupBy("id").agg(F.max("swept_on").alias("last_seen"))
    gone = withdrawn_offers(history, sweeps).select("id", "missing_since")
    first = sweeps.agg(F.min("swept_on"))
    offers = latest_versions(history).select("id", F.col("romeCode").alias("rome_code")).where("rome_code IS NOT NULL")
    offers = offers.join(created, "id").where(F.col("created") >= first.scalar())
    offers = offers.join(seen, "id", "left").join(gone, "id", "left")
    days = F.greatest(F.datediff(F.coalesce("missing_since", "last_seen"), "created"), F.lit(0))
    steps = (
        offers.groupBy("rome_code", days.alias("days"))
        .agg(F.count("missing_since").alias("ended"), F.count(F.lit(1)).alias("offers"))
        .groupBy("rome_code")
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("ended").alias("ended"),
            F.array_sort(F.collect_list(F.struct("days", "ended", "offers"))).alias("steps"),
        )
    )
    return steps.withColumn("survival", _survival(F.col("steps"))).select(
        "rome_code",
        "offers",
        "ended",
        F.col("survival.at_horizon").alias("online_28d"),
        F.col("survival.median").alias("median_days"),
    )


def online_daily(staged: DataFrame, postal: DataFrame, history: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Offers online per region on every day from the first to the last search, zeros included.

    An offer is online from its creation until a search misses it.  One that is older than the
    searches and was never seen by any had ended before.  Offers become a change per day and region
    before they are summed up over the days.
    """
    span = sweeps.agg(F.min("swept_on").alias("first"), F.max("swept_on").alias("last"))
    first = span.select("first").scalar()
    created = history.groupBy("id").agg(utc_day(F.min(parse_instant("dateCreation"))).alias("start"))
    seen = listings(sweeps).select("id", F.lit(True).alias("seen")).distinct()
    gone = withdrawn_offers(history, sweeps).select("id", F.col("missing_since").alias("end"))
    offers = (
        staged.select(F.col("job_offer_id").alias("id"), F.col("workplace_postal_code").alias("postal_code"))
        .join(postal.where("region_name IS NOT NULL").select("postal_code", "region_name"), "postal_code")
        .join(created, "id")
        .join(seen, "id", "left")
        .join(gone, "id", "left")
        .where((F.col("start") >= first) | F.col("seen"))
    )

    def event(day: Column, change: int, appeared: Column, withdrawn: int) -> Column:
        return F.struct(
            day.alias("date"),
            F.lit(change).alias("change"),
            appeared.cast("int").alias("appeared"),
            F.lit(withdrawn).alias("withdrawn"),
        )

    events = F.array(event(F.greatest("start", first), 1, F.col("start") >= first, 0), event(F.col("end"), -1, F.lit(False), 1))
    totals = ("change", "appeared", "withdrawn")
    changes = offers.select("region_name", F.inline(events)).where("date IS NOT NULL").groupBy("region_name", "date")
    changes = changes.agg(*(F.sum(c).alias(c) for c in totals))
    regions = postal.where("region_name IS NOT NULL").select("region_name").distinct()
    days = F.explode(F.sequence(first, span.select("last").scalar(), F.expr("INTERVAL 1 DAY")))
    grid = regions.select("region_name", days.alias("date")).join(changes, ["region_name", "date"], "left").na.fill(0, list(totals))
    online = F.sum("change").over(Window.partitionBy("region_name").orderBy("date"))
    return grid.select("date", "region_name", online.alias("online"), "appeared", "withdrawn")
