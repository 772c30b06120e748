"""Streaming transformations of landed pages: offer rows, per-id current versions, per-key status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.functions import parse_instant, utc_day
from offerlake.plans import ingest as plan

LONG_MAX = 9_223_372_036_854_775_807
DECLARED_NAMES = [f.name for f in schemas.OFFER_SCHEMA.fields]


def unique_requests(stream: DataFrame) -> DataFrame:
    """Each request once across micro-batches and restarts (request ids are kept in the state store)."""
    return stream.dropDuplicates(["request_id"])


def offer_rows(requests: DataFrame) -> DataFrame:
    """One row per offer element of a 200/206 page, with declared fields typed.

    Fields outside the declared schema are kept in ``extra_fields`` as raw
    JSON text per field name, since a running stream has a fixed schema.
    """
    decoded = plan.decode(requests).where(F.col("ok"))
    elements = decoded.select(
        "request_id",
        "run_id",
        F.col("departement").alias(schemas.SEARCH_KEY_COLUMN),
        F.explode("offers").alias("offer"),
    )
    every = F.from_json(F.col("offer"), "map<string,string>")
    extra = F.map_filter(every, lambda k, v: ~F.array_contains(F.array(*[F.lit(n) for n in DECLARED_NAMES]), k))
    with_extra = elements.withColumn("extra_fields", extra)
    parsed = plan.parse_offers(with_extra)
    return parsed.withColumn(schemas.PARTITION_COLUMN, utc_day(parse_instant("dateCreation")))


def version_key(
    updated: Column, search_key: Column, title: Column, created_text: Column
) -> Column:
    """A struct whose minimum is the current version (latest update, then smallest key, title, creation text)."""
    return F.struct(
        F.coalesce(-F.unix_micros(updated), F.lit(LONG_MAX)).alias("k1"),
        search_key.isNull().alias("k2a"),
        search_key.alias("k2"),
        title.isNull().alias("k3a"),
        title.alias("k3"),
        created_text.isNull().alias("k4a"),
        created_text.alias("k4"),
        parse_instant(created_text).alias("created_at"),
        updated.alias("updated_at"),
    )


def versions_of(rows: DataFrame) -> DataFrame:
    """(id, best, versions): each row as a candidate version, reduced per id."""
    key = version_key(
        parse_instant("dateActualisation"), F.col(schemas.SEARCH_KEY_COLUMN), F.col("intitule"), F.col("dateCreation")
    )
    return reduce_versions(rows.select("id", key.alias("best"), F.lit(1).cast("long").alias("versions")))


def reduce_versions(candidates: DataFrame) -> DataFrame:
    """Combine candidate versions per id: the minimal key wins, counts add up."""
    return candidates.groupBy("id").agg(F.min("best").alias("best"), F.sum("versions").cast("long").alias("versions"))


def current_view(state: DataFrame) -> DataFrame:
    return state.select(
        "id",
        F.col("best.created_at").alias("created_at"),
        F.col("best.updated_at").alias("updated_at"),
        F.col("best.k2").alias(schemas.SEARCH_KEY_COLUMN),
        F.col("best.k3").alias("intitule"),
        "versions",
    )


def dated_versions(requests: DataFrame, limit: str) -> DataFrame:
    """Offer versions with both instants parsed; ``late`` if fetched more than ``limit`` after creation.

    A version without a creation instant is late too.  Elements without an id are left out.
    """
    names = ("id", "dateCreation", "dateActualisation", "intitule")
    elements = plan.decode(requests).where(F.col("ok")).select(
        "fetched_at", F.col("departement").alias(schemas.SEARCH_KEY_COLUMN), F.explode("offers").alias("offer")
    )
    versions = plan.parse_offers(elements, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    created = parse_instant("dateCreation")
    in_time = F.col("fetched_at") <= created + F.expr(f"INTERVAL {limit}")
    return versions.where("id IS NOT NULL").select(
        "id",
        created.alias("created_at"),
        parse_instant("dateActualisation").alias("updated_at"),
        schemas.SEARCH_KEY_COLUMN,
        "intitule",
        "fetched_at",
        (~F.coalesce(in_time, F.lit(False))).alias("late"),
    )


def best_while_open(versions: DataFrame, limit: str, disorder: str) -> DataFrame:
    """Best version per offer and creation instant; the state of an offer ends when it can no longer change.

    The watermark follows the creations seen, none counted later than its own fetch.  A version
    in time was created at most ``limit`` before its fetch, so the watermark passes an offer only
    after the last fetch that may still change it, given that fetches arrive at most ``disorder``
    out of order.
    """
    best = F.struct(
        F.coalesce(-F.unix_micros("updated_at"), F.lit(LONG_MAX)).alias("recency"),
        schemas.SEARCH_KEY_COLUMN,
        F.col("intitule").isNull().alias("untitled"),
        "intitule",
        "created_at",
        "updated_at",
    )
    return (
        versions.withColumn("opened", F.least("created_at", "fetched_at"))
        .withWatermark("opened", f"{limit} {disorder}")
        .groupBy("id", "opened")
        .agg(F.min(best).alias("best"))
    )


def key_progress(requests: DataFrame) -> DataFrame:
    """Per (run, key): requests, offers, last offset, failure, and whether a final page arrived."""
    decoded = plan.decode(requests)
    count = F.coalesce(F.size("offers"), F.lit(0))
    final = (
        (F.col("status") == 204)
        | (F.col("ok") & (F.col("offers").isNull() | (count < plan.PAGE_SIZE)))
        | (F.col("ok") & (count >= plan.PAGE_SIZE) & (F.col("range_start") == plan.OFFER_CAP - plan.PAGE_SIZE))
    )
    return decoded.groupBy("run_id", "departement").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("offer_count").cast("long").alias("offers"),
        F.max("range_start").alias("last_range_start"),
        F.max(F.col("failed").cast("int")).alias("__failed"),
        F.max(final.cast("int")).alias("__final"),
    )


def key_status_view(progress: DataFrame) -> DataFrame:
    failed = F.col("__failed") == 1
    return progress.select(
        "run_id",
        "departement",
        "requests",
        "offers",
        "last_range_start",
        failed.alias("failed"),
        (~failed & (F.col("__final") == 1)).alias("complete"),
    )
