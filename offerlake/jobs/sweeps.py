"""Jobs over the full searches: which offers are gone, outdated or still open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlake.jobs.common import parse_as_of, publish
from offerlake.plans import sweeps
from offerlake.plans.build import ModelBuild
from offerlake.session import configure, scratch_dir
from offerlake.sources import tables


def withdrawn(spark: SparkSession, root: str) -> DataFrame:
    """Offers of the history that later full searches of their key no longer list."""
    return sweeps.withdrawn_offers(tables.offer_history(spark, root), tables.sweep_pages(spark, root))


def to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Work list of online offers that the history lacks or holds in an outdated version."""
    return sweeps.offers_to_refetch(tables.offer_history(spark, root), tables.sweep_pages(spark, root))


def time_online(spark: SparkSession, root: str) -> DataFrame:
    """How long offers stay online per occupation."""
    return sweeps.time_online(tables.offer_history(spark, root), tables.sweep_pages(spark, root))


def online_daily(spark: SparkSession, root: str) -> DataFrame:
    """Offers online, appeared and withdrawn per day and region over the time of the full searches."""
    build = ModelBuild.from_root(spark, root)
    return sweeps.online_daily(build.stg_offers, build.stg_postal_codes, build.history, tables.sweep_pages(spark, root))


def refresh_open_offers(
    spark: SparkSession, root: str, as_of: dt.datetime | str | None = None, target: str | None = None
) -> DataFrame:
    """Publish the mart without withdrawn offers; return open offers per region.

    The list of withdrawn offers and the mart become the newest versions of the tables
    ``<target>/withdrawn`` and ``<target>/open_offers``.
    """
    configure(spark)
    target = target or scratch_dir(spark, "open-offers")
    gone = publish(withdrawn(spark, root), f"{target}/withdrawn")
    build = ModelBuild.from_root(spark, root, parse_as_of(as_of))
    work = scratch_dir(spark, "build")
    build.materialize_staging(f"{work}/stg_offers")
    build.materialize_dimensions(f"{work}/dimensions")
    still_open = build.mart_offers.join(gone.selectExpr("id AS job_offer_id"), "job_offer_id", "left_anti")
    publish(still_open.select(build.mart_offers.columns), f"{target}/open_offers")
    return sweeps.open_offers_by_region(build.mart_offers, gone)


_SEARCHES_SQL = """
WITH pages AS (
  SELECT DISTINCT request_id, swept_on, departement, range_start, status,
    status IN (200, 206) AND (body IS NULL OR NOT json_valid(body)) AS unreadable,
    CASE WHEN status IN (200, 206) AND json_valid(body) THEN CAST(json_extract(body, '$.resultats') AS JSON[]) END AS offers
  FROM sweep_pages),
listed AS (
  SELECT swept_on, departement, offer ->> 'id' AS id,
    TRY_CAST(offer ->> 'dateActualisation' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated
  FROM (SELECT swept_on, departement, unnest(offers) AS offer FROM pages)),
conclusive AS (
  SELECT departement, swept_on FROM pages GROUP BY ALL
  HAVING NOT bool_or(status >= 400 OR unreadable OR (range_start = 2850 AND coalesce(len(offers), 0) >= 150)))
"""

OFFERS_WITHDRAWN_SQL = (
    _SEARCHES_SQL
    + """, current AS (
  SELECT id, departement_recherche FROM offer_history
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(dateActualisation AS TIMESTAMPTZ) DESC NULLS LAST,
    departement_recherche NULLS LAST, intitule NULLS LAST, dateCreation NULLS LAST) = 1),
created AS (
  SELECT id, min(TRY_CAST(dateCreation AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS created_at FROM offer_history GROUP BY id),
seen AS (SELECT id, max(swept_on) AS last_seen FROM listed GROUP BY id)
SELECT id, departement_recherche, created_at, last_seen, min(swept_on) AS missing_since, count(*) AS misses
FROM current JOIN created USING (id) LEFT JOIN seen USING (id) JOIN conclusive ON departement = departement_recherche
WHERE swept_on > CAST(created_at AS DATE) AND (last_seen IS NULL OR swept_on > last_seen)
GROUP BY ALL"""
)

OFFERS_TO_REFETCH_SQL = (
    _SEARCHES_SQL
    + """, latest AS (
  SELECT id, max(swept_on) AS last_seen, max(updated) AS listed_update FROM listed WHERE id IS NOT NULL GROUP BY id),
online AS (
  SELECT id, min(departement) AS departement, last_seen, listed_update
  FROM latest JOIN listed USING (id) WHERE swept_on = last_seen GROUP BY ALL),
loaded AS (
  SELECT id, max(TRY_CAST(dateActualisation AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS loaded_update, TRUE AS known
  FROM offer_history GROUP BY id)
SELECT id, departement, CASE WHEN known THEN 'outdated' ELSE 'missing' END AS reason, last_seen, listed_update, loaded_update
FROM online LEFT JOIN loaded USING (id)
WHERE NOT EXISTS (SELECT 1 FROM conclusive c WHERE c.departement = online.departement AND c.swept_on > last_seen)
  AND (known IS NULL OR listed_update > loaded_update OR (loaded_update IS NULL AND listed_update IS NOT NULL))"""
)
