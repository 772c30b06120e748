"""First load of an empty history from searches split into creation windows.

One search returns a limited number of offers, so busy search keys are searched window by window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.functions import parse_instant, utc_day
from offerlake.jobs.ingest import RAW_COLUMNS, append_decoded
from offerlake.operators import first_per_key
from offerlake.plans import backfill
from offerlake.plans import ingest as plan
from offerlake.plans.models import latest_version_order
from offerlake.session import scratch_dir
from offerlake.sources import tables
from offerlake.sources.history_store import HistoryStore
from offerlake.streaming.versioned import VersionedTable

BATCH = 0


def load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every offer that the searches list, one version per id, as a new history; return its rows.

    Under ``store_root`` lie the history and the versioned tables ``searches`` (which failed, which reached the offer
    ceiling) and ``windows_left`` (what to search next).  The history appears only when it is
    complete; rerunning with the same folder returns it as it is.
    """
    pages = tables.backfill_pages(spark, root)
    work = store_root or scratch_dir(spark, "backfill")
    store = HistoryStore(spark, f"{work}/history")
    if BATCH not in store.committed_batches():
        decoded = plan.decode_offers(backfill.offer_elements(pages)).where("id IS NOT NULL AND dateCreation IS NOT NULL")
        order = [*latest_version_order(), F.col("dateActualisation").asc_nulls_last()]
        current = first_per_key(decoded, "id", order).withColumn(schemas.PARTITION_COLUMN, utc_day(parse_instant("dateCreation")))
        found = VersionedTable(spark, f"{work}/searches").write(backfill.searches(pages))
        VersionedTable(spark, f"{work}/windows_left").write(backfill.windows_left(found))
        append_decoded(store, BATCH, current)
    return store.batches(BATCH).select(*RAW_COLUMNS)


def windows_left(spark: SparkSession, root: str) -> DataFrame:
    """Creation windows still to be searched before the first load is complete."""
    return backfill.windows_left(backfill.searches(tables.backfill_pages(spark, root)))


BACKFILL_LOAD_SQL = """
WITH pages AS (
  SELECT *, coalesce(bool_or(status >= 400 OR (status IN (200, 206) AND NOT coalesce(json_valid(body), false)))
                       OVER (PARTITION BY search_id, departement, created_from, created_to), false) AS failed
  FROM backfill_pages),
offers AS (
  SELECT departement AS departement_recherche, unnest(CAST(json_extract(body, '$.resultats') AS JSON[])) AS offer
  FROM (SELECT * FROM pages WHERE NOT failed AND status IN (200, 206))),
versions AS (
  SELECT offer->>'id' AS id, offer->>'dateCreation' AS dateCreation, offer->>'dateActualisation' AS dateActualisation,
         offer->>'intitule' AS intitule, departement_recherche
  FROM offers)
SELECT id, dateCreation, dateActualisation, departement_recherche,
       CAST(try_cast(dateCreation AS TIMESTAMP) AS DATE) AS date_creation
FROM versions WHERE id IS NOT NULL AND dateCreation IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(dateActualisation AS TIMESTAMP) DESC NULLS LAST, departement_recherche, intitule ASC NULLS LAST,
           dateCreation, dateActualisation ASC NULLS LAST) = 1
"""
