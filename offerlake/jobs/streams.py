"""Streaming jobs over the landing zone of result pages.

Each job runs its stream with ``trigger(availableNow=True)``: it processes
every landed file not yet in its checkpoint, stops, and returns the sink's
content.  Run it again with the same ``work`` folder and it resumes from the
checkpoint, so it can be scheduled like a batch job or run continuously with
another trigger.
"""

from __future__ import annotations

import datetime as dt
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.jobs.ingest import run_order
from offerlake.jobs.running_metric import RunningMetric
from offerlake.plans import ingest as plan
from offerlake.session import configure, scratch_dir
from offerlake.sources import tables
from offerlake.streaming import state
from offerlake.streaming.source import landed_pages
from offerlake.streaming.versioned import VersionedTable

APPEND_COLUMNS = [
    "request_id", "run_id", schemas.SEARCH_KEY_COLUMN, "id", "dateCreation", "dateActualisation",
    schemas.PARTITION_COLUMN,
]


def _landing(root: str, landing: str | None) -> str:
    return landing or tables.table_path(root, tables.RESULT_PAGES)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_pages(
    spark: SparkSession,
    root: str,
    landing: str | None = None,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land result pages as raw offer rows in a day-partitioned history, exactly once.

    The file sink's commit log and the stream checkpoint make a restart
    resume where it stopped without losing or repeating rows.
    """
    configure(spark)
    work = work or scratch_dir(spark, "stream-append")
    stream = state.unique_requests(landed_pages(spark, _landing(root, landing), max_files_per_trigger))
    rows = state.offer_rows(stream)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .partitionBy(schemas.PARTITION_COLUMN)
        .trigger(availableNow=True)
        .start(f"{work}/history")
    )
    _run(query)
    return spark.read.parquet(f"{work}/history").select(*APPEND_COLUMNS)


def latest_offers(
    spark: SparkSession,
    root: str,
    landing: str | None = None,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current version of every offer over the history and the landed pages.

    The history is reduced to one row per offer at the first start.  After that each micro-batch
    stores one row for each offer on its own pages and reads nothing stored before; the result
    combines the rows per offer, so the versions up to n hold the state after batch n.  A batch that
    is run again replaces its earlier rows.
    """
    configure(spark)
    work = work or scratch_dir(spark, "stream-latest")
    changes = VersionedTable(spark, f"{work}/changes")
    if changes.latest_version() is None:
        changes.write(state.versions_of(tables.offer_history(spark, root)), -1)

    def store(batch: DataFrame, batch_id: int) -> None:
        changes.write(state.versions_of(state.offer_rows(batch)), batch_id)

    stream = state.unique_requests(landed_pages(spark, _landing(root, landing), max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return state.current_view(state.reduce_versions(changes.log()))


def latest_offers_in_time(
    spark: SparkSession,
    root: str,
    landing: str | None = None,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    limit: str = "72 hours",
    disorder: str = "24 hours",
) -> DataFrame:
    """Current version of every landed offer, with state only for offers that can still change.

    Versions fetched more than ``limit`` after the offer's creation are late: they never change
    the result and are set aside in ``<work>/late``.  Runs must land in the order of their
    fetches, give or take ``disorder``.  Each micro-batch stores only the offers that it changed
    (``<work>/changes``); the result takes the best of them per offer, so a batch that is run
    again changes nothing.
    """
    configure(spark)
    work = work or scratch_dir(spark, "stream-in-time")

    def versions() -> DataFrame:
        return state.dated_versions(landed_pages(spark, _landing(root, landing), max_files_per_trigger), limit)

    late = (
        versions()
        .where("late")
        .drop("late")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint-late")
        .trigger(availableNow=True)
        .start(f"{work}/late")
    )
    _run(late)
    current = (
        state.best_while_open(versions().where("NOT late"), limit, disorder)
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(f"{work}/changes"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(current)
    changes = spark.read.parquet(f"{work}/changes")
    return changes.groupBy("id").agg(F.min("best").alias("best")).select(
        "id", "best.created_at", "best.updated_at", f"best.{schemas.SEARCH_KEY_COLUMN}", "best.intitule"
    )


def _running_aggregate(spark: SparkSession, aggregated: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Run a streaming aggregate and return its groups as they are now.

    Each micro-batch stores only the groups that it changed; the newest row of each group counts.
    A batch that is run again replaces its earlier rows.
    """
    changes = VersionedTable(spark, f"{work}/changes")
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: changes.write(changed, batch_id))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    newest = F.max_by(F.struct(*[c for c in aggregated.columns if c not in keys]), "version").alias("newest")
    return changes.log().groupBy(*keys).agg(newest).select(*keys, "newest.*")


def run_status(
    spark: SparkSession, root: str, landing: str | None = None, work: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live per-run, per-key status: requests, offers, last offset, failure, scan finished."""
    configure(spark)
    work = work or scratch_dir(spark, "stream-status")
    stream = state.unique_requests(landed_pages(spark, _landing(root, landing), max_files_per_trigger))
    progress = _running_aggregate(spark, state.key_progress(stream), ["run_id", "departement"], work)
    return state.key_status_view(progress)


def offers_per_key_daily(
    spark: SparkSession, root: str, landing: str | None = None, work: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running distinct offers and offer elements per search key and creation day.

    The stream keeps one state row per (key, day, offer id) with its element
    count; distinct offers are the number of those rows.
    """
    configure(spark)
    work = work or scratch_dir(spark, "stream-per-key")
    stream = state.unique_requests(landed_pages(spark, _landing(root, landing), max_files_per_trigger))
    rows = state.offer_rows(stream).where(F.col(schemas.PARTITION_COLUMN).isNotNull())
    per_id = rows.groupBy(
        F.col(schemas.SEARCH_KEY_COLUMN).alias("departement"),
        F.col(schemas.PARTITION_COLUMN).alias("creation_day"),
        "id",
    ).agg(F.count(F.lit(1)).alias("n"))
    current = _running_aggregate(spark, per_id, ["departement", "creation_day", "id"], work)
    return current.groupBy("departement", "creation_day").agg(
        F.count("id").alias("distinct_offers"), F.sum("n").cast("long").alias("elements")
    )


def region_daily_metric(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    landing: str | None = None,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the gap-free daily regional metric current as runs land.

    A run is applied once every search key has finished or failed, in run order; runs behind it
    wait for it while pages arrive.  When all landed pages are read, a run that still lacks keys
    though a later one has landed is passed over, so it holds up no other; should it be completed
    later, it is applied then.  Each run is loaded through its gate and creation window and
    changes only the counts that it touches.
    """
    configure(spark)
    work = work or scratch_dir(spark, "stream-metric")
    running = RunningMetric(spark, root, work, as_of)
    landed = f"{work}/landed"

    def apply_runs(wait: bool) -> None:
        done = running.applied_runs() | running.rejected
        pages = spark.read.schema(schemas.PAGE_SCHEMA).parquet(landed).where(~F.col("run_id").isin(*done))
        status = state.key_status_view(state.key_progress(plan.landed_requests(pages)))
        finished = status.where(F.col("complete") | F.col("failed")).join(running.keys, "departement", "left_semi")
        keys_done = {r.run_id: r["count"] for r in finished.groupBy("run_id").count().collect()}
        expected = running.keys.count()
        runs = run_order(pages)
        select = takewhile if wait else filter
        running.apply_runs(pages, list(select(lambda run: keys_done.get(run) == expected, runs)))

    def land(batch: DataFrame, _: int) -> None:
        batch.repartition("run_id").write.mode("append").partitionBy("run_id").parquet(landed)
        apply_runs(wait=True)

    stream = state.unique_requests(landed_pages(spark, _landing(root, landing), max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if tables.path_exists(spark, landed):
        apply_runs(wait=False)
    return running.metric()


# SQL definitions of the final results ----------------------------------------

STREAM_RUN_STATUS_SQL = """
WITH requests AS (SELECT * FROM result_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
decoded AS (SELECT *, CAST(json_extract(body, '$.resultats') AS JSON[]) AS offers FROM requests)
SELECT run_id, departement, count(*) AS requests,
       sum(CASE WHEN status IN (200, 206) THEN coalesce(len(offers), 0) ELSE 0 END) AS offers,
       max(range_start) AS last_range_start,
       bool_or(status >= 400) AS failed,
       NOT bool_or(status >= 400) AND bool_or(
         status = 204
         OR (status IN (200, 206) AND (offers IS NULL OR len(offers) < 150))
         OR (status IN (200, 206) AND len(offers) >= 150 AND range_start = 2850)) AS complete
FROM decoded GROUP BY ALL
"""

_STREAM_ELEMENTS = """
requests AS (SELECT * FROM result_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
elements AS (
  SELECT request_id, run_id, departement AS departement_recherche,
         unnest(CAST(json_extract(body, '$.resultats') AS JSON[])) AS offer
  FROM requests WHERE status IN (200, 206)),
rows AS (
  SELECT request_id, run_id, departement_recherche, offer->>'id' AS id,
         offer->>'dateCreation' AS dateCreation, offer->>'dateActualisation' AS dateActualisation,
         offer->>'intitule' AS intitule,
         CAST(try_cast(offer->>'dateCreation' AS TIMESTAMP) AS DATE) AS date_creation
  FROM elements)
"""

STREAM_OFFERS_PER_KEY_DAILY_SQL = f"""
WITH {_STREAM_ELEMENTS}
SELECT departement_recherche AS departement, date_creation AS creation_day,
       count(DISTINCT id) AS distinct_offers, count(*) AS elements
FROM rows WHERE date_creation IS NOT NULL GROUP BY ALL
"""

STREAM_APPEND_SQL = f"""
WITH {_STREAM_ELEMENTS}
SELECT request_id, run_id, departement_recherche, id, dateCreation, dateActualisation, date_creation FROM rows
"""

STREAM_LATEST_SQL = f"""
WITH {_STREAM_ELEMENTS},
versions AS (
  SELECT id, dateCreation, dateActualisation, departement_recherche, intitule FROM offer_history
  UNION ALL
  SELECT id, dateCreation, dateActualisation, departement_recherche, intitule FROM rows)
SELECT id, try_cast(dateCreation AS TIMESTAMP) AS created_at,
       try_cast(dateActualisation AS TIMESTAMP) AS updated_at, departement_recherche, intitule,
       count(*) OVER (PARTITION BY id) AS versions
FROM versions
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(dateActualisation AS TIMESTAMP) DESC NULLS LAST,
           departement_recherche ASC NULLS LAST, intitule ASC NULLS LAST, dateCreation ASC NULLS LAST) = 1
"""

STREAM_LATEST_IN_TIME_SQL = """
WITH elements AS (
  SELECT fetched_at, departement AS departement_recherche,
         unnest(CAST(json_extract(body, '$.resultats') AS JSON[])) AS offer
  FROM result_pages WHERE status IN (200, 206)),
versions AS (
  SELECT offer->>'id' AS id, try_cast(offer->>'dateCreation' AS TIMESTAMP) AS created_at,
         try_cast(offer->>'dateActualisation' AS TIMESTAMP) AS updated_at,
         departement_recherche, offer->>'intitule' AS intitule, CAST(fetched_at AS TIMESTAMP) AS fetched_at
  FROM elements)
SELECT id, created_at, updated_at, departement_recherche, intitule
FROM versions
WHERE id IS NOT NULL AND fetched_at <= created_at + INTERVAL 72 HOURS
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY updated_at DESC NULLS LAST, departement_recherche, intitule ASC NULLS LAST, created_at) = 1
"""
