"""Ingestion jobs: landed result pages into the day-partitioned offer history.

A run is loaded all or nothing: its gate is evaluated first, then the offers
inside its creation window are decoded, undeclared fields included, and
appended as one committed batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.functions import iso_z_text, parse_instant
from offerlake.plans import ingest as plan
from offerlake.plans.models import latest_version_order
from offerlake.operators import first_per_key
from offerlake.session import configure, scratch_dir
from offerlake.sources import tables
from offerlake.sources.history_store import BATCH_COLUMN, HistoryStore, TypeChangeError
from offerlake.streaming.versioned import VersionedTable

RAW_COLUMNS = ["id", "dateCreation", "dateActualisation", schemas.SEARCH_KEY_COLUMN, schemas.PARTITION_COLUMN]
RAW_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS[:-1]]
    + [T.StructField(schemas.PARTITION_COLUMN, T.DateType(), True)]
)

# So many runs are written together; a load that is stopped repeats at most these.
RUNS_AT_ONCE = 500


def run_order(pages: DataFrame) -> list[int]:
    """Landed runs by earliest response, ties by run id (one small row per run)."""
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("start"))
    return [r.run_id for r in runs.orderBy("start", "run_id").collect()]


def cursor_from(last_creation: dt.datetime | None) -> dt.datetime | None:
    """Six hours before the mark, cut to the whole second."""
    if last_creation is None:
        return None
    return (last_creation - plan.OVERLAP).replace(microsecond=0)


def history_rows(decoded: DataFrame) -> DataFrame:
    """Offer fields, then the search key and the creation day, as the history stores them."""
    offer_fields = [c for c in decoded.columns if c not in ("request_id", "run_id", "range_start", schemas.SEARCH_KEY_COLUMN, schemas.PARTITION_COLUMN)]
    return decoded.select(*offer_fields, schemas.SEARCH_KEY_COLUMN, schemas.PARTITION_COLUMN)


def _check_declared_types(batch: int, counts: dict[str, int]) -> None:
    if changed := plan.changed_types(counts):
        raise TypeChangeError(f"batch {batch} changes the type of declared fields: {', '.join(changed)}")


def append_decoded(store: HistoryStore, batch: int, decoded: DataFrame) -> int:
    """Append decoded offers, unless a declared field has changed its type; returns the row count."""
    types = Observation(f"types-{batch}")
    rows = history_rows(decoded.observe(types, *plan.type_counts()))
    return store.append(batch, rows, lambda: _check_declared_types(batch, types.get))


def load_run(
    store: HistoryStore,
    pages: DataFrame,
    keys: DataFrame,
    run_id: int,
    max_failed_ratio: float = 0.0,
    allow_empty: bool = False,
    windowed: bool = True,
) -> dict:
    """Gate one run and, if it passes, append its windowed offers to ``store`` as batch ``run_id``.

    A declared field that changed its type stops the load before it becomes visible.  Without
    ``windowed`` every offer is loaded, whenever it was created.  Returns the gate row (with the number of keys that reached the offer
    cap); only this small row reaches the driver.  A run already committed
    is not loaded twice.
    """
    run_pages = pages.where(F.col("run_id") == F.lit(run_id))
    gate = plan.run_gate(run_pages, keys, max_failed_ratio, allow_empty).first()
    summary = {"run_id": run_id, "passed": bool(gate and gate.passed), "gate": gate, "rows": 0}
    if not summary["passed"] or gate.offers == 0 or run_id in store.committed_batches():
        return summary
    cursor = cursor_from(store.last_creation())
    decoded = plan.decode_offers(plan.accepted_offers(pages, run_id, cursor, windowed))
    summary["rows"] = append_decoded(store, run_id, decoded)
    summary["cursor"] = cursor
    return summary


def load_runs(store: HistoryStore, pages: DataFrame, keys: DataFrame, runs: list[int]) -> None:
    """Load ``runs`` in this order, as :func:`load_run` would one by one, with one pass over their pages.

    A run's cursor depends on the runs before it only through the newest creation that they bring.
    So one small row per run is enough to find every window; then all rows are written together
    and the runs are committed one after the other.  A run that changes the type of a declared field
    stops the load; those before it stay loaded.
    """
    committed = set(store.committed_batches())
    runs = [run for run in runs if run not in committed]
    if not runs:
        return
    pages = pages.where(F.col("run_id").isin(*runs))
    marks = {r.run_id: r for r in plan.run_marks(pages, keys).collect()}
    last, windows = store.last_creation(), []
    for run in runs:
        if run in marks and marks[run].passed:
            windows.append((run, cursor_from(last), marks[run].run_time))
            last = max((m for m in (last, marks[run].newest) if m is not None), default=None)
    if not windows:
        return
    passed = pages.where(F.col("run_id").isin(*[run for run, *_ in windows]))
    accepted = plan.windowed_offers(passed, store.spark.createDataFrame(windows, "run_id long, cursor timestamp, run_time timestamp"))
    decoded = plan.decode_offers(accepted)
    rows = decoded.select(F.col("run_id").alias(BATCH_COLUMN), *history_rows(decoded).columns)
    store.append_all([run for run, *_ in windows], rows, plan.type_counts(), lambda r: _check_declared_types(r[BATCH_COLUMN], r.asDict()))


def groups_of_runs(runs: list[int]) -> Iterator[list[int]]:
    """``runs`` in order, as many at once as a load may lose if it is stopped."""
    for start in range(0, len(runs), RUNS_AT_ONCE):
        yield runs[start : start + RUNS_AT_ONCE]


def _pages_and_keys(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return tables.result_pages(spark, root), tables.search_keys(spark, root)


def _raw_view(df: DataFrame | None, spark: SparkSession) -> DataFrame:
    if df is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return df.select(*RAW_COLUMNS)


def _batch_rows(store: HistoryStore, batch: int) -> DataFrame:
    return _raw_view(store.batches(batch), store.spark)


def unnest_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer of every landed run, following the page-scan stop rules."""
    pages, _ = _pages_and_keys(spark, root)
    return plan.offer_elements(pages).select(
        "run_id", schemas.SEARCH_KEY_COLUMN, "range_start", "id", "dateCreation", "dateActualisation"
    )


def cap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run and search key: offers read, whether the 3,000 cap was reached, failure."""
    pages, keys = _pages_and_keys(spark, root)
    return plan.key_status(pages, keys)


def run_gate(spark: SparkSession, root: str, max_failed_ratio: float = 0.0) -> DataFrame:
    """Per landed run: whether it may be loaded."""
    pages, keys = _pages_and_keys(spark, root)
    return plan.run_gate(pages, keys, max_failed_ratio).drop("capped_keys")


def watermark(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """High-water mark of the history and the restart cursor six hours behind it.

    A missing history table is a first run and gives one row of NULLs.
    """
    configure(spark)
    path = history_path or tables.table_path(root, tables.OFFER_HISTORY)
    if tables.history_exists(spark, path):
        marks = plan.high_water_mark(spark.read.parquet(path))
    else:
        marks = spark.createDataFrame([(None,)], "last_creation timestamp")
    cursor = F.col("last_creation") - F.expr("INTERVAL 6 HOURS")
    return marks.select("last_creation", cursor.alias("cursor"), iso_z_text(cursor).alias("cursor_text"))


def late_offers(spark: SparkSession, root: str) -> DataFrame:
    """Per run: offers returned inside, before and after its creation window."""
    pages, _ = _pages_and_keys(spark, root)
    store = HistoryStore(spark, scratch_dir(spark, "late"), base=tables.table_path(root, tables.OFFER_HISTORY))
    report = plan.window_report(pages, cursor_from(store.last_creation()))
    runs = plan.landed_requests(pages).select("run_id").distinct()
    counts = ["returned", "in_window", "before_window", "after_window", "no_creation"]
    joined = runs.join(report, "run_id", "left")
    return joined.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run and top-level offer field: offers carrying it."""
    pages, _ = _pages_and_keys(spark, root)
    return plan.delivered_fields(pages)


def _first_run(pages: DataFrame) -> int:
    return run_order(pages)[0]


def load_daily_run(
    spark: SparkSession, root: str, run_id: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Load one landed run into the history (all or nothing) and return the rows it appended."""
    pages, keys = _pages_and_keys(spark, root)
    run_id = _first_run(pages) if run_id is None else run_id
    work = store_root or scratch_dir(spark, "ingest")
    store = HistoryStore(spark, f"{work}/history", base=tables.table_path(root, tables.OFFER_HISTORY))
    load_run(store, pages, keys, run_id)
    return _batch_rows(store, run_id)


def first_load(
    spark: SparkSession, root: str, run_id: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Create the history from one run's pages, with no creation-time filter."""
    pages, keys = _pages_and_keys(spark, root)
    run_id = _first_run(pages) if run_id is None else run_id
    work = store_root or scratch_dir(spark, "first-load")
    store = HistoryStore(spark, f"{work}/history")
    load_run(store, pages, keys, run_id, windowed=False)
    return _batch_rows(store, run_id)


def _replay(spark: SparkSession, root: str, base: str | None, work: str) -> DataFrame:
    pages, keys = _pages_and_keys(spark, root)
    store = HistoryStore(spark, f"{work}/history", base=base)
    for runs in groups_of_runs(run_order(pages)):
        load_runs(store, pages, keys, runs)
    added = store.batches()
    if added is None:
        return spark.createDataFrame([], T.StructType([T.StructField("run_id", T.LongType())] + RAW_SCHEMA.fields))
    return added.select(F.col(BATCH_COLUMN).cast("long").alias("run_id"), *RAW_COLUMNS)


def load_all_runs(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Replay every landed run in order on top of the history; return the rows each run added.

    Rerunning with the same ``store_root`` resumes at the first run not yet committed.
    """
    work = store_root or scratch_dir(spark, "all-runs")
    return _replay(spark, root, tables.table_path(root, tables.OFFER_HISTORY), work)


def replay_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the history from the landed pages alone, starting from an empty history."""
    work = store_root or scratch_dir(spark, "replay")
    return _replay(spark, root, None, work)


def _accepted_all_runs(pages: DataFrame, keys: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Every run's accepted offers against the same history (cursor), gate applied."""
    gate = plan.run_gate(pages, keys).select("run_id", "passed")
    created = parse_instant("dateCreation")
    lower = None if cursor is None else F.lit(cursor.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    elements = plan.offer_elements(pages).join(plan.run_times(pages), "run_id")
    inside = plan.in_window(created, lower, F.col("run_time"))
    return elements.where(inside).join(gate.where("passed"), "run_id", "left_semi")


def refetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run: accepted offers that are new, re-fetched unchanged, or newer versions."""
    pages, keys = _pages_and_keys(spark, root)
    history = tables.offer_history(spark, root)
    store = HistoryStore(spark, scratch_dir(spark, "refetch"), base=tables.table_path(root, tables.OFFER_HISTORY))
    accepted = _accepted_all_runs(pages, keys, cursor_from(store.last_creation())).withColumn(
        "__u", parse_instant("dateActualisation")
    )
    updated = parse_instant("dateActualisation")
    known = history.groupBy("id").agg(F.max(updated).alias("__max_u"), F.lit(True).alias("__known"))
    versions = history.select("id", updated.alias("__u")).where(F.col("__u").isNotNull()).distinct().withColumn(
        "__same", F.lit(True)
    )
    compared = accepted.join(known, "id", "left").join(versions, ["id", "__u"], "left")
    newer = F.col("__known") & F.col("__u").isNotNull() & (F.col("__max_u").isNull() | (F.col("__u") > F.col("__max_u")))
    per_run = compared.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("__known").isNull()).alias("new_ids"),
        F.count_if(F.col("__same").isNotNull()).alias("unchanged"),
        F.count_if(newer).alias("newer"),
    )
    gate = plan.run_gate(pages, keys).select("run_id", "passed")
    counts = ["accepted", "new_ids", "unchanged", "newer"]
    return gate.join(per_run, "run_id", "left").select(
        "run_id", "passed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def upsert_latest(
    spark: SparkSession, root: str, run_id: int | None = None, snapshot_root: str | None = None
) -> DataFrame:
    """Merge one accepted run into the current-state snapshot; write it as a new snapshot version."""
    pages, keys = _pages_and_keys(spark, root)
    run_id = _first_run(pages) if run_id is None else run_id
    history = tables.offer_history(spark, root)
    store = HistoryStore(spark, scratch_dir(spark, "upsert-cursor"), base=tables.table_path(root, tables.OFFER_HISTORY))
    gate = plan.run_gate(pages.where(F.col("run_id") == run_id), keys).first()
    columns = ["id", "dateCreation", "dateActualisation", schemas.SEARCH_KEY_COLUMN, "intitule"]
    previous = first_per_key(history, "id", latest_version_order()).select(*columns)
    merged = previous
    if gate is not None and gate.passed:
        batch = plan.parse_offers(plan.accepted_offers(pages, run_id, cursor_from(store.last_creation())))
        merged = first_per_key(previous.unionByName(batch.select(*columns)), "id", latest_version_order())
    out = snapshot_root or scratch_dir(spark, "snapshots")
    snapshot = VersionedTable(spark, out).write(merged)
    return snapshot.select(
        "id",
        parse_instant("dateCreation").alias("created_at"),
        parse_instant("dateActualisation").alias("updated_at"),
        schemas.SEARCH_KEY_COLUMN,
        "intitule",
    )


# SQL definitions over the landed tables ---------------------------------------

# Page scan shared by the ingestion queries: each request once, decoded, and
# cut at its key's first final page and at offset 3000.
PAGE_SCAN_CTES = """
requests AS (SELECT * FROM result_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
decoded AS (SELECT *, CAST(json_extract(body, '$.resultats') AS JSON[]) AS offers FROM requests),
classified AS (
  SELECT *, status IN (200, 206) AS ok,
         CASE WHEN status IN (200, 206) THEN coalesce(len(offers), 0) ELSE 0 END AS offer_count,
         (status >= 400 OR status = 204 OR offers IS NULL OR coalesce(len(offers), 0) < 150) AS final
  FROM decoded),
scanned AS (
  SELECT * FROM (
    SELECT *, min(CASE WHEN final THEN range_start END) OVER (PARTITION BY run_id, departement) AS first_final
    FROM classified)
  WHERE range_start < 3000 AND (first_final IS NULL OR range_start <= first_final)),
elements AS (
  SELECT request_id, run_id, departement AS departement_recherche, range_start, unnest(offers) AS offer
  FROM scanned WHERE ok),
offers AS (
  SELECT *, offer->>'id' AS id, offer->>'dateCreation' AS dateCreation,
         offer->>'dateActualisation' AS dateActualisation,
         try_cast(offer->>'dateCreation' AS TIMESTAMP) AS created
  FROM elements),
run_times AS (SELECT run_id, date_trunc('second', min(fetched_at) AT TIME ZONE 'UTC') AS run_time
              FROM result_pages GROUP BY run_id),
key_status AS (
  SELECT r.run_id, k.departement, coalesce(o.offers, 0) AS offers, coalesce(o.offers, 0) >= 3000 AS capped,
         (q.any_failed IS NULL OR q.any_failed) AS failed
  FROM (SELECT run_id, unnest((SELECT list(departement) FROM search_keys)) AS departement
        FROM (SELECT DISTINCT run_id FROM requests)) k
  JOIN (SELECT DISTINCT run_id FROM requests) r USING (run_id)
  LEFT JOIN (SELECT run_id, departement, bool_or(status >= 400) AS any_failed FROM requests GROUP BY ALL) q
    ON q.run_id = r.run_id AND q.departement = k.departement
  LEFT JOIN (SELECT run_id, departement, sum(offer_count) AS offers FROM scanned GROUP BY ALL) o
    ON o.run_id = r.run_id AND o.departement = k.departement),
gate AS (
  SELECT r.run_id, (SELECT count(*) FROM search_keys) AS expected_keys, f.failed_keys,
         f.failed_keys / (SELECT count(*) FROM search_keys) AS failed_ratio,
         coalesce(o.offers, 0) AS offers,
         f.failed_keys = 0 AND coalesce(o.offers, 0) > 0 AS passed
  FROM (SELECT DISTINCT run_id FROM requests) r
  JOIN (SELECT run_id, count(*) FILTER (WHERE failed) AS failed_keys FROM key_status GROUP BY ALL) f
    ON f.run_id = r.run_id
  LEFT JOIN (SELECT run_id, sum(offer_count) AS offers FROM scanned GROUP BY ALL) o ON o.run_id = r.run_id),
mark AS (SELECT max(try_cast(dateCreation AS TIMESTAMP)) AS last_creation FROM offer_history),
cursor AS (SELECT date_trunc('second', last_creation - INTERVAL 6 HOUR) AS cursor FROM mark),
windowed AS (
  SELECT o.*, t.run_time FROM offers o JOIN run_times t USING (run_id)
  WHERE o.created <= t.run_time
    AND ((SELECT cursor FROM cursor) IS NULL OR o.created >= (SELECT cursor FROM cursor))),
accepted AS (SELECT * FROM windowed WHERE run_id IN (SELECT run_id FROM gate WHERE passed))
"""


def over_pages(select: str) -> str:
    return f"WITH {PAGE_SCAN_CTES}\n{select}"


INGEST_PAGES_UNNEST_SQL = over_pages(
    "SELECT run_id, departement_recherche, range_start, id, dateCreation, dateActualisation FROM offers"
)

INGEST_CAP_AUDIT_SQL = over_pages("SELECT * FROM key_status")

INGEST_RUN_GATE_SQL = over_pages("SELECT * FROM gate")

INGEST_WATERMARK_SQL = """
SELECT last_creation, last_creation - INTERVAL 6 HOUR AS cursor,
       strftime(date_trunc('second', last_creation - INTERVAL 6 HOUR), '%Y-%m-%dT%H:%M:%SZ') AS cursor_text
FROM (SELECT max(try_cast(dateCreation AS TIMESTAMP)) AS last_creation FROM offer_history)
"""

LATE_OFFER_REPORT_SQL = over_pages(
    """
SELECT r.run_id, count(o.run_id) AS returned,
       count(*) FILTER (WHERE o.created IS NOT NULL AND o.created <= t.run_time
                        AND ((SELECT cursor FROM cursor) IS NULL OR o.created >= (SELECT cursor FROM cursor)))
         AS in_window,
       count(*) FILTER (WHERE o.created < (SELECT cursor FROM cursor)) AS before_window,
       count(*) FILTER (WHERE o.created > t.run_time) AS after_window,
       count(*) FILTER (WHERE o.run_id IS NOT NULL AND o.created IS NULL) AS no_creation
FROM (SELECT DISTINCT run_id FROM requests) r
JOIN run_times t ON t.run_id = r.run_id
LEFT JOIN offers o ON o.run_id = r.run_id
GROUP BY r.run_id
"""
)

INGEST_SCHEMA_DRIFT_SQL = over_pages(
    """
SELECT run_id, field, count(*) AS offers FROM (
  SELECT run_id, unnest(json_keys(offer)) AS field
  FROM (SELECT run_id, unnest(offers) AS offer FROM classified WHERE ok))
GROUP BY ALL
"""
)

# The earliest landed run, loaded against the given history.
INGEST_DAILY_RUN_SQL = over_pages(
    """
SELECT id, dateCreation, dateActualisation, departement_recherche, CAST(created AS DATE) AS date_creation
FROM accepted
WHERE run_id = (SELECT run_id FROM run_times ORDER BY run_time, run_id LIMIT 1)
"""
)

INGEST_FIRST_LOAD_SQL = over_pages(
    """
SELECT id, dateCreation, dateActualisation, departement_recherche, CAST(created AS DATE) AS date_creation
FROM offers
WHERE run_id = (SELECT run_id FROM run_times ORDER BY run_time, run_id LIMIT 1)
  AND run_id IN (SELECT run_id FROM gate WHERE passed)
"""
)

NEW_VS_REFETCHED_PER_RUN_SQL = over_pages(
    """
SELECT g.run_id, g.passed, count(a.run_id) AS accepted,
       count(*) FILTER (WHERE a.run_id IS NOT NULL AND h.id IS NULL) AS new_ids,
       count(*) FILTER (WHERE a.run_id IS NOT NULL AND EXISTS (
          SELECT 1 FROM offer_history x WHERE x.id = a.id
            AND try_cast(x.dateActualisation AS TIMESTAMP) = try_cast(a.dateActualisation AS TIMESTAMP))) AS unchanged,
       count(*) FILTER (WHERE h.id IS NOT NULL AND try_cast(a.dateActualisation AS TIMESTAMP) IS NOT NULL
                        AND (h.max_u IS NULL OR try_cast(a.dateActualisation AS TIMESTAMP) > h.max_u)) AS newer
FROM gate g
LEFT JOIN accepted a ON a.run_id = g.run_id
LEFT JOIN (SELECT id, max(try_cast(dateActualisation AS TIMESTAMP)) AS max_u FROM offer_history GROUP BY id) h
  ON h.id = a.id
GROUP BY g.run_id, g.passed
"""
)

UPSERT_LATEST_OFFERS_SQL = over_pages(
    """
SELECT id, try_cast(dateCreation AS TIMESTAMP) AS created_at,
       try_cast(dateActualisation AS TIMESTAMP) AS updated_at, departement_recherche, intitule
FROM (
  SELECT id, dateCreation, dateActualisation, departement_recherche, intitule FROM offer_history
  UNION ALL
  SELECT id, dateCreation, dateActualisation, departement_recherche, offer->>'intitule' FROM accepted
  WHERE run_id = (SELECT run_id FROM run_times ORDER BY run_time, run_id LIMIT 1))
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(dateActualisation AS TIMESTAMP) DESC NULLS LAST,
           departement_recherche ASC NULLS LAST, intitule ASC NULLS LAST, dateCreation ASC NULLS LAST) = 1
"""
)
