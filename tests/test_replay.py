"""Run-by-run replays against a brute-force sequential evaluation, and the daily refresh."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.jobs import ingest, publish
from offerlake.plans.build import ModelBuild
from offerlake.plans.ingest import other_field
from offerlake.sources import history_store, tables
from offerlake.sources.history_store import HistoryStore, TypeChangeError
from tests.conftest import TABLES, normalize, rows_of, same_rows


def _sequential(root: str, start_empty: bool) -> list[tuple]:
    """Apply the runs one by one in DuckDB, each run's cursor following the accepted ones."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name}_raw AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    con.execute("CREATE VIEW result_pages AS SELECT * FROM result_pages_raw")
    con.execute("CREATE VIEW search_keys AS SELECT * FROM search_keys_raw")
    where = "WHERE false" if start_empty else ""
    con.execute(f"CREATE TABLE offer_history AS SELECT dateCreation FROM offer_history_raw {where}")
    runs = [r[0] for r in con.execute(
        "SELECT run_id FROM result_pages GROUP BY run_id ORDER BY min(fetched_at), run_id").fetchall()]
    added = []
    for run in runs:
        sql = (
            f"WITH {ingest.PAGE_SCAN_CTES} SELECT run_id, id, dateCreation, dateActualisation, "
            f"departement_recherche, CAST(created AS DATE) FROM accepted WHERE run_id = {run}"
        )
        rows = con.execute(sql).fetchall()
        added += rows
        for row in rows:
            con.execute("INSERT INTO offer_history VALUES (?)", [row[2]])
    return added


def test_all_runs_follow_each_other(spark, small):
    same_rows(rows_of(ingest.load_all_runs(spark, small)), _sequential(small, start_empty=False))


def test_replay_from_pages_alone(spark, small):
    same_rows(rows_of(ingest.replay_history(spark, small)), _sequential(small, start_empty=True))


def test_replay_resumes_without_doubling(spark, small):
    work = tempfile.mkdtemp(prefix="resume-")
    first = rows_of(ingest.load_all_runs(spark, small, store_root=work))
    again = rows_of(ingest.load_all_runs(spark, small, store_root=work))
    same_rows(again, first)


def test_daily_refresh_publishes_metric_over_history_plus_run(spark, small):
    work = tempfile.mkdtemp(prefix="daily-")
    published = rows_of(publish.daily_refresh(spark, small, work=work))
    store = HistoryStore(spark, f"{work}/history", base=tables.table_path(small, tables.OFFER_HISTORY))
    newest = ingest.run_order(tables.result_pages(spark, small))[-1]
    assert store.committed_batches() in ([newest], [])
    build = ModelBuild(spark, store.read(), tables.postal_codes(spark, small))
    same_rows(published, rows_of(build.metric_region_daily))
    # A rerun after a stop finds the run committed and does not double it.
    again = rows_of(publish.daily_refresh(spark, small, work=work))
    same_rows(again, published)
    assert store.read().count() == tables.offer_history(spark, small).count() + sum(
        1 for _ in (store.read(with_batch=True).where("batch IS NOT NULL").collect())
    )


def test_new_fields_are_kept_in_the_history(spark):
    """Undeclared fields of a run's offers can be read from its rows; earlier rows read as NULL."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    work = tempfile.mkdtemp(prefix="drift-")
    ingest.load_all_runs(spark, root, store_root=work)
    store = HistoryStore(spark, f"{work}/history", base=tables.table_path(root, tables.OFFER_HISTORY))
    history = store.read(with_batch=True)
    delivered = {(r.run_id, r.field) for r in ingest.schema_drift(spark, root).collect()}
    new_fields = {f for _, f in delivered} - set(tables.offer_history(spark, root).columns)
    assert new_fields
    for field in new_fields:
        carriers = {run for run, f in delivered if f == field}
        filled = {r.batch for r in history.where(other_field(field, "string").isNotNull()).select("batch").distinct().collect()}
        assert filled and filled <= carriers


def _land(spark, root: str, *runs: list[dict]) -> None:
    """Made-up pages: run k lands the given offers for the only search key."""
    pages = [
        (k, k, "75", 0, 200, dt.datetime(2025, 6, k, 8), json.dumps({"resultats": offers})) for k, offers in enumerate(runs, 1)
    ]
    spark.createDataFrame(pages, schemas.PAGE_SCHEMA).write.parquet(f"{root}/result_pages.parquet")
    spark.createDataFrame([("75", "Paris")], schemas.SEARCH_KEY_SCHEMA).write.parquet(f"{root}/search_keys.parquet")


def _offer(name: str, day: int | None = 1, **fields) -> dict:
    dated = {} if day is None else {"dateCreation": f"2025-06-{day:02d}T07:00:00Z"}
    return {"id": name, **dated, **fields}


def test_undeclared_fields_may_change_type_and_differ_in_case(spark, tmp_path):
    root = str(tmp_path)
    _land(
        spark,
        root,
        [_offer("A", 1, neu=None, prime=1, Zone="n", zone=2, lieuTravail={"codePostal": "75001", "etage": 3})],
        [_offer("B", 2, neu={"a": 1}, prime=2.5, alternance=True), _offer("C", 2, neu=[1], alternance="oui")],
    )
    ingest.replay_history(spark, root, store_root=f"{root}/work")
    history = HistoryStore(spark, f"{root}/work/history").read()
    read = history.select(
        "id",
        "alternance",
        other_field("neu", "string").alias("neu"),
        other_field("prime", "double").alias("prime"),
        other_field("Zone", "string").alias("upper"),
        other_field("zone", "int").alias("lower"),
        F.to_json(other_field("lieuTravail", "variant")).alias("place"),
        other_field("alternance", "string").alias("text"),
    )
    assert {tuple(r) for r in read.collect()} == {
        ("A", None, None, 1.0, "n", 2, '{"etage":3}', None),
        ("B", True, '{"a":1}', 2.5, None, None, None, None),
        ("C", None, "[1]", None, None, None, None, "oui"),
    }


def test_a_changed_type_of_a_declared_field_stops_the_run(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, root, [_offer("A", 1, nombrePostes=1)], [_offer("B", 2, nombrePostes={"min": 1})])
    with pytest.raises(TypeChangeError, match="nombrePostes"):
        ingest.replay_history(spark, root, store_root=f"{root}/work")
    assert [r.id for r in HistoryStore(spark, f"{root}/work/history").read().collect()] == ["A"]


def test_the_first_load_takes_every_offer(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, root, [_offer("A", 1), _offer("undated", None), _offer("later", 30)])
    assert {r.id: r.date_creation for r in ingest.first_load(spark, root).collect()} == {
        "A": dt.date(2025, 6, 1),
        "undated": None,
        "later": dt.date(2025, 6, 30),
    }


def test_many_runs_load_in_few_jobs(spark, tmp_path):
    """Sixty runs in one load; every fifth is empty, and one brings only offers outside its window."""
    root = str(tmp_path)
    first = dt.datetime(2025, 6, 1, 8)
    runs = {k: [] if k % 5 == 0 else [(f"new-{k}", first + dt.timedelta(hours=8 * k - 1)), ("old", first)] for k in range(60)}
    runs[7] = [("future", first + dt.timedelta(days=90))]
    pages = [
        (k, k, "75", 0, 200, first + dt.timedelta(hours=8 * k), json.dumps({"resultats": [{"id": i, "dateCreation": f"{at:%Y-%m-%dT%H:%M:%SZ}"} for i, at in offers]}))
        for k, offers in runs.items()
    ]
    spark.createDataFrame(pages, schemas.PAGE_SCHEMA).write.parquet(f"{root}/result_pages.parquet")
    spark.createDataFrame([("75", "Paris")], schemas.SEARCH_KEY_SCHEMA).write.parquet(f"{root}/search_keys.parquet")
    tracker, group = spark.sparkContext.statusTracker(), "many-runs"
    spark.sparkContext.setJobGroup(group, group)
    found = {(r.run_id, r.id) for r in ingest.replay_history(spark, root, store_root=f"{root}/work").collect()}
    jobs = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {(k, f"new-{k}") for k in runs if k % 5 and k != 7} | {(1, "old")}
    assert HistoryStore(spark, f"{root}/work/history").committed_batches() == [k for k in runs if k % 5]
    assert jobs < 60


def test_a_stop_between_runs_keeps_those_before_it(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    _land(spark, root, *[[_offer(name, day)] for day, name in enumerate("ABC", 1)])
    write, written = history_store.write_text, []

    def stop_at_the_second(*args):
        if written:
            raise RuntimeError("stopped")
        written.append(write(*args))

    monkeypatch.setattr(history_store, "write_text", stop_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.replay_history(spark, root, store_root=f"{root}/work")
    assert HistoryStore(spark, f"{root}/work/history").committed_batches() == [1]
    monkeypatch.undo()
    again = ingest.replay_history(spark, root, store_root=f"{root}/work")
    assert sorted((r.run_id, r.id) for r in again.collect()) == [(1, "A"), (2, "B"), (3, "C")]
