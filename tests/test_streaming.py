"""Streaming jobs over a landing folder split into many files, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import duckdb
import pytest

from offerlake import schemas
from offerlake.jobs import ingest, streams
from offerlake.plans.build import ModelBuild
from offerlake.sources import tables
from offerlake.sources.history_store import HistoryStore
from offerlake.streaming.versioned import VersionedTable
from tests.conftest import oracle, rows_of, same_rows


def _land(root: str, folder: str, part: int, where: str) -> None:
    con = duckdb.connect()
    con.execute(
        f"COPY (SELECT * FROM read_parquet('{root}/result_pages.parquet') WHERE {where}) "
        f"TO '{folder}/part-{part:03d}.parquet' (FORMAT parquet)"
    )


@pytest.fixture()
def landing(small):
    """The pages split into files out of order, with one file landed twice under another name."""
    folder = tempfile.mkdtemp(prefix="landing-")
    _land(small, folder, 0, "request_id % 3 = 2")
    _land(small, folder, 1, "request_id % 3 = 0")
    return folder


def _finish(small, folder):
    _land(small, folder, 2, "request_id % 3 = 1")
    _land(small, folder, 3, "request_id % 3 = 0")


def test_append_resumes_exactly_once(spark, small, landing):
    work = tempfile.mkdtemp(prefix="append-")
    streams.append_pages(spark, small, landing=landing, work=work, max_files_per_trigger=1)
    _finish(small, landing)
    result = streams.append_pages(spark, small, landing=landing, work=work, max_files_per_trigger=1)
    same_rows(rows_of(result), oracle(streams.STREAM_APPEND_SQL, small))


def test_latest_resumes(spark, small, landing):
    work = tempfile.mkdtemp(prefix="latest-")
    streams.latest_offers(spark, small, landing=landing, work=work, max_files_per_trigger=1)
    _finish(small, landing)
    result = streams.latest_offers(spark, small, landing=landing, work=work, max_files_per_trigger=1)
    same_rows(rows_of(result), oracle(streams.STREAM_LATEST_SQL, small))
    # Each batch stores the offers of its own pages, not the whole state; the file landed twice adds none.
    stored = VersionedTable(spark, f"{work}/changes").log()
    per_batch = {r.version: r["count"] for r in stored.groupBy("version").count().collect()}
    appended = oracle(f"SELECT count(*) FROM ({streams.STREAM_APPEND_SQL})", small)[0][0]
    assert 0 < sum(n for version, n in per_batch.items() if version >= 0) <= appended


def test_latest_in_time_keeps_state_of_open_offers_only(spark, tmp_path):
    """Made-up pages, one file a day: edits in time count, late ones are set aside, closed offers leave the state."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")

    def land(day: int, *offers: tuple[str, int, int]) -> None:
        body = json.dumps(
            {
                "resultats": [
                    {"id": i, "dateCreation": f"2025-06-{c:02d}T07:00:00Z", "dateActualisation": f"2025-06-{u:02d}T07:30:00Z"}
                    for i, c, u in offers
                ]
            }
        )
        row = (day, day, "75", 0, 200, dt.datetime(2025, 6, day, 8), body)
        spark.createDataFrame([row], schemas.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))

    def latest() -> dict:
        found = streams.latest_offers_in_time(spark, "", landing=landing, work=work, max_files_per_trigger=1)
        return {r.id: (r.created_at.day, r.updated_at.day) for r in found.collect()}

    land(1, ("A", 1, 1), ("B", 1, 1))
    assert latest() == {"A": (1, 1), "B": (1, 1)}
    land(3, ("A", 1, 3), ("C", 3, 3))
    assert latest() == {"A": (1, 3), "B": (1, 1), "C": (3, 3)}
    land(9, ("B", 1, 9), ("D", 9, 9))
    land(10, ("A", 10, 10))
    assert latest() == {"A": (10, 10), "B": (1, 1), "C": (3, 3), "D": (9, 9)}
    assert [r.id for r in spark.read.parquet(f"{work}/late").collect()] == ["B"]
    kept = spark.read.format("statestore").load(f"{work}/checkpoint").select("key.id").collect()
    assert sorted(r.id for r in kept) == ["A", "D"]


def test_status_and_per_key_counts_resume(spark, small, landing):
    status_work = tempfile.mkdtemp(prefix="status-")
    key_work = tempfile.mkdtemp(prefix="perkey-")
    streams.run_status(spark, small, landing=landing, work=status_work, max_files_per_trigger=1)
    streams.offers_per_key_daily(spark, small, landing=landing, work=key_work, max_files_per_trigger=1)
    _finish(small, landing)
    status = streams.run_status(spark, small, landing=landing, work=status_work, max_files_per_trigger=1)
    per_key = streams.offers_per_key_daily(spark, small, landing=landing, work=key_work, max_files_per_trigger=1)
    same_rows(rows_of(status), oracle(streams.STREAM_RUN_STATUS_SQL, small))
    same_rows(rows_of(per_key), oracle(streams.STREAM_OFFERS_PER_KEY_DAILY_SQL, small))


def test_per_key_counts_store_only_changed_groups(spark, tmp_path):
    """Made-up pages in two files: the second lists one offer again and a new one."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")

    def land(request: int, *ids: str) -> dict:
        body = json.dumps({"resultats": [{"id": i, "dateCreation": "2025-06-01T07:00:00Z"} for i in ids]})
        row = (request, 1, "75", 0, 200, dt.datetime(2025, 6, request, 8), body)
        spark.createDataFrame([row], schemas.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = streams.offers_per_key_daily(spark, "", landing=landing, work=work).collect()
        return {r.departement: (r.distinct_offers, r.elements) for r in found}

    assert land(1, "A", "B", "C") == {"75": (3, 3)}
    assert land(2, "C", "D") == {"75": (4, 5)}
    stored = VersionedTable(spark, f"{work}/changes").log()
    assert sorted((r.version, r.id, r.n) for r in stored.collect()) == [
        (0, "A", 1), (0, "B", 1), (0, "C", 1), (1, "C", 2), (1, "D", 1)
    ]


def test_streamed_metric_equals_metric_after_all_runs(spark, small, landing):
    work = tempfile.mkdtemp(prefix="metric-")
    streams.region_daily_metric(spark, small, landing=landing, work=work, max_files_per_trigger=1)
    _finish(small, landing)
    result = streams.region_daily_metric(spark, small, landing=landing, work=work, max_files_per_trigger=1)
    replay = tempfile.mkdtemp(prefix="replay-")
    ingest.load_all_runs(spark, small, store_root=replay)
    store = HistoryStore(spark, f"{replay}/history", base=tables.table_path(small, tables.OFFER_HISTORY))
    expected = ModelBuild(spark, store.read(), tables.postal_codes(spark, small)).metric_region_daily
    same_rows(rows_of(result), rows_of(expected))
