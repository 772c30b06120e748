"""The regional count kept current run by run against full rebuilds."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from offerlake import schemas
from offerlake.jobs import ingest, streams
from offerlake.jobs.running_metric import RunningMetric, run_changes
from offerlake.plans.build import ModelBuild
from offerlake.sources import tables
from offerlake.sources.history_store import HistoryStore
from tests.conftest import rows_of, same_rows


def rebuilt(spark, root: str, work: str, runs: int | None = None) -> dict:
    """Counts of the full model build over the history and the first ``runs`` loaded runs."""
    store = HistoryStore(spark, f"{work}/history", base=tables.table_path(root, tables.OFFER_HISTORY))
    history = store.read(with_batch=True)
    if runs is not None:
        history = history.where(f"batch IS NULL OR batch <= {runs}")
    metric = ModelBuild(spark, history.drop("batch"), tables.postal_codes(spark, root)).metric_region_daily
    return {(dt.date(r.year, r.month, r.day), r.region_name): r.nb_offers for r in metric.collect()}


def offer(name: str, created: int, updated: int, code: str, **fields) -> dict:
    return {
        "id": name,
        "dateCreation": f"2025-06-{created:02d}T07:00:00Z",
        "dateActualisation": f"2025-06-{updated:02d}T07:30:00Z",
        "lieuTravail": {"codePostal": code},
        **fields,
    }


KEYS = ("13", "75")
# Made-up runs for two search keys.  None stands for a key that was not requested.
RUNS = [
    # B moves to another region; the new label of qualification 1 repeats A, which the run does not hold.
    {"13": [offer("B", 2, 3, "13001", qualificationCode="2")], "75": [offer("C", 3, 3, "75001", qualificationCode="1", qualificationLibelle="y")]},
    {"13": None, "75": [offer("X", 3, 3, "75001")]},
    # A and C no longer share a qualification, but an industry code that is now filed under two
    # sectors, so A still counts twice; D belongs to no known region.
    {"13": [offer("D", 5, 5, "99999")], "75": [offer("C", 4, 5, "75001", codeNAF="1A")]},
]


@pytest.fixture()
def root(spark, tmp_path) -> str:
    history = [
        offer("A", 1, 2, "75001", qualificationCode="1", qualificationLibelle="x", codeNAF="1A", secteurActivite="01"),
        offer("B", 2, 2, "75001", qualificationCode="2"),
    ]
    rows = spark.createDataFrame([(json.dumps(o), "75", dt.date(2025, 6, 1)) for o in history], "offer string, departement_recherche string, date_creation date")
    root = str(tmp_path / "tables")
    ingest.history_rows(ingest.plan.parse_offers(rows)).write.parquet(f"{root}/offer_history.parquet")
    postal = [(code, code[:2], "town", "d", region, "1", "1") for code, region in (("75001", "North"), ("13001", "South"))]
    spark.createDataFrame(postal, schemas.POSTAL_SCHEMA).write.parquet(f"{root}/postal_codes.parquet")
    spark.createDataFrame([(k, k) for k in KEYS], schemas.SEARCH_KEY_SCHEMA).write.parquet(f"{root}/search_keys.parquet")
    for run in range(1, len(RUNS) + 1):
        land(spark, root, run)
    return root


def land(spark, root: str, run: int, keys=KEYS, folder: str = "result_pages.parquet") -> None:
    found = {k: RUNS[run - 1][k] for k in keys}
    pages = [
        (run * 10 + KEYS.index(key), run, key, 0, 200, dt.datetime(2025, 6, 5 + run, 8), json.dumps({"resultats": offers}))
        for key, offers in found.items()
        if offers is not None
    ]
    spark.createDataFrame(pages, schemas.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")


def test_changes_follow_versions_and_repeats(spark, root, tmp_path):
    work = str(tmp_path / "work")
    found = {tuple(r) for r in run_changes(spark, root, work=work).collect()}
    day = {k: dt.date(2025, 6, k) for k in range(1, 6)}
    assert found == {
        (1, day[1], "North", 1, 2),
        (1, day[2], "North", 1, 0),
        (1, day[2], "South", 0, 1),
        (1, day[3], "North", 0, 2),
        (3, day[3], "North", 2, 0),
        (3, day[4], "North", 0, 2),
    }
    assert RunningMetric(spark, root, work).applied_runs() == {1, 3}


def test_changes_equal_differences_of_full_rebuilds(spark, small, tmp_path):
    work = str(tmp_path)
    found = run_changes(spark, small, work=work).collect()
    runs = ingest.run_order(tables.result_pages(spark, small))
    expected, before = set(), rebuilt(spark, small, work, min(runs) - 1)
    for run in runs:
        after = rebuilt(spark, small, work, run)
        expected |= {(run, *cell, before[cell], after[cell]) for cell in after if before[cell] != after[cell]}
        before = after
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_a_stop_before_the_counts_are_written_loses_nothing(spark, root, tmp_path, monkeypatch):
    work = str(tmp_path / "work")
    running = RunningMetric(spark, root, work)
    monkeypatch.setattr(running.counts, "write", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        running.apply_run(tables.result_pages(spark, root), 1)
    again = Counter(tuple(r) for r in run_changes(spark, root, work=work).collect())
    assert again == Counter(tuple(r) for r in run_changes(spark, root, work=str(tmp_path / "other")).collect())


def test_a_run_without_all_keys_holds_up_no_other(spark, root, tmp_path):
    work = str(tmp_path / "work")
    streamed = streams.region_daily_metric(spark, root, work=work, max_files_per_trigger=1)
    run_changes(spark, root, work=str(tmp_path / "batch"))
    same_rows(rows_of(streamed), rows_of(RunningMetric(spark, root, str(tmp_path / "batch")).metric()))
    assert RunningMetric(spark, root, work).applied_runs() == {1, 3}


def test_the_stream_resumes_with_runs_that_landed_in_parts(spark, root, tmp_path):
    work, landing = str(tmp_path / "work"), str(tmp_path / "landing")
    land(spark, str(tmp_path), 1, KEYS[:1], "landing")
    streams.region_daily_metric(spark, root, landing=landing, work=work)
    assert RunningMetric(spark, root, work).applied_runs() == set()
    land(spark, str(tmp_path), 1, KEYS[1:], "landing")
    streams.region_daily_metric(spark, root, landing=landing, work=work)
    assert RunningMetric(spark, root, work).applied_runs() == {1}
