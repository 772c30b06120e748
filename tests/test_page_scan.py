"""Page-scan rules, cap audit and gate on small pages built here; all offers are made up."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.plans import ingest
from offerlake.sources import tables

AT = dt.datetime(2025, 6, 1, 8, 0, 0)


def _body(n: int, key: str, start: int) -> str:
    offers = [{"id": f"{key}-{start + i}", "dateCreation": "2025-06-01T07:00:00Z"} for i in range(n)]
    return json.dumps({"resultats": offers})


def _pages(spark, rows):
    data = []
    for request_id, (run, key, start, status, body) in enumerate(rows):
        data.append((request_id, run, key, start, status, AT, body))
    return spark.createDataFrame(
        data, "request_id long, run_id long, departement string, range_start long, status int, fetched_at timestamp, body string"
    )


def _keys(spark, *keys):
    return spark.createDataFrame([(k, k) for k in keys], "departement string, label string")


def _offers_per_key(pages):
    return {(r.run_id, r.departement_recherche): r.n for r in ingest.offer_elements(pages).groupBy("run_id", "departement_recherche").count().withColumnRenamed("count", "n").collect()}


def test_scan_stops_at_short_empty_or_missing_pages(spark):
    rows = [
        (1, "01", 0, 200, _body(150, "01", 0)),
        (1, "01", 150, 200, _body(150, "01", 150)),
        (1, "01", 300, 206, _body(20, "01", 300)),
        (1, "01", 450, 200, _body(150, "01", 450)),  # after the short page: not read
        (1, "02", 0, 200, _body(150, "02", 0)),
        (1, "02", 150, 204, None),
        (1, "03", 0, 200, json.dumps({"other": []})),
        (1, "03", 150, 200, _body(150, "03", 150)),  # after a body without offers: not read
    ]
    pages = _pages(spark, rows)
    assert _offers_per_key(pages) == {(1, "01"): 320, (1, "02"): 150}


def test_cap_and_duplicates(spark):
    rows = [(1, "01", start, 200, _body(150, "01", start)) for start in range(0, 3150, 150)]
    rows.append((1, "01", 0, 200, _body(150, "01", 0)))  # the first page landed twice
    pages = _pages(spark, rows)
    # The copy must share the request id of the page it repeats.
    pages = pages.withColumn("request_id", pages.range_start)
    assert _offers_per_key(pages) == {(1, "01"): 3000}
    status = {r.departement: r for r in ingest.key_status(pages, _keys(spark, "01", "02")).collect()}
    assert status["01"].capped and not status["01"].failed and status["01"].offers == 3000
    assert status["02"].failed and status["02"].offers == 0


@pytest.mark.parametrize(
    "rows,passed",
    [
        ([(1, "01", 0, 200, _body(3, "01", 0)), (1, "02", 0, 204, None)], True),
        ([(1, "01", 0, 200, _body(3, "01", 0)), (1, "02", 0, 503, None)], False),
        ([(1, "01", 0, 200, _body(3, "01", 0))], False),
        ([(1, "01", 0, 204, None), (1, "02", 0, 204, None)], False),
    ],
    ids=["clean", "failed-key", "missing-key", "no-offers"],
)
def test_gate(spark, rows, passed):
    gate = ingest.run_gate(_pages(spark, rows), _keys(spark, "01", "02")).first()
    assert gate.passed is passed
    assert gate.expected_keys == 2


def test_empty_run_may_be_allowed(spark):
    pages = _pages(spark, [(1, "01", 0, 204, None), (1, "02", 0, 204, None)])
    assert ingest.run_gate(pages, _keys(spark, "01", "02"), allow_empty=True).first().passed


def test_an_offer_with_very_many_undeclared_fields_is_read_quickly(spark):
    """Each field is looked at once, not compared with all the others."""
    extra = {f"champ{k}": k for k in range(20_000)}
    offers = spark.createDataFrame([(json.dumps({"id": "A", "nombrePostes": 2, **extra}),)], "offer string")
    start = time.monotonic()
    (row,) = ingest.decode_offers(offers).select("id", "nombrePostes", F.to_json(schemas.OTHER_FIELDS).alias("rest")).collect()
    assert (row.id, row.nombrePostes, json.loads(row.rest)) == ("A", 2, extra)
    assert time.monotonic() - start < 15


def test_the_gate_shuffles_no_page_bodies(spark, small):
    pages, keys = tables.result_pages(spark, small), tables.search_keys(spark, small)
    for gate in (ingest.run_gate(pages, keys), ingest.run_marks(pages, keys)):
        plan = gate._jdf.queryExecution().executedPlan().toString()
        assert "first(offer_count" in plan and "first(body" not in plan and "first(offers" not in plan
