"""Ingestion jobs against their SQL definitions, plus the store's atomicity and schema rules."""

from __future__ import annotations

import pytest

from offerlake.jobs import ingest
from tests.conftest import oracle, rows_of, same_rows

CASES = [
    (ingest.unnest_pages, ingest.INGEST_PAGES_UNNEST_SQL),
    (ingest.cap_audit, ingest.INGEST_CAP_AUDIT_SQL),
    (ingest.run_gate, ingest.INGEST_RUN_GATE_SQL),
    (ingest.watermark, ingest.INGEST_WATERMARK_SQL),
    (ingest.late_offers, ingest.LATE_OFFER_REPORT_SQL),
    (ingest.schema_drift, ingest.INGEST_SCHEMA_DRIFT_SQL),
    (ingest.load_daily_run, ingest.INGEST_DAILY_RUN_SQL),
    (ingest.first_load, ingest.INGEST_FIRST_LOAD_SQL),
    (ingest.refetch_report, ingest.NEW_VS_REFETCHED_PER_RUN_SQL),
    (ingest.upsert_latest, ingest.UPSERT_LATEST_OFFERS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(job(spark, root)), oracle(sql, root))
