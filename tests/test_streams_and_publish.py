"""Streaming jobs, checked publishing and history maintenance."""

from __future__ import annotations

import pytest

from offerlake.jobs import checks, maintenance, publish, streams
from tests.conftest import oracle, rows_of, same_rows

CASES = [
    (streams.append_pages, streams.STREAM_APPEND_SQL),
    (streams.latest_offers, streams.STREAM_LATEST_SQL),
    (streams.latest_offers_in_time, streams.STREAM_LATEST_IN_TIME_SQL),
    (streams.run_status, streams.STREAM_RUN_STATUS_SQL),
    (streams.offers_per_key_daily, streams.STREAM_OFFERS_PER_KEY_DAILY_SQL),
    (maintenance.rewrite_without_repeats, maintenance.HISTORY_DEDUP_REWRITE_SQL),
    (publish.build_and_publish, checks.CHECK_SUITE_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(job(spark, root)), oracle(sql, root))
