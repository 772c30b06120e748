"""Full-search jobs against their SQL definitions and a plain product-limit estimate."""

from __future__ import annotations

from collections import defaultdict

import pytest

from offerlake.jobs import models, sweeps
from offerlake.streaming.versioned import VersionedTable
from tests.conftest import oracle, rows_of, same_rows

FOLDERS = pytest.mark.parametrize("folder", ["small", "odd_untied"])


@FOLDERS
@pytest.mark.parametrize(
    "job,sql", [(sweeps.withdrawn, sweeps.OFFERS_WITHDRAWN_SQL), (sweeps.to_refetch, sweeps.OFFERS_TO_REFETCH_SQL)]
)
def test_sweep_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(job(spark, root)), oracle(sql, root))


@FOLDERS
def test_time_online_is_the_product_limit_estimate(spark, request, folder):
    root = request.getfixturevalue(folder)
    created = dict(oracle("SELECT id, CAST(min(TRY_CAST(dateCreation AS TIMESTAMP)) AS DATE) FROM offer_history GROUP BY id", root))
    seen = dict(oracle(sweeps._SEARCHES_SQL + "SELECT id, max(swept_on) FROM listed GROUP BY id", root))
    gone = {r.id: r.missing_since for r in sweeps.withdrawn(spark, root).collect()}
    first = oracle("SELECT min(swept_on) FROM sweep_pages", root)[0][0]
    offers = defaultdict(list)
    for r in models.staged_offers(spark, root).select("job_offer_id", "rome_code").collect():
        start = created[r.job_offer_id]
        if r.rome_code is not None and start is not None and start >= first:
            end = gone.get(r.job_offer_id) or seen.get(r.job_offer_id) or start
            offers[r.rome_code].append((max((end - start).days, 0), r.job_offer_id in gone))
    expected = []
    for code, spans in offers.items():
        online, at_28, median = 1.0, 1.0, None
        for day in sorted({d for d, ended in spans if ended}):
            online *= 1 - sum(d == day and ended for d, ended in spans) / sum(d >= day for d, _ in spans)
            at_28 = online if day <= 28 else at_28
            median = day if median is None and online <= 0.5 + 1e-9 else median
        expected.append((code, len(spans), sum(e for _, e in spans), at_28, median))
    same_rows(rows_of(sweeps.time_online(spark, root)), expected)


def test_open_offers_leave_withdrawn_ones_out(spark, small, tmp_path):
    rows = sweeps.refresh_open_offers(spark, small, target=str(tmp_path)).collect()
    gone = VersionedTable(spark, f"{tmp_path}/withdrawn").read()
    published = VersionedTable(spark, f"{tmp_path}/open_offers").read()
    assert all(r.loaded == r.withdrawn + r.open for r in rows)
    assert sum(r.withdrawn for r in rows) == gone.count() > 0
    assert sum(r.open for r in rows) == published.select("job_offer_id").distinct().count()
    assert sum(r.open_positions for r in rows) == sum(
        r[1] or 0 for r in published.select("job_offer_id", "number_of_positions").distinct().collect()
    )
