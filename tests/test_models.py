"""The star-schema models against their SQL definitions, on clean and odd data."""

from __future__ import annotations

import pytest

from offerlake.jobs import models as jobs
from tests.conftest import normalize, oracle, rows_of, same_rows

CASES = [
    (jobs.staged_offers, jobs.STG_OFFERS_SQL),
    (jobs.staged_postal_codes, jobs.STG_POSTAL_CODES_SQL),
    (jobs.qualification_dimension, jobs.DIM_QUALIFICATIONS_SQL),
    (jobs.sector_dimension, jobs.DIM_SECTORS_SQL),
    (jobs.location_dimension, jobs.DIM_LOCATIONS_SQL),
    (jobs.skill_dimension, jobs.DIM_SKILLS_SQL),
    (jobs.formation_dimension, jobs.DIM_FORMATIONS_SQL),
    (jobs.offer_fact, jobs.FCT_OFFERS_SQL),
    (jobs.offer_mart, jobs.MART_OFFERS_SQL),
    (jobs.region_daily_metric, jobs.METRIC_REGION_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(job(spark, root)), oracle(sql, root))


def test_staged_columns(spark, small):
    df = jobs.staged_offers(spark, small)
    assert len(df.columns) == 37
    types = dict(df.dtypes)
    assert types["number_of_positions"] == "bigint"
    assert types["created_at"] == "timestamp"
    assert types["competences"] == "array<struct<code:string,libelle:string,exigence:string>>"


def test_metric_is_a_full_grid(spark, small):
    metric = jobs.region_daily_metric(spark, small)
    regions = metric.select("region_name").distinct().count()
    assert metric.count() == regions * 548


def test_tied_versions_keep_one_of_them(spark, odd):
    """Where versions tie on every ordering key, the kept row is one of the tied rows."""
    staged = {r[0]: r for r in rows_of(jobs.staged_offers(spark, odd))}
    candidates = oracle(
        jobs.STG_OFFERS_SQL.replace("QUALIFY row_number() OVER", "QUALIFY rank() OVER").replace(
            ",\n           dateCreation ASC NULLS LAST) = 1", ") = 1"
        ),
        odd,
    )
    allowed: dict[str, set] = {}
    for row in candidates:
        allowed.setdefault(row[0], set()).add(repr(normalize(row)))
    assert set(staged) == set(allowed)
    for key, row in staged.items():
        assert repr(row) in allowed[key], key
