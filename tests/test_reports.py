"""Reporting jobs against their SQL definitions, and approximate ones against their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import pytest

from offerlake.jobs import reports
from tests.conftest import oracle, rows_of, same_rows

CASES = [
    (reports.offers_by_region, reports.OFFERS_BY_REGION_SQL),
    (reports.offers_by_sector, reports.OFFERS_BY_SECTOR_SQL),
    (reports.contract_mix, reports.CONTRACT_MIX_SQL),
    (reports.top_sectors, reports.TOP_SECTORS_SQL),
    (reports.hard_to_fill_jobs, reports.HARD_TO_FILL_JOBS_SQL),
    (reports.region_offer_profile, reports.REGION_OFFER_PROFILE_SQL),
    (reports.top_employers, reports.TOP_EMPLOYERS_SQL),
    (reports.occupation_by_region, reports.OCCUPATION_BY_REGION_SQL),
    (reports.rome_sector_matrix, reports.ROME_SECTOR_MATRIX_SQL),
    (reports.contract_type_monthly, reports.CONTRACT_TYPE_MONTHLY_SQL),
    (reports.skill_demand_by_region, reports.SKILL_DEMAND_BY_REGION_SQL),
    (reports.top_skills_per_rome, reports.TOP_SKILLS_PER_ROME_SQL),
    (reports.formation_levels_by_rome, reports.FORMATION_LEVELS_BY_ROME_SQL),
    (reports.skill_label_top, reports.SKILL_LABEL_TOP_SQL),
    (reports.top_skills, reports.TOP_SKILLS_SQL),
    (reports.skill_cooccurrence, reports.SKILL_COOCCURRENCE_SQL),
    (reports.postal_code_ambiguity, reports.POSTAL_CODE_AMBIGUITY_SQL),
    (reports.offer_version_stats, reports.OFFER_VERSION_STATS_SQL),
    (reports.history_partition_stats, reports.HISTORY_PARTITION_STATS_SQL),
    (reports.history_null_profile, reports.HISTORY_NULL_PROFILE_SQL),
    (reports.offers_state_as_of, reports.OFFERS_STATE_AS_OF_SQL),
    (reports.location_coverage, reports.LOCATION_COVERAGE_SQL),
    (reports.offers_by_department, reports.OFFERS_BY_DEPARTMENT_SQL),
    (reports.region_weekly_metric, reports.METRIC_REGION_WEEKLY_SQL),
    (reports.department_daily_metric, reports.METRIC_DEPARTMENT_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(job(spark, root)), oracle(sql, root))


def test_skill_pairs_with_a_low_threshold(spark, small):
    sql = reports.SKILL_COOCCURRENCE_SQL.replace("HAVING count(*) >= 20", "HAVING count(*) >= 2")
    same_rows(rows_of(reports.skill_cooccurrence(spark, small, min_offers=2)), oracle(sql, small))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_distinct_offers_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(
        (d, (rows, n))
        for d, rows, n in oracle(
            "SELECT date_creation, count(*), count(DISTINCT id) FROM offer_history GROUP BY ALL", root
        )
    )
    got = {r.date_creation: r for r in reports.distinct_offers_approx_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, (rows, n) in exact.items():
        assert got[day].rows == rows
        assert abs(got[day].approx_offers - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
def test_age_quantiles_within_rank_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    ages: dict = {}
    for _, region, days in oracle(
        reports.over_models("SELECT DISTINCT job_offer_id, region_name, days_since_creation FROM mart_offers"),
        root,
    ):
        ages.setdefault(region, []).append(days)
    got = {r.region_name: r for r in reports.offer_age_quantiles(spark, root).collect()}
    assert set(got) == set(ages)
    for region, values in ages.items():
        values = sorted(v for v in values if v is not None)
        assert got[region].offers == len(ages[region])
        slack = max(1, math.ceil(0.01 * len(ages[region])))
        for q, value in ((0.5, got[region].p50_days), (0.9, got[region].p90_days)):
            target = math.ceil(q * len(values))
            lo, hi = max(1, target - slack), min(len(values), target + slack)
            assert values[lo - 1] <= value <= values[hi - 1]


def test_repeats_tell_null_positions_apart(spark):
    """Rows that differ only in which field is NULL are not repeats of each other."""
    from offerlake.plans.history import partition_stats

    rows = [
        ("A", "2024-01-01T00:00:00Z", None, "x", {"a": None, "b": 1.0}, "75"),
        ("A", "2024-01-01T00:00:00Z", "x", None, {"a": None, "b": 1.0}, "75"),
        ("A", "2024-01-01T00:00:00Z", "x", None, {"a": 1.0, "b": None}, "75"),
        ("A", "2024-01-01T00:00:00Z", "x", None, {"a": 1.0, "b": None}, "75"),
    ]
    df = spark.createDataFrame(
        rows, "id string, dateCreation string, p string, q string, s struct<a:double,b:double>, departement_recherche string"
    ).withColumn("date_creation", F.to_date(F.lit("2024-01-01")))
    stats = partition_stats(df).first()
    assert (stats.rows, stats.repeated_rows) == (4, 1)


def test_state_as_of_another_instant(spark, small):
    sql = reports.OFFERS_STATE_AS_OF_SQL.replace("TIMESTAMP '2025-03-01 00:00:00'", "TIMESTAMP '2024-10-15 12:30:00'")
    same_rows(rows_of(reports.offers_state_as_of(spark, small, at="2024-10-15T12:30:00Z")), oracle(sql, small))
