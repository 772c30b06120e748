"""Properties of the physical plans the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from offerlake.jobs import checks, ingest, models, reports
from offerlake.jobs.common import model_build


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        models.staged_offers,
        models.skill_dimension,
        models.offer_mart,
        models.region_daily_metric,
        checks.check_suite,
        reports.skill_cooccurrence,
        reports.history_partition_stats,
        reports.top_skills_per_rome,
        ingest.unnest_pages,
        ingest.cap_audit,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_the_plan(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_latest_version_limits_before_the_shuffle(spark, small):
    plan = plan_of(models.staged_offers(spark, small))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.rfind("Exchange hashpartitioning(id") < plan.rfind("Partial")
    assert partial >= 0
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "description" not in scan.split("ReadSchema")[-1].split("lieuTravail")[0]


def test_star_join_broadcasts_measured_dimensions(spark, small):
    build = model_build(spark, small, materialize=True)
    plan = plan_of(build.mart_offers)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_metric_pushes_its_filters_into_the_fact_scan(spark, small):
    build = model_build(spark, small, materialize=True)
    plan = plan_of(build.metric_region_daily)
    fact_scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "created_at" in line)
    assert "PushedFilters: [IsNotNull(created_at)" in fact_scan
    assert "GreaterThanOrEqual(created_at" in fact_scan
