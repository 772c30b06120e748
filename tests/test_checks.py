"""Data checks and star-join audits against their SQL definitions."""

from __future__ import annotations

import pytest

from offerlake.jobs import checks
from tests.conftest import oracle, rows_of, same_rows

CASES = [
    (checks.not_null_failures, checks.CHECK_NOT_NULL_SQL),
    (checks.repeated_keys, checks.CHECK_UNIQUE_SQL),
    (checks.relationship_violations, checks.CHECK_RELATIONSHIPS_SQL),
    (checks.metric_sign_check, checks.CHECK_EXPRESSION_SQL),
    (checks.check_suite, checks.CHECK_SUITE_SQL),
    (checks.unaccepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    (checks.history_freshness, checks.CHECK_FRESHNESS_SQL),
    (checks.mart_fanout, checks.MART_FANOUT_AUDIT_SQL),
    (checks.unknown_postal_codes, checks.UNKNOWN_POSTAL_CODES_SQL),
    (checks.label_conflicts, checks.LABEL_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(job(spark, root)), oracle(sql, root))


def test_suite_has_36_checks_and_an_error_severity_shows(spark, small):
    report = checks.check_suite(
        spark, small, severities={("mart_offers", "postal_code", "relationships"): "error"}
    )
    rows = {(r.model, r.column, r.check): r for r in report.collect()}
    assert len(rows) == 36
    flagged = rows[("mart_offers", "postal_code", "relationships")]
    assert flagged.severity == "error"
    assert flagged.status == ("pass" if flagged.failures == 0 else "error")


def test_unexpected_codes_are_reported_exactly(spark):
    from offerlake.plans import quality

    staged = spark.createDataFrame(
        [("CDI",), ("cdi",), ("CDI ",), ("XXX",), ("XXX",), (None,)], "contract_type_code string"
    )
    found = {
        (r.value, r.occurrences)
        for r in quality.outside_values(staged, "contract_type_code", checks.CONTRACT_TYPES).collect()
    }
    assert found == {("cdi", 1), ("CDI ", 1), ("XXX", 2)}


def test_freshness_of_an_empty_history_warns(spark):
    import datetime as dt

    from offerlake.plans import quality

    empty = spark.createDataFrame([], "dateCreation string, date_creation date")
    row = quality.freshness(empty, dt.datetime(2025, 7, 1, 8)).first()
    assert row.newest_created is None and row.newest_partition is None and row.age_hours is None
    assert row.status == "warn"
    fresh = spark.createDataFrame([("2025-06-30T20:00:00.500Z", dt.date(2025, 6, 30))], "dateCreation string, date_creation date")
    row = quality.freshness(fresh, dt.datetime(2025, 7, 1, 8)).first()
    assert abs(row.age_hours - (12 - 0.5 / 3600)) < 1e-9 and row.status == "pass"
