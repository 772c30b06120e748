"""Monthly salary bounds parsed from salary labels, and the per-occupation report."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from offerlake.functions.salary import monthly_salary
from offerlake.jobs import reports
from offerlake.jobs.models import over_models
from tests.conftest import oracle

# Labels in the shapes the offer API writes; the amounts are made up for the test.
CASES = [
    ("Mensuel de 1900.00 Euros à 2185.00 Euros sur 12 mois", "35H Horaires normaux", 1900.0, 2185.0),
    ("Mensuel de 2000.00 Euros sur 13 mois", None, 2000.0 * 13 / 12, 2000.0 * 13 / 12),
    ("Annuel de 51600.00 Euros", "39H Horaires normaux", 4300.0, 4300.0),
    ("Horaire de 12.00 Euros", "24H Horaires normaux", 12.0 * 24 * 52 / 12, 12.0 * 24 * 52 / 12),
    ("Horaire de 12.00 Euros", None, 12.0 * 35 * 52 / 12, 12.0 * 35 * 52 / 12),
    ("Selon profil", "35H", None, None),
    (None, None, None, None),
]


def test_monthly_bounds(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "label string, duration string")
    got = df.select(monthly_salary(F.col("label"), F.col("duration")).alias("p")).collect()
    for (label, _, low, high), row in zip(CASES, got):
        if low is None:
            assert row.p.low is None and row.p.high is None, label
        else:
            assert row.p.low == pytest.approx(low) and row.p.high == pytest.approx(high), label


def test_report_counts_and_median_ranks(spark, small):
    got = {r.rome_code: r for r in reports.salary_by_rome(spark, small).collect()}
    counts = oracle(over_models("SELECT rome_code, count(*), count(salary_label) FROM stg_offers WHERE rome_code IS NOT NULL GROUP BY ALL"), small)
    assert {c[0] for c in counts} == set(got)
    lows = {}
    for row in spark.createDataFrame(
        oracle(over_models("SELECT rome_code, salary_label, work_duration_label FROM stg_offers WHERE rome_code IS NOT NULL"), small),
        "rome_code string, label string, duration string",
    ).select("rome_code", monthly_salary(F.col("label"), F.col("duration")).getField("low").alias("low")).collect():
        if row.low is not None:
            lows.setdefault(row.rome_code, []).append(row.low)
    for code, offers, labelled in counts:
        assert got[code].offers == offers
        values = sorted(lows.get(code, []))
        assert got[code].with_salary == len(values) <= labelled
        if values:
            target = math.ceil(0.5 * len(values))
            slack = max(1, math.ceil(0.01 * len(values)))
            lo, hi = max(1, target - slack), min(len(values), target + slack)
            assert values[lo - 1] <= got[code].median_monthly_low <= values[hi - 1]
