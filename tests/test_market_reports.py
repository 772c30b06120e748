"""Related occupations and offers online per day against plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from math import sqrt

import pytest

from offerlake.jobs import models, reports, sweeps
from tests.conftest import oracle


def test_related_occupations_are_the_nearest_by_cosine(spark, small):
    skills = defaultdict(Counter)
    for r in models.staged_offers(spark, small).select("rome_code", "competences").collect():
        if r.rome_code is not None:
            skills[r.rome_code].update({s.code for s in r.competences or [] if s.code is not None})
    expected = {}
    for code, own in skills.items():
        near = []
        for other, theirs in skills.items():
            if other != code and (shared := own.keys() & theirs.keys()):
                norm = sqrt(sum(n * n for n in own.values())) * sqrt(sum(n * n for n in theirs.values()))
                near.append((-round(sum(own[s] * theirs[s] for s in shared) / norm, 9), other, len(shared)))
        for rank, (similarity, other, shared) in enumerate(sorted(near)[:5], 1):
            expected[code, rank] = (other, pytest.approx(-similarity, abs=2e-9), shared)
    found = {(r.rome_code, r.rank): (r.related_code, r.similarity, r.shared_skills) for r in reports.related_occupations(spark, small).collect()}
    assert found == expected and found


def test_offers_online_match_a_count_of_every_day(spark, small):
    seen = {r[0] for r in oracle(sweeps._SEARCHES_SQL + "SELECT DISTINCT id FROM listed", small)}
    created = dict(oracle("SELECT id, CAST(min(TRY_CAST(dateCreation AS TIMESTAMP)) AS DATE) FROM offer_history GROUP BY id", small))
    first, last = oracle("SELECT min(swept_on), max(swept_on) FROM sweep_pages", small)[0]
    gone = {r.id: r.missing_since for r in sweeps.withdrawn(spark, small).collect()}
    region = {r.postal_code: r.region_name for r in models.staged_postal_codes(spark, small).collect()}
    offers = defaultdict(list)
    for r in models.staged_offers(spark, small).select("job_offer_id", "workplace_postal_code").collect():
        start = created[r.job_offer_id]
        if start is not None and (start >= first or r.job_offer_id in seen):
            offers[region.get(r.workplace_postal_code)].append((start, gone.get(r.job_offer_id, dt.date.max)))
    expected = {}
    for name in set(region.values()):
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            spans = offers[name]
            expected[day, name] = (sum(s <= day < e for s, e in spans), sum(s == day for s, _ in spans), sum(e == day for _, e in spans))
    found = {(r.date, r.region_name): (r.online, r.appeared, r.withdrawn) for r in sweeps.online_daily(spark, small).collect()}
    assert found == expected and any(online for online, *_ in found.values())
