"""The first load by creation windows against its SQL definition and a second-by-second count."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

import pytest

from offerlake.jobs import backfill
from tests.conftest import oracle, rows_of, same_rows

START = dt.datetime(2025, 5, 1)
SCHEMA = (
    "request_id long, search_id long, departement string, created_from timestamp, created_to timestamp, "
    "range_start long, fetched_at timestamp, status int, body string"
)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_load_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    same_rows(rows_of(backfill.load(spark, root)), oracle(backfill.BACKFILL_LOAD_SQL, root))


def at(second: int) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def test_windows_left_match_a_count_of_every_second(spark, tmp_path):
    """Made-up searches over two minutes: complete, empty, cut off, failed and at the ceiling."""
    r = random.Random(4)
    pages, covered, searched, capped = [], {}, {}, {}
    for search in range(60):
        key = str(search % 12)
        low = r.randrange(100)
        high = low + r.randrange(30)
        kind = r.choice(["short", "none", "broken", "failed", "full", "full", "no list"])
        earliest = r.randint(low, high)
        offers = [{"id": "x", "dateCreation": f"{at(earliest + k % (high - earliest + 1)).isoformat()}.500Z"} for k in range(150)]
        status, body = {
            "short": (200, json.dumps({"resultats": offers[:3]})),
            "none": (204, None),
            "broken": (200, '{"resultats": [{"id"'),
            "failed": (500, None),
            "full": (206, json.dumps({"resultats": offers})),
            "no list": (200, "{}"),
        }[kind]
        pages += [(search, search, key, at(low), at(high), 0, at(0), status, body)] * r.randint(1, 2)
        window = set(range(low, high + 1))
        seen = set() if kind in ("broken", "failed") else set(range(earliest + 1, high + 1)) if kind == "full" else window
        searched.setdefault(key, set()).update(window)
        covered.setdefault(key, set()).update(seen)
        if kind == "full":
            capped.setdefault(key, []).append((window, len(seen)))
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/backfill_pages.parquet")

    expected = set()
    for key in searched:
        left = sorted(searched[key] - covered[key])
        for _, run in groupby(enumerate(left), lambda x: x[1] - x[0]):
            gap = [second for _, second in run]
            filled = [n for window, n in capped.get(key, []) if window & set(gap)]
            size = max(min(filled) // 2, 1) if filled else len(gap)
            while gap:
                piece, gap = gap[-size:], gap[:-size]
                expected.add((key, at(piece[0]), at(piece[-1])))
    found = [tuple(row) for row in backfill.windows_left(spark, str(tmp_path)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 20
