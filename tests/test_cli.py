"""The command-line entry point."""

from __future__ import annotations

import tempfile

from offerlake.__main__ import run


def test_job_writes_its_result(spark, small):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    run(["reports.top_sectors", "--root", small, "--param", "k=3", "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]
