"""Rewriting a partitioned history without exact repeats."""

from __future__ import annotations

import datetime as dt
import tempfile

from offerlake.jobs import maintenance
from offerlake.jobs.maintenance import partitions_with_repeats, rewrite_history, with_rewritten


def test_only_partitions_with_repeats_are_rewritten(spark):
    rows = [
        ("A", "2024-01-01T10:00:00Z", [("S1", "SQL")], dt.date(2024, 1, 1)),
        ("A", "2024-01-01T10:00:00Z", [("S1", "SQL")], dt.date(2024, 1, 1)),
        ("A", "2024-01-01T10:00:00Z", [("S1", "sql")], dt.date(2024, 1, 1)),
        ("B", "2024-01-02T10:00:00Z", None, dt.date(2024, 1, 2)),
        ("C", "2024-01-02T11:00:00Z", [], dt.date(2024, 1, 2)),
    ]
    df = spark.createDataFrame(
        rows, "id string, dateCreation string, competences array<struct<code:string,libelle:string>>, date_creation date"
    )
    folder = tempfile.mkdtemp(prefix="rewrite-")
    df.write.partitionBy("date_creation").parquet(f"{folder}/history")
    history = spark.read.parquet(f"{folder}/history")

    affected = partitions_with_repeats(history)
    rewrite_history(history, f"{folder}/rewritten", affected)

    assert [r.date_creation for r in affected.collect()] == [dt.date(2024, 1, 1)]
    assert spark.read.parquet(f"{folder}/history").count() == 5
    written = spark.read.parquet(f"{folder}/rewritten")
    assert [r.id for r in written.collect()] == ["A", "A"]
    after = with_rewritten(history, f"{folder}/rewritten")
    assert sorted(r.id for r in after.collect()) == ["A", "A", "B", "C"]
    assert after.schema == history.schema
    untouched = [f for f in after.inputFiles() if "date_creation=2024-01-02" in f]
    assert untouched and all("/history/" in f for f in untouched)


def test_whole_rows_are_shuffled_once(spark, tmp_path, monkeypatch):
    """A day in several parts: repeats still meet, and the plan deals whole rows a single time."""
    monkeypatch.setattr(maintenance, "PART_ROWS", 10)
    day = dt.date(2024, 1, 1)
    rows = [(f"id{k % 60}", None, None, "75", [f"text {k % 60}"], day) for k in range(100)]
    fields = "id string, dateCreation string, dateActualisation string, departement_recherche string, texts array<string>, date_creation date"
    spark.createDataFrame(rows, fields).write.parquet(f"{tmp_path}/offer_history.parquet")
    found = maintenance.rewrite_without_repeats(spark, str(tmp_path), f"{tmp_path}/rewritten")
    assert {r.id: r.copies for r in found.collect()} == {f"id{k}": 2 if k < 40 else 1 for k in range(60)}
    assert found.count() == 60
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
