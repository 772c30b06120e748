"""The day-partitioned history store: atomic batches, idempotent reruns, schema rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offerlake.sources.history_store import HistoryStore, TypeChangeError


def _rows(spark, ids, extra=None):
    data = [(i, f"2025-06-0{n % 9 + 1}T10:00:00Z", "75", dt.date(2025, 6, n % 9 + 1)) for n, i in enumerate(ids)]
    df = spark.createDataFrame(data, "id string, dateCreation string, departement_recherche string, date_creation date")
    for name, value in (extra or {}).items():
        df = df.withColumn(name, value)
    return df


@pytest.fixture()
def store(spark):
    return HistoryStore(spark, tempfile.mkdtemp(prefix="store-") + "/history")


def test_append_is_idempotent(spark, store):
    assert store.append(1, _rows(spark, ["A", "B"])) == 2
    assert store.append(1, _rows(spark, ["A", "B"])) == -1
    assert store.read().count() == 2
    assert store.committed_batches() == [1]


def test_uncommitted_batch_is_invisible(spark, store):
    store.append(1, _rows(spark, ["A"]))
    # A batch whose data landed but whose commit record was never written.
    _rows(spark, ["X", "Y"]).write.partitionBy("date_creation").parquet(store.batch_path(2))
    assert sorted(r.id for r in store.read().collect()) == ["A"]
    assert store.append(2, _rows(spark, ["C"])) == 1
    assert sorted(r.id for r in store.read().collect()) == ["A", "C"]


def test_new_and_missing_fields_stay_readable(spark, store):
    store.append(1, _rows(spark, ["A"], {"romeCode": F.lit("A1")}))
    store.append(2, _rows(spark, ["B"], {"contexteTravail": F.struct(F.lit("jour").alias("horaires"))}))
    rows = {r.id: r for r in store.read().collect()}
    assert rows["A"].romeCode == "A1" and rows["A"].contexteTravail is None
    assert rows["B"].romeCode is None and rows["B"].contexteTravail.horaires == "jour"


def test_type_change_is_rejected(spark, store):
    store.append(1, _rows(spark, ["A"], {"nombrePostes": F.lit(1).cast("long")}))
    with pytest.raises(TypeChangeError):
        store.append(2, _rows(spark, ["B"], {"nombrePostes": F.lit("one")}))
    assert store.committed_batches() == [1]


def test_last_creation_uses_base_and_commits(spark, store, small):
    based = HistoryStore(spark, store.root, base=os.path.join(small, "offer_history.parquet"))
    base_mark = based.last_creation()
    based.append(7, _rows(spark, ["Z"]).withColumn("dateCreation", F.lit("2031-01-01T00:00:00.500Z")))
    assert based.last_creation() == dt.datetime(2031, 1, 1, 0, 0, 0, 500000)
    assert base_mark < based.last_creation()
