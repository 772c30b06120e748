"""Invariants: order and partitioning do not matter, replays change nothing, the metric adds up."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from offerlake.jobs import ingest
from offerlake.plans import models
from offerlake.plans.build import ModelBuild
from offerlake.sources import tables
from offerlake.sources.history_store import HistoryStore
from tests.conftest import rows_of, same_rows


def test_input_order_and_partitioning_do_not_matter(spark, odd_untied):
    """Versions tied on every ordering key are interchangeable, so the untied odd copy is used."""
    history = tables.offer_history(spark, odd_untied)
    postal = tables.postal_codes(spark, odd_untied)
    reference = ModelBuild(spark, history.coalesce(1), postal.coalesce(1))
    shuffled = ModelBuild(
        spark,
        history.repartition(7).orderBy(F.rand(seed=3)),
        postal.repartition(5).orderBy(F.rand(seed=5)),
    )
    for name in ("stg_offers", "dim_skills", "dim_formations", "stg_postal_codes", "mart_offers"):
        same_rows(rows_of(shuffled.model(name)), rows_of(reference.model(name)))


def test_replaying_a_run_leaves_the_current_state_unchanged(spark, small):
    work = tempfile.mkdtemp(prefix="replay-once-")
    pages, keys = tables.result_pages(spark, small), tables.search_keys(spark, small)
    store = HistoryStore(spark, f"{work}/history", base=tables.table_path(small, tables.OFFER_HISTORY))
    first = ingest.run_order(pages)[0]
    ingest.load_run(store, pages, keys, first)
    once = rows_of(models.stage_offers(store.read()))
    # The same rows appended again as another batch: every version is already there.
    store.append(999, store.read(with_batch=True).where(F.col("batch") == first).drop("batch"))
    same_rows(rows_of(models.stage_offers(store.read())), once)


def test_metric_is_the_grid_and_adds_up(spark, small):
    build = ModelBuild.from_root(spark, small)
    metric = build.metric_region_daily
    regions = build.stg_postal_codes.where("region_name IS NOT NULL").select("region_name").distinct().count()
    days = (models.DEFAULT_AS_OF.date() - models.CALENDAR_START).days + 1
    assert metric.count() == regions * days
    counted = build.mart_offers.where(
        F.col("region_name").isNotNull()
        & (F.to_date("created_at") >= F.lit(models.CALENDAR_START))
        & (F.to_date("created_at") <= F.lit(dt.date(2025, 7, 1)))
    ).count()
    assert metric.agg(F.sum("nb_offers")).first()[0] == counted
