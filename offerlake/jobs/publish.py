"""Checked publishing: build every model, check a candidate copy, then publish mart and metric.

Staging, dimensions and fact are exposed as session views; mart and metric
are written once, as candidates that readers do not see yet.  That write also
counts the rows that violate a check; only uniqueness needs another pass.  The
candidates become the tables' new versions when no check of severity ``error`` fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlake.jobs.common import parse_as_of, publish
from offerlake.jobs.ingest import load_run, run_order
from offerlake.plans import named_models, quality
from offerlake.plans.build import ModelBuild
from offerlake.session import configure, scratch_dir
from offerlake.sources import tables
from offerlake.sources.history_store import HistoryStore
from offerlake.streaming.versioned import VersionedTable

VIEW_MODELS = (
    "stg_offers", "stg_postal_codes", "dim_dates", "dim_qualifications", "dim_sectors",
    "dim_locations", "dim_skills", "dim_formations", "fct_offers",
)
PUBLISHED_MODELS = ("mart_offers", "metric_region_daily")


def check_and_publish(
    build: ModelBuild,
    target: str,
    severities: dict[tuple[str, str, str], str] | None = None,
) -> tuple[DataFrame, bool]:
    """Candidate write, checks, conditional publish; returns (check report, published)."""
    for name in VIEW_MODELS:
        build.model(name).createOrReplaceTempView(name)
    checks = quality.with_severities(quality.DECLARED_CHECKS, severities)
    published = {name: VersionedTable(build.spark, f"{target}/{name}") for name in PUBLISHED_MODELS}
    candidates, counted = {}, {}
    for name, table in published.items():
        read_once = quality.CountedRows(build, name, checks)
        candidates[name] = table.stage(read_once.rows)
        counted |= read_once.failures
        build.__dict__[name] = table.staged(candidates[name])
    report = publish(quality.suite_report(build, checks, counted), f"{target}/check_report")
    blocked = report.where("severity = 'error' AND failures > 0").limit(1).count() > 0
    if not blocked:
        for name, table in published.items():
            table.commit(candidates[name])
    return report, not blocked


def build_and_publish(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    severities: dict[tuple[str, str, str], str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rebuild every model from the history and postal lookup, check, publish; return the check report."""
    configure(spark)
    work = scratch_dir(spark, "build")
    build = ModelBuild.from_root(spark, root, parse_as_of(as_of))
    build.materialize_staging(f"{work}/stg_offers")
    build.materialize_dimensions(f"{work}/dimensions")
    report, _ = check_and_publish(build, target or f"{work}/published", severities)
    return report


def publish_named_models(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    database: str | None = None,
    target: str | None = None,
    buckets: int = 8,
) -> DataFrame:
    """Publish all eleven models under their names in the catalog; return one row per model found there.

    Mart and metric are built once and stored as tables (the mart in ``buckets`` by offer id: size
    them to 128-256 MB each); the other models become views over the tables in ``root``.
    ``database`` is the session's current one by default.  The tables' files go to new folders under
    ``target``; name a lasting one, as the default lies in the shared working folder.
    """
    configure(spark)
    work = scratch_dir(spark, "named")
    target = target or f"{work}/published"
    instant = parse_as_of(as_of)
    database = database or spark.catalog.currentDatabase()
    build = ModelBuild.from_root(spark, root, instant)
    build.materialize_staging(f"{work}/stg_offers")
    build.materialize_dimensions(f"{work}/dimensions")
    named_models.publish_table(
        build.mart_offers, "mart_offers", database, f"{target}/mart_offers", key="job_offer_id", buckets=buckets
    )
    build.__dict__["mart_offers"] = spark.table(f"{database}.mart_offers")
    named_models.publish_table(build.metric_region_daily, "metric_region_daily", database, f"{target}/metric_region_daily")
    history, postal = (tables.table_path(root, name) for name in (tables.OFFER_HISTORY, tables.POSTAL_CODES))
    named_models.publish_views(spark, named_models.view_definitions(history, postal, database, instant), database)
    return named_models.published_models(spark, database)


def daily_refresh(
    spark: SparkSession,
    root: str,
    run_id: int | None = None,
    as_of: dt.datetime | str | None = None,
    work: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the newest landed run, rebuild, check and publish; return the published metric.

    Rerunning with the same ``work`` folder finds the run already committed
    and neither loses nor doubles its rows.
    """
    configure(spark)
    work = work or scratch_dir(spark, "daily")
    pages, keys = tables.result_pages(spark, root), tables.search_keys(spark, root)
    run_id = run_order(pages)[-1] if run_id is None else run_id
    store = HistoryStore(spark, f"{work}/history", base=tables.table_path(root, tables.OFFER_HISTORY))
    load_run(store, pages, keys, run_id)
    build = ModelBuild(spark, store.read(), tables.postal_codes(spark, root), parse_as_of(as_of))
    models = scratch_dir(spark, "build")
    build.materialize_staging(f"{models}/stg_offers")
    build.materialize_dimensions(f"{models}/dimensions")
    check_and_publish(build, target or f"{work}/published")
    return build.metric_region_daily
