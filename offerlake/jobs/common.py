"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlake.plans.build import ModelBuild
from offerlake.plans.models import DEFAULT_AS_OF
from offerlake.session import configure, scratch_dir
from offerlake.streaming.versioned import VersionedTable


def parse_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    """Accept a datetime or ISO text such as ``2025-07-01T08:00:00Z`` (UTC)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None) if as_of.tzinfo is None else as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    parsed = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def model_build(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    materialize: bool = False,
    work_dir: str | None = None,
    dimensions: bool = True,
) -> ModelBuild:
    """A build over the tables in ``root``.

    With ``materialize`` the staged offers and the dimensions are written once
    (under ``work_dir`` or a new shared scratch folder) so that jobs reading
    several models shuffle the history only once (``dimensions=False`` skips
    the dimensions for jobs that do not join them).  The mart and metric are not
    written: checks read one to three of their columns, which costs less than
    writing all of them.
    """
    configure(spark)
    build = ModelBuild.from_root(spark, root, parse_as_of(as_of))
    if materialize:
        base = work_dir or scratch_dir(spark, "build")
        build.materialize_staging(f"{base}/stg_offers")
        if dimensions:
            build.materialize_dimensions(f"{base}/dimensions")
    return build


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the newest version of the table at ``path`` and return what was written."""
    return VersionedTable(df.sparkSession, path).write(df)
