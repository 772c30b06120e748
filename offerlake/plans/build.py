"""One model build: every model from one history, one postal lookup and one ``as_of``.

Models are built lazily on first access and then reused, so a job that needs
the mart and three dimensions plans the staging shuffle once; identical
exchanges inside one plan are reused by Spark as well.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from offerlake.plans import models
from offerlake.sources import tables


class ModelBuild:
    """The eleven models over given raw inputs.

    ``history`` and ``postal_raw`` are DataFrames of the raw offer history and
    the raw postal lookup.  Use :meth:`from_root` to read them from a folder of
    Parquet tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        history: DataFrame,
        postal_raw: DataFrame | None,
        as_of: dt.datetime = models.DEFAULT_AS_OF,
    ) -> None:
        self.spark = spark
        self.history = history
        self.postal_raw = postal_raw
        self.as_of = as_of

    @classmethod
    def from_root(
        cls, spark: SparkSession, root: str, as_of: dt.datetime = models.DEFAULT_AS_OF
    ) -> "ModelBuild":
        return cls(spark, tables.offer_history(spark, root), tables.postal_codes(spark, root), as_of)

    @cached_property
    def stg_offers(self) -> DataFrame:
        return models.stage_offers(self.history)

    @cached_property
    def stg_postal_codes(self) -> DataFrame:
        if self.postal_raw is None:
            raise ValueError("this build has no postal lookup")
        return models.stage_postal_codes(self.postal_raw)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return models.dates_dim(self.spark, as_of=self.as_of)

    @cached_property
    def dim_qualifications(self) -> DataFrame:
        return models.qualifications_dim(self.stg_offers)

    @cached_property
    def dim_sectors(self) -> DataFrame:
        return models.sectors_dim(self.stg_offers)

    @cached_property
    def dim_locations(self) -> DataFrame:
        return models.locations_dim(self.stg_offers, self.stg_postal_codes)

    @cached_property
    def dim_skills(self) -> DataFrame:
        return models.skills_dim(self.stg_offers)

    @cached_property
    def dim_formations(self) -> DataFrame:
        return models.formations_dim(self.stg_offers)

    @cached_property
    def fct_offers(self) -> DataFrame:
        return models.offers_fact(self.stg_offers)

    @cached_property
    def matched_mart(self) -> DataFrame:
        """The mart with the match flags of its star join, for the relationship checks."""
        return models.matched_offers_mart(
            self.fct_offers, self.dim_qualifications, self.dim_locations, self.dim_sectors, self.as_of
        )

    @cached_property
    def mart_offers(self) -> DataFrame:
        return self.matched_mart.select(*models.MART_COLUMNS)

    @cached_property
    def metric_region_daily(self) -> DataFrame:
        return models.region_daily_metric(self.stg_postal_codes, self.mart_offers, self.as_of)

    def materialize_staging(self, path: str) -> DataFrame:
        """Write ``stg_offers`` once as Parquet to the new folder ``path`` and build everything from it.

        Every model downstream of staging then scans this table with its own
        column pruning instead of repeating the latest-version shuffle over the
        whole history once per dimension.
        """
        self.stg_offers.write.parquet(path)
        staged = self.spark.read.parquet(path)
        for name in (*MODEL_NAMES, "matched_mart"):
            self.__dict__.pop(name, None)
        self.__dict__["stg_offers"] = staged
        return staged

    def materialize(self, names: tuple[str, ...], path: str) -> None:
        """Write the named models once as Parquet under ``path`` and use the written tables.

        Models downstream of them are rebuilt on the written tables on next use.
        """
        for name in names:
            self.model(name).write.parquet(f"{path}/{name}")
        position = max(MODEL_NAMES.index(n) for n in names)
        for name in (*MODEL_NAMES[position + 1:], "matched_mart"):
            self.__dict__.pop(name, None)
        for name in names:
            self.__dict__[name] = self.spark.read.parquet(f"{path}/{name}")

    def materialize_dimensions(self, path: str) -> None:
        """Write the postal lookup and the dimensions once, small Parquet tables under ``path``.

        Besides sharing them between the mart, the metric and the checks, this
        gives the planner their measured file size: a dimension under the
        broadcast threshold is broadcast from the start, a larger one falls
        back to a sort-merge join.
        """
        self.materialize(DIMENSION_NAMES, path)

    def model(self, name: str) -> DataFrame:
        """A model by its published name."""
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)


MODEL_NAMES = (
    "stg_offers",
    "stg_postal_codes",
    "dim_dates",
    "dim_qualifications",
    "dim_sectors",
    "dim_locations",
    "dim_skills",
    "dim_formations",
    "fct_offers",
    "mart_offers",
    "metric_region_daily",
)

DIMENSION_NAMES = (
    "stg_postal_codes",
    "dim_qualifications",
    "dim_sectors",
    "dim_locations",
)
