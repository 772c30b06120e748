"""A table written as numbered versions, so readers never see one being replaced.

Each version gets a new folder, named in a commit record that is written after it; readers take
the highest committed version.  A write that is run again after a failure makes a folder of its
own, so nothing is ever replaced or removed, and a restarted stream converges to the same content.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources.tables import path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/_versions"

    def _last(self, condition: str = "true"):
        """(version, folder) of the highest committed version that meets ``condition``, or None."""
        if not path_exists(self.spark, self.commits):
            return None
        commits = self.spark.read.schema("version long, folder string").json(self.commits)
        return commits.where(condition).agg(F.max(F.struct("version", "folder"))).first()[0]

    def latest_version(self, before: int | None = None) -> int | None:
        """Highest committed version (below ``before`` when given), or None."""
        last = self._last("true" if before is None else f"version < {before}")
        return last.version if last else None

    def versions(self) -> list[int]:
        """Every committed version."""
        if not path_exists(self.spark, self.commits):
            return []
        commits = self.spark.read.schema("version long, folder string").json(self.commits)
        return sorted(r.version for r in commits.select("version").distinct().collect())

    def log(self, without: Collection[int] = ()) -> DataFrame | None:
        """Rows of all versions (but ``without``) together, with their ``version``; None if there are none.

        For tables whose versions hold changes instead of whole contents.
        """
        if not path_exists(self.spark, self.commits):
            return None
        commits = self.spark.read.schema("version long, folder string").json(self.commits)
        last = commits.groupBy("version").agg(F.max("folder").alias("folder")).collect()
        folders = defaultdict(list)
        for r in last:
            if r.version not in without:
                folders[r.folder].append(r.version)
        parts = []
        for folder, versions in folders.items():
            rows = self.staged(folder)
            if "version" in rows.columns:
                parts.append(rows.where(F.col("version").isin(versions)))
            else:
                parts.append(rows.withColumn("version", F.lit(versions[0]).cast("long")))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, which no reader sees before it is committed; returns its name."""
        folder = f"v-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def staged(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def commit(self, folder: str, version: int | Collection[int] | None = None) -> DataFrame:
        """Make a staged folder a version, by default the one after the latest; returns its rows.

        A folder may also hold several versions of a log, whose rows then name theirs in ``version``.
        They are committed together.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        versions = [version] if isinstance(version, int) else version
        record = self.spark.range(1).select(F.explode(F.lit(list(versions)).cast("array<long>")).alias("version"), F.lit(folder).alias("folder"))
        record.coalesce(1).write.mode("append").json(self.commits)
        return self.staged(folder)

    def write(self, df: DataFrame, version: int | Collection[int] | None = None) -> DataFrame:
        """Write and commit ``df``; returns what was written."""
        return self.commit(self.stage(df), version)

    def read(self, version: int | None = None) -> DataFrame | None:
        last = self._last("true" if version is None else f"version = {version}")
        return self.spark.read.parquet(f"{self.root}/{last.folder}") if last else None
