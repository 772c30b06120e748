"""The daily regional offer count, brought up to date run by run.

Each applied run is one version of three small logs under the job's folder: the offer versions that
it made current, its changes to the cube, and the counts that it changed.  The last one is written
last and marks the run as applied, so a job that stopped in between applies the run again.  Runs that
wait together are written together, so that the number of runs hardly matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.jobs.common import parse_as_of
from offerlake.jobs.ingest import groups_of_runs, load_runs, run_order
from offerlake.plans import increments
from offerlake.plans.models import calendar_end, dense_region_days, stage_postal_codes
from offerlake.session import configure, scratch_dir
from offerlake.sources import tables
from offerlake.sources.history_store import BATCH_COLUMN, HistoryStore, TypeChangeError
from offerlake.streaming.versioned import VersionedTable

# The history before the first run.
BASE = -1


class RunningMetric:
    def __init__(self, spark: SparkSession, root: str, work: str, as_of: dt.datetime | str | None = None) -> None:
        self.as_of = parse_as_of(as_of)
        self.last = calendar_end(self.as_of)
        self.keys = tables.search_keys(spark, root)
        self.postal = stage_postal_codes(tables.postal_codes(spark, root))
        self.store = HistoryStore(spark, f"{work}/history", base=tables.table_path(root, tables.OFFER_HISTORY))
        self.versions, self.cube, self.counts = (VersionedTable(spark, f"{work}/{name}") for name in ("versions", "cube", "counts"))
        self.rejected: set[int] = set()
        if BASE not in self.counts.versions():
            self._apply(tables.offer_history(spark, root).withColumn(BATCH_COLUMN, F.lit(BASE)), [BASE])

    def _apply(self, rows: DataFrame, runs: list[int]) -> None:
        """Bring versions, cube and counts up to date with the history rows of ``runs``, which name their ``batch``."""
        order = F.broadcast(self.store.spark.createDataFrame(list(enumerate(runs)), "step int, version long"))

        def log(table: VersionedTable, changes: DataFrame) -> DataFrame:
            return table.write(changes.join(order, "step").drop("step"), runs).join(order, "version").drop("version")

        stepped = rows.join(order.withColumnRenamed("version", BATCH_COLUMN), BATCH_COLUMN)
        replaced = log(self.versions, increments.replacements(increments.best_versions(stepped), self.versions.log(without=runs)))
        changes = log(self.cube, increments.cube_changes(replaced, self.postal, self.last))
        counts = increments.count_changes(self.cube.log(without=runs), changes)
        self.counts.write(counts.join(order, "step").drop("step"), runs)

    def applied_runs(self) -> set[int]:
        return set(self.counts.versions()) - {BASE}

    def apply_run(self, pages: DataFrame, run: int) -> None:
        """Load a run through its gate and creation window, and count it; a rejected run changes nothing."""
        self.apply_runs(pages, [run])

    def apply_runs(self, pages: DataFrame, runs: list[int]) -> None:
        """Apply ``runs`` in this order.  If one of them cannot be loaded, those before it are applied."""
        for group in groups_of_runs(runs):
            try:
                load_runs(self.store, pages, self.keys, group)
            except TypeChangeError:
                self._apply_loaded(group)
                raise
            self._apply_loaded(group)

    def _apply_loaded(self, runs: list[int]) -> None:
        committed = set(self.store.committed_batches())
        loaded = [run for run in runs if run in committed]
        self.rejected |= set(runs) - committed
        if not loaded:
            return
        rows = self.store.batches(*loaded)
        if rows is None:
            rows = self.store.read(with_batch=True).limit(0)
        self._apply(rows, loaded)

    def changes(self) -> DataFrame:
        """(``run_id``, ``date``, ``region_name``, ``before``, ``after``) of every applied run."""
        log = self.counts.log().where(F.col("version") != BASE)
        return log.select(F.col("version").alias("run_id"), "date", "region_name", "before", "after")

    def metric(self) -> DataFrame:
        """The gap-free metric as of the last applied run."""
        counts = self.counts.log().groupBy("date", "region_name").agg(F.sum(F.col("after") - F.col("before")).alias("nb_offers"))
        return dense_region_days(self.postal, counts, self.as_of)


def run_changes(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None, work: str | None = None) -> DataFrame:
    """What each landed run changes in the daily regional counts, past days included.

    Rerunning with the same ``work`` folder goes on at the first run not yet applied.
    """
    configure(spark)
    running = RunningMetric(spark, root, work or scratch_dir(spark, "running-metric"), as_of)
    pages = tables.result_pages(spark, root)
    applied = running.applied_runs()
    running.apply_runs(pages, [run for run in run_order(pages) if run not in applied])
    return running.changes()
