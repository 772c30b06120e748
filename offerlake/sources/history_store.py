"""A day-partitioned offer history that grows by atomic batches.

Layout under ``root``::

    batch=<id>/attempt=<name>/date_creation=<day>/part-*.parquet   the rows of an appended batch
    _commits/part-*.json                                           written after the batch's data

A batch is visible only once its commit record exists, and the record names
the attempt that wrote it.  A write that fails half-way leaves nothing readers
can see, and re-running the batch writes a new attempt (no loss, no double
rows); nothing is ever replaced or removed.  An optional read-only base table (the history loaded before this store existed)
is read together with the committed batches.

Batches may add fields or miss some; reads merge the schemas and fill NULLs.
A batch that changes the type of an existing field is rejected before writing.

Many batches can be written together; each then gets its own commit record, in their order.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offerlake import schemas
from offerlake.sources.tables import history_exists, paths_match, write_text

BATCH_COLUMN = "batch"
ATTEMPT_COLUMN = "attempt"
COMMIT_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class TypeChangeError(ValueError):
    """A batch would change the type of a field the history already has."""


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def batch_path(self, batch: int) -> str:
        return f"{self.root}/{BATCH_COLUMN}={batch}"

    def commits(self) -> DataFrame | None:
        """Committed batches: (batch, attempt, rows, last_creation, committed_at), or None before the first."""
        if not history_exists(self.spark, self.commits_path):
            return None
        return (
            self.spark.read.schema(
                "batch long, attempt string, rows long, last_creation timestamp, committed_at timestamp"
            ).json(self.commits_path)
        )

    def committed_batches(self) -> list[int]:
        """Ids of committed batches (one small record per batch)."""
        commits = self.commits()
        if commits is None:
            return []
        return sorted(r.batch for r in commits.select("batch").distinct().collect())

    def batches(self, *only: int) -> DataFrame | None:
        """Rows of every committed batch, or of ``only`` some; None if they have none."""
        commits = self.commits()
        if commits is None:
            return None
        if only:
            commits = commits.where(F.col("batch").isin(*only))
        commits = commits.where("rows > 0")
        written_by = commits.groupBy("batch").agg(F.max("attempt").alias("attempt")).collect()
        if not written_by:
            return None
        paths = [f"{self.batch_path(r.batch)}/{ATTEMPT_COLUMN}={r.attempt}" for r in written_by]
        return (
            self.spark.read.option("mergeSchema", "true")
            .option("basePath", self.root)
            .parquet(*paths)
            .drop(ATTEMPT_COLUMN)
        )

    def read(self, with_batch: bool = False) -> DataFrame | None:
        """The base table plus every committed batch; None while both are empty."""
        parts = []
        if self.base is not None and history_exists(self.spark, self.base):
            base = self.spark.read.option("mergeSchema", "true").parquet(self.base)
            if with_batch:
                base = base.withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
            parts.append(base)
        batches = self.batches()
        if batches is not None:
            parts.append(batches if with_batch else batches.drop(BATCH_COLUMN))
        if not parts:
            return None
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part, allowMissingColumns=True)
        return result

    def last_creation(self):
        """Newest parsed ``dateCreation`` over base and batches, or None for an empty history.

        Batches carry their own mark in the commit record, so only the base
        table is scanned (one column).
        """
        from offerlake.functions import parse_instant

        marks = []
        if self.base is not None and history_exists(self.spark, self.base):
            if not hasattr(self, "_base_mark"):
                # The base table is read-only: scan its one column once per store.
                row = self.spark.read.parquet(self.base).agg(F.max(parse_instant("dateCreation"))).first()
                self._base_mark = row[0]
            marks.append(self._base_mark)
        commits = self.commits()
        if commits is not None:
            marks.append(commits.agg(F.max("last_creation")).first()[0])
        marks = [m for m in marks if m is not None]
        return max(marks) if marks else None

    def check_types(self, batch: DataFrame) -> None:
        current = self.read()
        if current is None:
            return
        conflicts = schemas.type_conflicts(current.schema, batch.schema)
        if conflicts:
            raise TypeChangeError("batch changes field types: " + "; ".join(conflicts))

    def append(self, batch_id: int, rows: DataFrame, before_commit: Callable[[], None] | None = None) -> int:
        """Write ``rows`` as batch ``batch_id`` and commit it; returns the row count.

        A batch already committed is left as it is (the call is idempotent).  ``before_commit``
        is called once the rows are written; if it raises, the batch stays invisible.
        Rows are rebalanced on the partition column so that a busy day is split
        across several writers and quiet days are merged.
        """
        from offerlake.functions import parse_instant

        if batch_id in self.committed_batches():
            return -1
        self.check_types(rows)
        attempt = f"a{uuid.uuid4().hex[:12]}"
        path = f"{self.batch_path(batch_id)}/{ATTEMPT_COLUMN}={attempt}"
        rows.hint("rebalance", schemas.PARTITION_COLUMN).write.partitionBy(schemas.PARTITION_COLUMN).parquet(path)
        if before_commit:
            before_commit()
        written = self.spark.read.parquet(path)
        summary = written.agg(
            F.lit(batch_id).cast("long").alias("batch"),
            F.lit(attempt).alias("attempt"),
            F.count(F.lit(1)).alias("rows"),
            F.max(parse_instant("dateCreation")).alias("last_creation"),
            F.current_timestamp().alias("committed_at"),
        )
        summary.coalesce(1).write.mode("append").json(self.commits_path)
        return summary.first()["rows"]

    def append_all(self, batches: Iterable[int], rows: DataFrame, checks: list[Column], check: Callable[[Row], None]) -> None:
        """Write ``rows``, which name their batch in a column, and commit ``batches`` one after the other.

        ``check`` gets a batch's ``checks`` (aggregates over its rows) before the batch is committed.
        If it raises, that batch and those behind it stay invisible.  A batch without rows is
        committed as well.
        """
        from offerlake.functions import parse_instant

        committed = set(self.committed_batches())
        self.check_types(rows.drop(BATCH_COLUMN))
        attempt = f"a{uuid.uuid4().hex[:12]}"
        folders = [BATCH_COLUMN, ATTEMPT_COLUMN, schemas.PARTITION_COLUMN]
        staged = rows.withColumn(ATTEMPT_COLUMN, F.lit(attempt)).hint("rebalance", BATCH_COLUMN, schemas.PARTITION_COLUMN)
        staged.write.mode("append").partitionBy(*folders).parquet(self.root)
        summaries = {}
        written = f"{self.root}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}={attempt}"
        if paths_match(self.spark, written):
            stored = self.spark.read.schema(staged.schema).option("basePath", self.root).parquet(written)
            last = F.date_format(F.max(parse_instant("dateCreation")), COMMIT_INSTANT)
            per_batch = stored.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows"), last.alias("last_creation"), *checks)
            summaries = {r[BATCH_COLUMN]: r for r in per_batch.collect()}
        for batch in batches:
            if batch in committed:
                continue
            record = {"batch": batch, "attempt": attempt, "rows": 0, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
            if summary := summaries.get(batch):
                check(summary)
                record |= {"rows": summary["rows"], "last_creation": summary.last_creation}
            write_text(self.spark, f"{self.commits_path}/{batch}-{attempt}.json", json.dumps(record))
