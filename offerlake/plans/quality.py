"""Declarative data checks over the models.

A check names a model and a column and returns the violating rows; it passes
when there are none.  Summaries are single aggregates per model (all not-null
counts of a model in one pass), and the suite unions them into one report
with a severity and a status per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from offerlake.functions import hours_between, parse_instant
from offerlake.plans.build import ModelBuild
from offerlake.plans.models import MART_COLUMNS, MART_PARENTS, as_of_literal, match_flag

WARN = "warn"
ERROR = "error"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    severity: str = WARN
    parent: tuple[str, str] | None = None
    predicate: str | None = None
    values: tuple[str, ...] = field(default=())


def _not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in columns]


# The declared checks of the published models: 25 not-null, 7 unique,
# 3 relationships and 1 expression.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _not_null("stg_offers", "job_offer_id", "created_at", "rome_code", "contract_type_code")
    + _not_null("stg_postal_codes", "postal_code", "department_code", "region_name")
    + _not_null("dim_dates", "timestamp_date")
    + _not_null("dim_qualifications", "qualification_id", "qualification_label")
    + _not_null("dim_sectors", "naf_id", "sector_code")
    + _not_null("dim_locations", "postal_code", "region_name")
    + _not_null("dim_skills", "skill_id")
    + _not_null("dim_formations", "formation_id")
    + _not_null("fct_offers", "job_offer_id", "created_at", "rome_code")
    + _not_null("mart_offers", "job_offer_id", "created_at")
    + _not_null("metric_region_daily", "region_name", "year", "month", "nb_offers")
    + [
        Check("stg_offers", "job_offer_id", "unique"),
        Check("dim_dates", "timestamp_date", "unique"),
        Check("dim_qualifications", "qualification_id", "unique"),
        Check("dim_skills", "skill_id", "unique"),
        Check("dim_formations", "formation_id", "unique"),
        Check("fct_offers", "job_offer_id", "unique"),
        Check("mart_offers", "job_offer_id", "unique"),
        Check("mart_offers", "qualification_id", "relationships", parent=("dim_qualifications", "qualification_id")),
        Check("mart_offers", "postal_code", "relationships", parent=("dim_locations", "postal_code")),
        Check("mart_offers", "naf_id", "relationships", parent=("dim_sectors", "naf_id")),
        Check("metric_region_daily", "nb_offers", "expression", predicate="nb_offers >= 0"),
    ]
)


def with_severities(checks: Iterable[Check], severities: dict[tuple[str, str, str], str] | None) -> list[Check]:
    """Override severities by (model, column, check); the rest keep theirs."""
    severities = severities or {}
    return [
        Check(c.model, c.column, c.check, severities.get((c.model, c.column, c.check), c.severity), c.parent, c.predicate, c.values)
        for c in checks
    ]


def as_text(col: Column) -> Column:
    """Values rendered as text; timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    return col.cast("string")


# Violations ------------------------------------------------------------------


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column, failures): NULL rows per column, all columns in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(columns)]
    return counts.select(F.lit(model).alias("model"), F.inline(F.array(*pairs))).select(
        "model", "column", F.col("failures").cast("long")
    )


def repeated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """(model, column, value, occurrences) for non-NULL values in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(as_text(F.col(column)).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column"), "value", "occurrences")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (the parent is reduced to distinct keys)."""
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("__key")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, child[column] == keys["__key"], "left_anti")


def expression_failures(df: DataFrame, predicate: str) -> Column:
    """Count of rows where ``predicate`` is false (NULL passes)."""
    return F.count_if(~F.coalesce(F.expr(predicate), F.lit(True)))


def outside_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """(column, value, occurrences) for non-NULL values outside ``accepted``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(column).alias("column"), "value", "occurrences")
    )


# Summaries -------------------------------------------------------------------


def _by_row(c: Check) -> bool:
    """Whether each row alone shows if it violates the check."""
    joined = c.check == "relationships" and c.model == "mart_offers" and MART_PARENTS.get(c.column) == c.parent
    return joined or c.check in ("not_null", "expression")


def violates(c: Check) -> Column:
    """Whether a row violates a check that rows show alone; relationships read the star join's match flag."""
    if c.check == "not_null":
        return F.col(c.column).isNull()
    if c.check == "relationships":
        return F.col(c.column).isNotNull() & F.col(match_flag(c.column)).isNull()
    return ~F.coalesce(F.expr(c.predicate), F.lit(True))


def _checked_rows(build: ModelBuild, model: str, checks: Sequence[Check]) -> DataFrame:
    """The model, with match flags if one of the checks needs them."""
    return build.matched_mart if any(c.check == "relationships" for c in checks) else build.model(model)


class CountedRows:
    """A model's rows, whose violations are counted by the action that reads them.

    ``rows`` must be read to the end once, by a write for instance; ``failures`` then holds the counts.
    Put no shuffle behind ``rows``: a lost executor would have its part counted again.
    """

    def __init__(self, build: ModelBuild, model: str, checks: Sequence[Check]) -> None:
        self.checks = [c for c in checks if c.model == model and _by_row(c)]
        self.observation = Observation(f"checks of {model}")
        self.rows = _checked_rows(build, model, self.checks)
        if self.checks:
            counts = [F.count_if(violates(c)).alias(f"f{i}") for i, c in enumerate(self.checks)]
            self.rows = self.rows.observe(self.observation, *counts)
        if model == "mart_offers":
            self.rows = self.rows.select(*MART_COLUMNS)

    @property
    def failures(self) -> dict[Check, int]:
        found = self.observation.get if self.checks else {}
        return {c: found[f"f{i}"] for i, c in enumerate(self.checks)}


def _summary(model: str, column: str, check: str, failures: Column) -> list[Column]:
    return [
        F.lit(model).alias("model"),
        F.lit(column).alias("column"),
        F.lit(check).alias("check"),
        failures.cast("long").alias("failures"),
    ]


def _model_failures(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """(model, column, check, failures) for a model's uniqueness checks and those that rows show alone.

    One pass when the model has no uniqueness check; otherwise the model is
    grouped once by its unique key, with the other counts
    carried as partial sums, and a single global aggregate finishes all of
    its checks together.
    """
    counted = [c for c in checks if _by_row(c)]
    unique = [c for c in checks if c.check == "unique"]

    if unique:
        key = unique[0].column
        grouped = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count_if(violates(c)).alias(f"f{i}") for i, c in enumerate(counted)]
        )
        totals = grouped.agg(
            *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(counted))],
            F.count_if(F.col(key).isNotNull() & (F.col("__rows") > 1)).alias("u"),
        )
        cells = [(c, F.col(f"f{i}")) for i, c in enumerate(counted)] + [(unique[0], F.col("u"))]
    else:
        totals = df.agg(*[F.count_if(violates(c)).alias(f"f{i}") for i, c in enumerate(counted)])
        cells = [(c, F.col(f"f{i}")) for i, c in enumerate(counted)]
    rows = F.array(
        *[
            F.struct(F.lit(c.column).alias("column"), F.lit(c.check).alias("check"), value.cast("long").alias("failures"))
            for c, value in cells
        ]
    )
    result = totals.select(F.lit(model).alias("model"), F.inline(rows))
    for c in unique[1:]:
        repeated = repeated_values(df, c.model, c.column)
        result = result.unionByName(repeated.agg(*_summary(c.model, c.column, "unique", F.count(F.lit(1)))))
    return result


def check_failures(build: ModelBuild, checks: Sequence[Check]) -> DataFrame:
    """(model, column, check, failures) for every check: one or two aggregates per model."""
    parts: list[DataFrame] = []
    per_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.check == "unique" or _by_row(c):
            per_model.setdefault(c.model, []).append(c)
    for model, model_checks in per_model.items():
        parts.append(_model_failures(_checked_rows(build, model, model_checks), model, model_checks))
    for c in checks:
        df = build.model(c.model)
        if c.check == "relationships" and not _by_row(c):
            parent_model, parent_column = c.parent
            bad = orphans(df, c.column, build.model(parent_model), parent_column)
            parts.append(bad.agg(*_summary(c.model, c.column, "relationships", F.count(F.lit(1)))))
        elif c.check == "accepted_values":
            bad = df.where(F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values)))
            parts.append(bad.agg(*_summary(c.model, c.column, "accepted_values", F.count(F.lit(1)))))
    return reduce(DataFrame.unionByName, parts)


def suite_report(
    build: ModelBuild, checks: Sequence[Check] = DECLARED_CHECKS, counted: dict[Check, int] | None = None
) -> DataFrame:
    """(model, column, check, severity, failures, status): status is 'pass' or the severity.

    ``counted`` holds failures that are known already; only the other checks read their models.
    """
    counted = counted or {}
    report = build.spark.createDataFrame(
        [(c.model, c.column, c.check, c.severity, counted.get(c)) for c in checks],
        "model string, column string, check string, severity string, counted long",
    )
    left = [c for c in checks if c not in counted]
    if left:
        report = report.join(check_failures(build, left), on=["model", "column", "check"], how="left")
    else:
        report = report.withColumn("failures", F.col("counted"))
    failures_col = F.coalesce("counted", "failures", F.lit(0)).cast("long")
    return report.select(
        "model",
        "column",
        "check",
        "severity",
        failures_col.alias("failures"),
        F.when(failures_col == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
    )


def freshness(history: DataFrame, as_of: dt.datetime, warn_after_hours: float = 48.0) -> DataFrame:
    """Newest creation instant and partition of the history, its age at ``as_of`` and a status."""
    newest = history.agg(
        F.max(parse_instant("dateCreation")).alias("newest_created"),
        F.max("date_creation").alias("newest_partition"),
    )
    age = hours_between(F.col("newest_created"), as_of_literal(as_of))
    return newest.select(
        "newest_created",
        "newest_partition",
        age.alias("age_hours"),
        F.when(age <= F.lit(float(warn_after_hours)), F.lit("pass")).otherwise(F.lit(WARN)).alias("status"),
    )
