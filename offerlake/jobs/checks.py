"""Data-check jobs: the declared checks of the models, the suite, and audits of the star join.

Each ``*_SQL`` constant states the job's result over the raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.jobs.common import model_build, parse_as_of
from offerlake.jobs.models import over_models
from offerlake.plans import quality
from offerlake.sources import tables

CONTRACT_TYPES = ("CDI", "CDD", "MIS", "SAI", "LIB", "FRA")
EXPERIENCE_LEVELS = ("D", "E", "S")


def _checks(kind: str) -> list[quality.Check]:
    return [c for c in quality.DECLARED_CHECKS if c.check == kind]


def not_null_failures(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """NULL counts for each declared not-null check, one aggregate per model."""
    build = model_build(spark, root, as_of, materialize=True)
    parts = []
    by_model: dict[str, list[str]] = {}
    for c in _checks("not_null"):
        by_model.setdefault(c.model, []).append(c.column)
    for model, columns in by_model.items():
        parts.append(quality.null_counts(build.model(model), model, columns))
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Repeated non-NULL key values for each declared uniqueness check."""
    build = model_build(spark, root, as_of, materialize=True)
    parts = [quality.repeated_values(build.model(c.model), c.model, c.column) for c in _checks("unique")]
    return reduce(DataFrame.unionByName, parts)


def relationship_violations(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Mart rows whose qualification, postal code or NAF code has no dimension row."""
    build = model_build(spark, root, as_of, materialize=True)
    found = [
        F.when(quality.violates(c), F.struct(F.lit(c.column).alias("column"), F.col(c.column).cast("string").alias("value")))
        for c in _checks("relationships")
    ]
    bad = build.matched_mart.select("job_offer_id", F.explode(F.array_compact(F.array(*found))).alias("bad"))
    return bad.select("bad.column", "job_offer_id", "bad.value")


def metric_sign_check(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows of the daily regional metric, and how many have a negative count."""
    metric = model_build(spark, root, as_of, materialize=True).metric_region_daily
    return metric.agg(
        F.count(F.lit(1)).alias("checked"),
        quality.expression_failures(metric, "nb_offers >= 0").cast("long").alias("failures"),
    )


def check_suite(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    severities: dict[tuple[str, str, str], str] | None = None,
) -> DataFrame:
    """All 36 declared checks: failures, severity and status in one report."""
    build = model_build(spark, root, as_of, materialize=True)
    return quality.suite_report(build, quality.with_severities(quality.DECLARED_CHECKS, severities))


def unaccepted_values(
    spark: SparkSession,
    root: str,
    accepted: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Values of coded staging columns outside their accepted lists, with counts."""
    accepted = accepted or {"contract_type_code": CONTRACT_TYPES, "experience_required": EXPERIENCE_LEVELS}
    staged = model_build(spark, root).stg_offers
    parts = [quality.outside_values(staged, column, values) for column, values in accepted.items()]
    return reduce(DataFrame.unionByName, parts)


def history_freshness(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    warn_after_hours: float = 48.0,
) -> DataFrame:
    """Age of the newest offer in the history at build time, with a pass/warn status."""
    history = tables.offer_history(spark, root)
    return quality.freshness(history, parse_as_of(as_of), warn_after_hours)


def mart_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Offers the star join repeats, with the matching row count of each dimension."""
    build = model_build(spark, root, materialize=True)
    fact = build.fct_offers

    def matches(dim: DataFrame, key: str, alias: str) -> DataFrame:
        return dim.groupBy(key).agg(F.count(F.lit(1)).alias(alias))

    joined = (
        fact.select("job_offer_id", "qualification_id", "postal_code", "naf_id")
        .join(matches(build.dim_qualifications, "qualification_id", "q"), "qualification_id", "left")
        .join(matches(build.dim_locations, "postal_code", "l"), "postal_code", "left")
        .join(matches(build.dim_sectors, "naf_id", "s"), "naf_id", "left")
    )
    counted = joined.select(
        "job_offer_id",
        F.coalesce("q", F.lit(1)).cast("long").alias("qualification_rows"),
        F.coalesce("l", F.lit(1)).cast("long").alias("location_rows"),
        F.coalesce("s", F.lit(1)).cast("long").alias("sector_rows"),
    ).withColumn("mart_rows", F.col("qualification_rows") * F.col("location_rows") * F.col("sector_rows"))
    return counted.where(F.col("mart_rows") > 1)


def unknown_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Workplace postal codes unknown to the lookup, their offer count and a region hint."""
    build = model_build(spark, root)
    postal = build.stg_postal_codes
    offers = (
        build.stg_offers.where(F.col("workplace_postal_code").isNotNull())
        .groupBy(F.col("workplace_postal_code").alias("postal_code"))
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    unknown = offers.join(postal.select("postal_code"), "postal_code", "left_anti")
    hints = postal.groupBy(F.substring("postal_code", 1, 2).alias("prefix")).agg(
        F.when(F.count_distinct("region_name") == 1, F.min("region_name")).alias("region_hint")
    )
    return unknown.join(hints, F.substring(unknown["postal_code"], 1, 2) == hints["prefix"], "left").select(
        "postal_code", "offers", "region_hint"
    )


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes carrying more than one exact label across current offers, per kind of code."""
    staged = model_build(spark, root).stg_offers
    skills = staged.select(F.inline("competences")).select(
        F.lit("skill").alias("kind"), F.col("code").alias("code"), F.col("libelle").alias("label")
    )

    def pairs(kind: str, code: str, label: str) -> DataFrame:
        return staged.select(F.lit(kind).alias("kind"), F.col(code).alias("code"), F.col(label).alias("label"))

    every = reduce(
        DataFrame.unionByName,
        [
            skills,
            pairs("qualification", "qualification_id", "qualification_label"),
            pairs("sector", "naf_code", "activity_sector_code"),
            pairs("sector_label", "activity_sector_code", "activity_sector_label"),
            pairs("rome", "rome_code", "rome_label"),
            pairs("contract", "contract_type_code", "contract_type_label"),
        ],
    )
    return (
        every.where(F.col("code").isNotNull() & F.col("label").isNotNull())
        .groupBy("kind", "code")
        .agg(F.count_distinct("label").alias("labels"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("labels") > 1)
    )


_DIM_DATES = """, dim_dates AS (
  SELECT CAST(d AS TIMESTAMP) AS timestamp_date
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2029-12-31', INTERVAL 1 DAY) AS t(d))
"""


def _with_dates(select: str) -> str:
    sql = over_models("")
    return sql + _DIM_DATES + select


CHECK_NOT_NULL_SQL = _with_dates(
    "\nUNION ALL\n".join(
        f"SELECT '{c.model}' AS model, '{c.column}' AS column, "
        f"count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.model}"
        for c in quality.DECLARED_CHECKS
        if c.check == "not_null"
    )
)

CHECK_UNIQUE_SQL = _with_dates(
    "\nUNION ALL\n".join(
        f"SELECT '{c.model}' AS model, '{c.column}' AS column, "
        f"CAST({c.column} AS VARCHAR) AS value, count(*) AS occurrences FROM {c.model} "
        f"WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1"
        for c in quality.DECLARED_CHECKS
        if c.check == "unique"
    )
)

CHECK_RELATIONSHIPS_SQL = over_models(
    "\nUNION ALL\n".join(
        f"SELECT '{c.column}' AS column, job_offer_id, CAST({c.column} AS VARCHAR) AS value "
        f"FROM mart_offers WHERE {c.column} IS NOT NULL "
        f"AND {c.column} NOT IN (SELECT {c.parent[1]} FROM {c.parent[0]} WHERE {c.parent[1]} IS NOT NULL)"
        for c in quality.DECLARED_CHECKS
        if c.check == "relationships"
    )
)

CHECK_EXPRESSION_SQL = over_models(
    "SELECT count(*) AS checked, count(*) FILTER (WHERE NOT coalesce(nb_offers >= 0, true)) AS failures "
    "FROM metric_region_daily"
)

def _suite_failures_sql(c: quality.Check) -> str:
    if c.check == "not_null":
        return f"count(*) FILTER (WHERE {c.column} IS NULL) FROM {c.model}"
    if c.check == "unique":
        return (
            f"count(*) FROM (SELECT {c.column} FROM {c.model} "
            f"WHERE {c.column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1)"
        )
    if c.check == "relationships":
        return (
            f"count(*) FROM {c.model} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
            f"(SELECT {c.parent[1]} FROM {c.parent[0]} WHERE {c.parent[1]} IS NOT NULL)"
        )
    return f"count(*) FILTER (WHERE NOT coalesce({c.predicate}, true)) FROM {c.model}"


CHECK_SUITE_SQL = _with_dates(
    "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c.model}' AS model, '{c.column}' AS column, '{c.check}' AS check, "
        f"'warn' AS severity, ({_suite_failures_sql(c).replace('count(*)', 'SELECT count(*)', 1)}) AS failures"
        for c in quality.DECLARED_CHECKS
    )
    + ")"
)

CHECK_ACCEPTED_VALUES_SQL = over_models(
    """
SELECT 'contract_type_code' AS column, contract_type_code AS value, count(*) AS occurrences
FROM stg_offers
WHERE contract_type_code IS NOT NULL
  AND contract_type_code NOT IN ('CDI', 'CDD', 'MIS', 'SAI', 'LIB', 'FRA')
GROUP BY ALL
UNION ALL
SELECT 'experience_required', experience_required, count(*)
FROM stg_offers
WHERE experience_required IS NOT NULL AND experience_required NOT IN ('D', 'E', 'S')
GROUP BY ALL
"""
)

CHECK_FRESHNESS_SQL = """
SELECT newest_created, newest_partition,
       (epoch_us(TIMESTAMP '2025-07-01 08:00:00') - epoch_us(newest_created)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2025-07-01 08:00:00') - epoch_us(newest_created)) / 3600000000.0 <= 48
            THEN 'pass' ELSE 'warn' END AS status
FROM (SELECT max(try_cast(dateCreation AS TIMESTAMP)) AS newest_created,
             max(date_creation) AS newest_partition FROM offer_history)
"""

MART_FANOUT_AUDIT_SQL = over_models(
    """
SELECT * FROM (
  SELECT f.job_offer_id,
         coalesce(q.n, 1) AS qualification_rows, coalesce(l.n, 1) AS location_rows,
         coalesce(s.n, 1) AS sector_rows,
         coalesce(q.n, 1) * coalesce(l.n, 1) * coalesce(s.n, 1) AS mart_rows
  FROM fct_offers f
  LEFT JOIN (SELECT qualification_id, count(*) AS n FROM dim_qualifications GROUP BY ALL) q
    ON f.qualification_id = q.qualification_id
  LEFT JOIN (SELECT postal_code, count(*) AS n FROM dim_locations GROUP BY ALL) l
    ON f.postal_code = l.postal_code
  LEFT JOIN (SELECT naf_id, count(*) AS n FROM dim_sectors GROUP BY ALL) s ON f.naf_id = s.naf_id)
WHERE mart_rows > 1
"""
)

UNKNOWN_POSTAL_CODES_SQL = over_models(
    """
SELECT o.postal_code, o.offers, h.region_hint
FROM (SELECT workplace_postal_code AS postal_code, count(*) AS offers FROM stg_offers
      WHERE workplace_postal_code IS NOT NULL GROUP BY ALL) o
LEFT JOIN (SELECT substr(postal_code, 1, 2) AS prefix,
                  CASE WHEN count(DISTINCT region_name) = 1 THEN min(region_name) END AS region_hint
           FROM stg_postal_codes GROUP BY ALL) h
  ON substr(o.postal_code, 1, 2) = h.prefix
WHERE o.postal_code NOT IN (SELECT postal_code FROM stg_postal_codes)
"""
)

LABEL_CONFLICTS_SQL = over_models(
    """
SELECT kind, code, count(DISTINCT label) AS labels, count(*) AS occurrences FROM (
  SELECT 'skill' AS kind, e.code AS code, e.libelle AS label
  FROM (SELECT unnest(competences) AS e FROM stg_offers)
  UNION ALL SELECT 'qualification', qualification_id, qualification_label FROM stg_offers
  UNION ALL SELECT 'sector', naf_code, activity_sector_code FROM stg_offers
  UNION ALL SELECT 'sector_label', activity_sector_code, activity_sector_label FROM stg_offers
  UNION ALL SELECT 'rome', rome_code, rome_label FROM stg_offers
  UNION ALL SELECT 'contract', contract_type_code, contract_type_label FROM stg_offers)
WHERE code IS NOT NULL AND label IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT label) > 1
"""
)
