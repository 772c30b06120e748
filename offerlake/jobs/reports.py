"""Reporting jobs over the current offers and the raw history.

Each ``*_SQL`` constant states the job's result over the raw tables, where
the result is exact; approximate reports are tested against their error bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import whole_days_between
from offerlake.jobs.common import model_build, parse_as_of
from offerlake.jobs.models import over_models
from offerlake.plans import history as hist
from offerlake.plans import models
from offerlake.plans import reports
from offerlake.plans.models import as_of_literal
from offerlake.sources import tables

STATE_AT = dt.datetime(2025, 3, 1, 0, 0, 0)


def _located_offers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    build = model_build(spark, root, as_of)
    offers = reports.offers_with_location(build.fct_offers, build.stg_postal_codes)
    return offers.withColumn(
        "days_since_creation", whole_days_between(F.col("created_at"), as_of_literal(build.as_of))
    )


def offers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Current offers per region (distinct offers, NULL region as its own group)."""
    return reports.offers_by_region(_located_offers(spark, root))


def offers_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Current offers per activity sector code and label."""
    return reports.offers_by_sector(model_build(spark, root).stg_offers)


def contract_mix(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct offers per region, sector code and contract type."""
    return reports.contract_mix(model_build(spark, root, as_of, materialize=True).mart_offers)


def top_sectors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k sectors with the most current offers."""
    return reports.top_sectors(model_build(spark, root).stg_offers, k)


def hard_to_fill_jobs(spark: SparkSession, root: str, k: int = 20, min_offers: int = 30) -> DataFrame:
    """Occupations ranked by their share of offers short of candidates."""
    return reports.hard_to_fill_jobs(model_build(spark, root).stg_offers, k, min_offers)


def region_offer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per region: shares of hard-to-fill, apprenticeship, accessible and adapted-company offers."""
    return reports.region_offer_profile(_located_offers(spark, root))


def top_employers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k employers with the most current offers in each region."""
    return reports.top_employers(_located_offers(spark, root), k)


def occupation_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Current offers, hard-to-fill offers and positions per occupation and region."""
    return reports.occupation_by_region(_located_offers(spark, root))


def rome_sector_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Current offers per occupation and sector code, with the sector's share of the occupation."""
    return reports.rome_sector_matrix(model_build(spark, root).stg_offers)


def contract_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Offers created per month and contract type."""
    return reports.contract_type_monthly(model_build(spark, root).stg_offers)


def skill_demand_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Current offers asking for each skill, per region."""
    build = model_build(spark, root, materialize=True, dimensions=False)
    return reports.skill_demand_by_region(build.stg_offers, build.stg_postal_codes, build.dim_skills)


def top_skills_per_rome(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k skills most often requested for each occupation code."""
    build = model_build(spark, root, materialize=True, dimensions=False)
    return reports.top_skills_per_rome(build.stg_offers, build.dim_skills, k)


def formation_levels_by_rome(spark: SparkSession, root: str) -> DataFrame:
    """Offers per occupation code and required training level."""
    return reports.formation_levels_by_rome(model_build(spark, root).stg_offers)


def skill_label_top(spark: SparkSession, root: str) -> DataFrame:
    """Per skill code, its most frequent label and its element count."""
    return reports.skill_label_top(model_build(spark, root).stg_offers)


def top_skills(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k most requested skills over all current offers."""
    return reports.top_skills(model_build(spark, root).stg_offers, k)


def skill_cooccurrence(spark: SparkSession, root: str, min_offers: int = 20) -> DataFrame:
    """Pairs of skills requested together in at least ``min_offers`` current offers."""
    return reports.skill_cooccurrence(model_build(spark, root).stg_offers, min_offers)


def related_occupations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each occupation, the ``k`` occupations that ask for the most similar skills."""
    return reports.related_occupations(model_build(spark, root).stg_offers, k)


def salary_by_rome(spark: SparkSession, root: str) -> DataFrame:
    """Per occupation code: offers with a readable salary and approximate median monthly bounds."""
    return reports.salary_by_rome(model_build(spark, root).stg_offers)


def offer_age_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate median and 90th-percentile offer age per region."""
    return reports.offer_age_quantiles(_located_offers(spark, root, as_of))


def postal_code_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes tied to several towns, départements or regions, and the row kept."""
    raw = tables.postal_codes(spark, root)
    return reports.postal_code_ambiguity(raw, models.stage_postal_codes(raw))


def offer_version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per offer: rows, versions, update range, creation and search keys in the history."""
    return hist.version_stats(tables.offer_history(spark, root))


def history_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per creation-day partition: rows, distinct ids, repeats, creation range, misfiled rows."""
    return hist.partition_stats(tables.offer_history(spark, root))


def history_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per creation-day partition and raw field: NULL and empty-list counts."""
    return hist.null_profile(tables.offer_history(spark, root))


def distinct_offers_approx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct offers per creation-day partition."""
    return hist.approx_distinct_per_partition(tables.offer_history(spark, root))


def offers_state_as_of(spark: SparkSession, root: str, at: dt.datetime | str | None = None) -> DataFrame:
    """The version of each offer current at a past instant."""
    return hist.state_as_of(tables.offer_history(spark, root), parse_as_of(at) if at else STATE_AT)


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per search key: current offers with a postal code, a known one and a geolocation."""
    build = model_build(spark, root)
    return hist.location_coverage(build.history, build.stg_postal_codes)


def offers_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Current offers per département, by workplace and by search key."""
    build = model_build(spark, root)
    return hist.offers_by_department(build.history, build.stg_postal_codes)


def region_weekly_metric(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Gap-free weekly offers created per region by ISO week."""
    build = model_build(spark, root, as_of, materialize=True)
    return models.region_weekly_metric(build.stg_postal_codes, build.mart_offers, build.as_of)


def department_daily_metric(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Gap-free daily offers created per workplace département."""
    build = model_build(spark, root, as_of, materialize=True)
    return models.department_daily_metric(build.stg_postal_codes, build.mart_offers, build.as_of)


# SQL definitions -------------------------------------------------------------

OFFERS_BY_REGION_SQL = over_models(
    "SELECT region_name, count(DISTINCT job_offer_id) AS offers FROM mart_offers GROUP BY ALL"
)

OFFERS_BY_SECTOR_SQL = over_models(
    "SELECT activity_sector_code AS sector_code, activity_sector_label AS sector_label, count(*) AS offers "
    "FROM stg_offers GROUP BY ALL"
)

CONTRACT_MIX_SQL = over_models(
    "SELECT region_name, sector_code, contract_type_code, count(DISTINCT job_offer_id) AS offers "
    "FROM mart_offers GROUP BY ALL"
)


def _best_label(source: str, code: str, label: str, where: str) -> str:
    return (
        f"SELECT {code} AS code, label FROM (SELECT {code}, {label} AS label, count(*) AS n FROM {source} "
        f"WHERE {where} GROUP BY ALL) "
        f"QUALIFY row_number() OVER (PARTITION BY {code} ORDER BY (label IS NULL), n DESC, label) = 1"
    )


TOP_SECTORS_SQL = over_models(
    f"""
SELECT row_number() OVER (ORDER BY g.offers DESC, g.sector_code) AS "rank", g.sector_code,
       b.label AS sector_label, g.offers
FROM (SELECT activity_sector_code AS sector_code, count(*) AS offers FROM stg_offers
      WHERE activity_sector_code IS NOT NULL GROUP BY ALL) g
JOIN ({_best_label("stg_offers", "activity_sector_code", "activity_sector_label", "activity_sector_code IS NOT NULL")}) b
  ON b.code = g.sector_code
ORDER BY "rank" LIMIT 10
"""
)

HARD_TO_FILL_JOBS_SQL = over_models(
    f"""
SELECT row_number() OVER (ORDER BY share DESC, offers DESC, rome_code) AS "rank", rome_code,
       rome_label, offers, flagged, share
FROM (
  SELECT g.rome_code, b.label AS rome_label, g.offers, g.flagged, g.flagged / g.offers AS share
  FROM (SELECT rome_code, count(*) AS offers, count(*) FILTER (WHERE is_hard_to_fill) AS flagged
        FROM stg_offers WHERE rome_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 30) g
  JOIN ({_best_label("stg_offers", "rome_code", "rome_label", "rome_code IS NOT NULL")}) b ON b.code = g.rome_code)
ORDER BY "rank" LIMIT 20
"""
)

_OFFERS_ONCE = """(SELECT DISTINCT job_offer_id, region_name, rome_code, rome_label, company_name,
  number_of_positions, days_since_creation, is_hard_to_fill, is_apprenticeship,
  is_disabled_accessible, is_adapted_company FROM mart_offers)"""

REGION_OFFER_PROFILE_SQL = over_models(
    f"""
SELECT region_name, count(*) AS offers,
       count(*) FILTER (WHERE is_hard_to_fill) AS hard_to_fill,
       count(*) FILTER (WHERE is_apprenticeship) AS apprenticeship,
       count(*) FILTER (WHERE is_disabled_accessible) AS accessible,
       count(*) FILTER (WHERE is_adapted_company) AS adapted,
       CASE WHEN count(is_hard_to_fill) > 0
            THEN (count(*) FILTER (WHERE is_hard_to_fill)) / count(is_hard_to_fill) END AS hard_to_fill_share
FROM {_OFFERS_ONCE} GROUP BY ALL
"""
)

TOP_EMPLOYERS_SQL = over_models(
    """
SELECT region_name, "rank", company_name, offers FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY offers DESC, company_name) AS "rank"
  FROM (SELECT region_name, company_name, count(DISTINCT job_offer_id) AS offers
        FROM mart_offers WHERE company_name IS NOT NULL AND region_name IS NOT NULL
        GROUP BY region_name, company_name))
WHERE "rank" <= 10
"""
)

OCCUPATION_BY_REGION_SQL = over_models(
    f"""
SELECT g.rome_code, g.region_name, b.rome_label, g.offers, g.hard_to_fill, g.positions
FROM (SELECT rome_code, region_name, count(*) AS offers,
             count(*) FILTER (WHERE is_hard_to_fill) AS hard_to_fill,
             CAST(sum(coalesce(number_of_positions, 0)) AS BIGINT) AS positions
      FROM {_OFFERS_ONCE} GROUP BY ALL) g
LEFT JOIN (SELECT rome_code, rome_label FROM (
        SELECT rome_code, rome_label, count(*) AS n FROM {_OFFERS_ONCE} GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY rome_code ORDER BY (rome_label IS NULL), n DESC, rome_label) = 1) b
  ON b.rome_code IS NOT DISTINCT FROM g.rome_code
"""
)

ROME_SECTOR_MATRIX_SQL = over_models(
    """
SELECT *, offers / sum(offers) OVER (PARTITION BY rome_code) AS share
FROM (SELECT rome_code, activity_sector_code AS sector_code, count(*) AS offers
      FROM stg_offers GROUP BY rome_code, activity_sector_code)
"""
)

CONTRACT_TYPE_MONTHLY_SQL = over_models(
    "SELECT strftime(created_at, '%Y-%m') AS year_month, contract_type_code, count(*) AS offers "
    "FROM stg_offers GROUP BY ALL"
)

_OFFER_SKILLS = """(SELECT DISTINCT job_offer_id, rome_code, workplace_postal_code, e.code AS skill_id
  FROM (SELECT job_offer_id, rome_code, workplace_postal_code, unnest(competences) AS e FROM stg_offers)
  WHERE e.code IS NOT NULL)"""

SKILL_DEMAND_BY_REGION_SQL = over_models(
    f"""
SELECT p.region_name, s.skill_id, d.skill_label, count(*) AS offers
FROM {_OFFER_SKILLS} s
JOIN stg_postal_codes p ON p.postal_code = s.workplace_postal_code
LEFT JOIN dim_skills d ON d.skill_id = s.skill_id
GROUP BY ALL
"""
)

TOP_SKILLS_PER_ROME_SQL = over_models(
    f"""
SELECT t.rome_code, t."rank", t.skill_id, d.skill_label, t.offers FROM (
  SELECT *, row_number() OVER (PARTITION BY rome_code ORDER BY offers DESC, skill_id) AS "rank"
  FROM (SELECT rome_code, skill_id, count(*) AS offers FROM {_OFFER_SKILLS}
        WHERE rome_code IS NOT NULL GROUP BY rome_code, skill_id)) t
LEFT JOIN dim_skills d ON d.skill_id = t.skill_id
WHERE t."rank" <= 5
"""
)

FORMATION_LEVELS_BY_ROME_SQL = over_models(
    """
SELECT rome_code, level_label, count(DISTINCT job_offer_id) AS offers FROM (
  SELECT o.job_offer_id, o.rome_code, l.level_label
  FROM stg_offers o
  LEFT JOIN (SELECT DISTINCT job_offer_id, e.niveauLibelle AS level_label
             FROM (SELECT job_offer_id, unnest(formations) AS e FROM stg_offers)
             WHERE e.niveauLibelle IS NOT NULL) l ON l.job_offer_id = o.job_offer_id
  WHERE o.rome_code IS NOT NULL)
GROUP BY ALL
"""
)

SKILL_LABEL_TOP_SQL = over_models(
    """
SELECT skill_id, skill_label, CAST(elements AS BIGINT) AS elements FROM (
  SELECT *, sum(n) OVER (PARTITION BY skill_id) AS elements
  FROM (SELECT e.code AS skill_id, e.libelle AS skill_label, count(*) AS n
        FROM (SELECT unnest(competences) AS e FROM stg_offers) WHERE e.code IS NOT NULL
        GROUP BY e.code, e.libelle))
QUALIFY row_number() OVER (PARTITION BY skill_id ORDER BY n DESC, skill_label ASC NULLS FIRST) = 1
"""
)

TOP_SKILLS_SQL = over_models(
    """
SELECT row_number() OVER (ORDER BY est_elements DESC, skill_id) AS "rank", skill_id, est_elements
FROM (SELECT e.code AS skill_id, CAST(count(*) AS DOUBLE) AS est_elements
      FROM (SELECT unnest(competences) AS e FROM stg_offers) WHERE e.code IS NOT NULL GROUP BY e.code)
ORDER BY "rank" LIMIT 50
"""
)

SKILL_COOCCURRENCE_SQL = over_models(
    f"""
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS offers,
       any_value(ca.n) AS offers_a, any_value(cb.n) AS offers_b
FROM {_OFFER_SKILLS} a
JOIN {_OFFER_SKILLS} b ON a.job_offer_id = b.job_offer_id AND a.skill_id < b.skill_id
JOIN (SELECT skill_id, count(*) AS n FROM {_OFFER_SKILLS} GROUP BY ALL) ca ON ca.skill_id = a.skill_id
JOIN (SELECT skill_id, count(*) AS n FROM {_OFFER_SKILLS} GROUP BY ALL) cb ON cb.skill_id = b.skill_id
GROUP BY a.skill_id, b.skill_id HAVING count(*) >= 20
"""
)

POSTAL_CODE_AMBIGUITY_SQL = over_models(
    """
SELECT g.*, p.region_name AS kept_region, p.city_name AS kept_city FROM (
  SELECT lpad(code_postal, 5, '0') AS postal_code, count(DISTINCT libelle) AS towns,
         count(DISTINCT code_departement) AS departments, count(DISTINCT nom_region) AS regions,
         count(*) AS raw_rows
  FROM postal_codes WHERE nom_region IS NOT NULL GROUP BY ALL
  HAVING count(DISTINCT libelle) > 1 OR count(DISTINCT code_departement) > 1
      OR count(DISTINCT nom_region) > 1) g
LEFT JOIN stg_postal_codes p ON p.postal_code = g.postal_code
"""
)

OFFER_VERSION_STATS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT try_cast(dateActualisation AS TIMESTAMP)) AS versions,
       min(try_cast(dateActualisation AS TIMESTAMP)) AS first_update,
       max(try_cast(dateActualisation AS TIMESTAMP)) AS last_update,
       min(try_cast(dateCreation AS TIMESTAMP)) AS created_at,
       count(DISTINCT departement_recherche) AS search_keys,
       count(DISTINCT try_cast(dateCreation AS TIMESTAMP)) AS creation_variants
FROM offer_history GROUP BY id
"""

HISTORY_PARTITION_STATS_SQL = """
SELECT h.date_creation, h.rows, h.distinct_ids, h.rows - d.distinct_rows AS repeated_rows,
       h.min_created, h.max_created, h.mismatched
FROM (SELECT date_creation, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
             min(try_cast(dateCreation AS TIMESTAMP)) AS min_created,
             max(try_cast(dateCreation AS TIMESTAMP)) AS max_created,
             count(*) FILTER (WHERE CAST(try_cast(dateCreation AS TIMESTAMP) AS DATE)
                              IS DISTINCT FROM date_creation) AS mismatched
      FROM offer_history GROUP BY ALL) h
JOIN (SELECT date_creation, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM offer_history)
      GROUP BY ALL) d ON d.date_creation = h.date_creation
"""

HISTORY_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT date_creation, '{name}' AS field, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE len({name}) = 0)" if name in hist.LIST_FIELDS else "0")
    + " AS empty FROM offer_history GROUP BY date_creation"
    for name in hist.PROFILED_FIELDS
)

_STATE_AT = "TIMESTAMP '2025-03-01 00:00:00'"
OFFERS_STATE_AS_OF_SQL = f"""
SELECT id, try_cast(dateCreation AS TIMESTAMP) AS created_at,
       try_cast(dateActualisation AS TIMESTAMP) AS updated_at, departement_recherche, intitule,
       romeCode AS rome_code
FROM offer_history
WHERE try_cast(dateCreation AS TIMESTAMP) <= {_STATE_AT}
  AND (dateActualisation IS NULL OR try_cast(dateActualisation AS TIMESTAMP) <= {_STATE_AT})
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(dateActualisation AS TIMESTAMP) DESC NULLS LAST,
           departement_recherche ASC NULLS LAST, intitule ASC NULLS LAST,
           dateCreation ASC NULLS LAST) = 1
"""

_CURRENT_RAW = """(SELECT id, departement_recherche, lieuTravail.codePostal AS postal_code,
    lieuTravail.latitude AS lat, lieuTravail.longitude AS lon
  FROM offer_history
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY try_cast(dateActualisation AS TIMESTAMP) DESC NULLS LAST,
             departement_recherche ASC NULLS LAST, intitule ASC NULLS LAST,
             dateCreation ASC NULLS LAST) = 1)"""

LOCATION_COVERAGE_SQL = over_models(
    f"""
SELECT c.departement_recherche, count(*) AS offers, count(c.postal_code) AS with_postal_code,
       count(p.postal_code) AS known_postal_code,
       count(*) FILTER (WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL) AS with_geolocation,
       count(*) FILTER (WHERE p.postal_code IS NOT NULL
                        AND p.department_code <> c.departement_recherche) AS key_mismatch
FROM {_CURRENT_RAW} c LEFT JOIN stg_postal_codes p ON p.postal_code = c.postal_code
GROUP BY ALL
"""
)

OFFERS_BY_DEPARTMENT_SQL = over_models(
    f"""
SELECT coalesce(w.department_code, k.department_code) AS department_code,
       coalesce(w.n, 0) AS by_workplace, coalesce(k.n, 0) AS by_search_key
FROM (SELECT department_code, count(DISTINCT job_offer_id) AS n FROM mart_offers
      WHERE department_code IS NOT NULL GROUP BY ALL) w
FULL OUTER JOIN (SELECT departement_recherche AS department_code, count(*) AS n
                 FROM {_CURRENT_RAW} GROUP BY ALL) k ON k.department_code = w.department_code
"""
)

_WEEKS = """(SELECT CAST(d AS DATE) AS week_start FROM generate_series(
    DATE '2024-01-01' - (isodow(DATE '2024-01-01') - 1) * INTERVAL 1 DAY,
    DATE '2025-07-01', INTERVAL 7 DAY) AS t(d))"""

METRIC_REGION_WEEKLY_SQL = over_models(
    f"""
SELECT CAST(yearweek(w.week_start) // 100 AS BIGINT) AS iso_year,
       CAST(weekofyear(w.week_start) AS BIGINT) AS iso_week, w.week_start, r.region_name,
       CAST(coalesce(n.nb, 0) AS BIGINT) AS nb_offers
FROM (SELECT region_name, unnest((SELECT list(week_start) FROM {_WEEKS})) AS week_start
      FROM (SELECT DISTINCT region_name FROM stg_postal_codes)) w
JOIN (SELECT DISTINCT region_name FROM stg_postal_codes) r USING (region_name)
LEFT JOIN (SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start, region_name,
                  count(job_offer_id) AS nb
           FROM mart_offers
           WHERE region_name IS NOT NULL
             AND CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-07-01'
           GROUP BY ALL) n
  ON n.week_start = w.week_start AND n.region_name = r.region_name
"""
)

METRIC_DEPARTMENT_DAILY_SQL = over_models(
    """
SELECT c.date, d.department_code, CAST(coalesce(n.nb, 0) AS BIGINT) AS nb_offers
FROM (SELECT department_code,
             CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 DAY)) AS DATE) AS date
      FROM (SELECT DISTINCT department_code FROM stg_postal_codes WHERE department_code IS NOT NULL)) c
JOIN (SELECT DISTINCT department_code FROM stg_postal_codes WHERE department_code IS NOT NULL) d
  USING (department_code)
LEFT JOIN (SELECT CAST(created_at AS DATE) AS date, department_code, count(job_offer_id) AS nb
           FROM mart_offers WHERE department_code IS NOT NULL GROUP BY ALL) n
  ON n.date = c.date AND n.department_code = d.department_code
"""
)
