"""Jobs that return one model of the star schema, and their SQL definitions.

Each ``*_SQL`` constant states, over the raw tables ``offer_history`` and
``postal_codes``, what the job's model holds; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlake.jobs.common import model_build, publish
from offerlake.session import scratch_dir


def staged_offers(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each offer: its latest loaded version, flattened and renamed."""
    return model_build(spark, root).stg_offers


def staged_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Clean postal lookup: one row per five-digit postal code with a region."""
    return model_build(spark, root).stg_postal_codes


def qualification_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct qualification (code, label) pairs of current offers."""
    return model_build(spark, root).dim_qualifications


def sector_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (NAF code, sector code, sector label) triples of current offers."""
    return model_build(spark, root).dim_sectors


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Known postal codes that occur in current offers, with town, département and region."""
    return model_build(spark, root).dim_locations


def skill_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per skill code with its most frequent label."""
    return model_build(spark, root).dim_skills


def formation_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per training code with domain and level from one occurrence."""
    return model_build(spark, root).dim_formations


def offer_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per current offer with codes, labels, flags and timestamps."""
    return model_build(spark, root).fct_offers


def offer_mart(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the wide reporting mart, publish it in full as the table's newest version, return it."""
    work = scratch_dir(spark, "mart")
    build = model_build(spark, root, as_of, materialize=True, work_dir=work)
    return publish(build.mart_offers, target or f"{work}/published/mart_offers")


def region_daily_metric(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the gap-free daily regional metric, publish it as the table's newest version, return it."""
    work = scratch_dir(spark, "metric")
    build = model_build(spark, root, as_of, materialize=True, work_dir=work)
    return publish(build.metric_region_daily, target or f"{work}/published/metric_region_daily")


# Current version per id, renamed; instants parse with their fraction.
STG_OFFERS_SQL = """
SELECT
  id AS job_offer_id, intitule AS job_title, romeCode AS rome_code, romeLibelle AS rome_label,
  appellationlibelle AS job_appellation, typeContrat AS contract_type_code,
  typeContratLibelle AS contract_type_label, natureContrat AS contract_nature,
  experienceExige AS experience_required, experienceLibelle AS experience_label,
  experienceCommentaire AS experience_comment, qualificationCode AS qualification_id,
  qualificationLibelle AS qualification_label, lieuTravail.codePostal AS workplace_postal_code,
  CASE WHEN lieuTravail.latitude IS NOT NULL AND lieuTravail.longitude IS NOT NULL
       THEN printf('%.6f,%.6f', lieuTravail.latitude, lieuTravail.longitude) END AS workplace_geolocation,
  entreprise.nom AS company_name, entreprise.entrepriseAdaptee AS is_adapted_company,
  salaire.libelle AS salary_label, salaire.complement1 AS salary_complement,
  codeNAF AS naf_code, secteurActivite AS activity_sector_code,
  secteurActiviteLibelle AS activity_sector_label, dureeTravailLibelle AS work_duration_label,
  dureeTravailLibelleConverti AS work_duration_converted, deplacementCode AS travel_requirement_code,
  deplacementLibelle AS travel_requirement_label, alternance AS is_apprenticeship,
  accessibleTH AS is_disabled_accessible, CAST(nombrePostes AS BIGINT) AS number_of_positions,
  offresManqueCandidats AS is_hard_to_fill, competences, formations, langues, permis,
  qualitesProfessionnelles,
  try_cast(dateCreation AS TIMESTAMP) AS created_at,
  try_cast(dateActualisation AS TIMESTAMP) AS updated_at
FROM offer_history
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY try_cast(dateActualisation AS TIMESTAMP) DESC NULLS LAST,
           departement_recherche ASC NULLS LAST, intitule ASC NULLS LAST,
           dateCreation ASC NULLS LAST) = 1
"""

# Padded postal codes with a region; the smallest (region, town, code, name) row wins.
STG_POSTAL_CODES_SQL = """
SELECT postal_code, department_code, city_name, department_name, region_name
FROM (
  SELECT lpad(code_postal, 5, '0') AS postal_code, code_departement AS department_code,
         libelle AS city_name, nom_departement AS department_name, nom_region AS region_name
  FROM postal_codes WHERE nom_region IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY postal_code
  ORDER BY region_name ASC NULLS FIRST, city_name ASC NULLS FIRST,
           department_code ASC NULLS FIRST, department_name ASC NULLS FIRST) = 1
"""

DIM_QUALIFICATIONS_SELECT = """
SELECT DISTINCT qualification_id, qualification_label FROM stg_offers
WHERE qualification_id IS NOT NULL
"""

DIM_SECTORS_SELECT = """
SELECT DISTINCT naf_code AS naf_id, activity_sector_code AS sector_code,
       activity_sector_label AS sector_label
FROM stg_offers WHERE naf_code IS NOT NULL
"""

DIM_LOCATIONS_SELECT = """
SELECT * FROM stg_postal_codes
WHERE postal_code IN (SELECT workplace_postal_code FROM stg_offers)
"""

# Most frequent non-null label per code, ties to the smallest; NULL only if all are NULL.
DIM_SKILLS_SELECT = """
SELECT skill_id, label AS skill_label FROM (
  SELECT e.code AS skill_id, e.libelle AS label, count(*) AS n
  FROM (SELECT unnest(competences) AS e FROM stg_offers)
  WHERE e.code IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY skill_id ORDER BY (label IS NULL), n DESC, label) = 1
"""

DIM_FORMATIONS_SELECT = """
SELECT e.codeFormation AS formation_id, e.domaineLibelle AS domain_label,
       e.niveauLibelle AS level_label
FROM (SELECT unnest(formations) AS e FROM stg_offers)
WHERE e.codeFormation IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY e.codeFormation
  ORDER BY e.domaineLibelle ASC NULLS FIRST, e.niveauLibelle ASC NULLS FIRST) = 1
"""

FCT_OFFERS_SELECT = """
SELECT job_offer_id, qualification_id, naf_code AS naf_id, rome_code, contract_type_code,
       travel_requirement_code, workplace_postal_code AS postal_code, job_title, job_appellation,
       company_name, contract_type_label, contract_nature, experience_required, experience_label,
       work_duration_label, work_duration_converted, travel_requirement_label, salary_label,
       salary_complement, rome_label, number_of_positions, is_apprenticeship,
       is_disabled_accessible, is_hard_to_fill, is_adapted_company, created_at, updated_at
FROM stg_offers
"""

# Build instant 2025-07-01 08:00 UTC; ages are elapsed 24-hour periods.
MART_OFFERS_SELECT = """
SELECT f.job_offer_id, f.qualification_id, f.naf_id, s.sector_code, f.rome_code,
       f.contract_type_code, f.travel_requirement_code, f.postal_code, l.department_code,
       l.city_name, l.department_name, l.region_name, f.job_title, f.company_name,
       s.sector_label, f.rome_label, f.job_appellation, f.contract_type_label, f.contract_nature,
       f.experience_required, f.experience_label, q.qualification_label, f.work_duration_label,
       f.work_duration_converted, f.travel_requirement_label, f.salary_label, f.salary_complement,
       f.number_of_positions,
       CAST(trunc((epoch_us(TIMESTAMP '2025-07-01 08:00:00') - epoch_us(f.created_at)) / 86400000000)
            AS BIGINT) AS days_since_creation,
       f.is_apprenticeship, f.is_disabled_accessible, f.is_hard_to_fill, f.is_adapted_company,
       coalesce(l.region_name = 'Ile-de-France', false) AS is_idf, f.created_at, f.updated_at
FROM fct_offers f
LEFT JOIN dim_qualifications q ON f.qualification_id = q.qualification_id
LEFT JOIN dim_locations l ON f.postal_code = l.postal_code
LEFT JOIN dim_sectors s ON f.naf_id = s.naf_id
"""

# Calendar 2024-01-01 .. the build day (2025-07-01) for every known region.
METRIC_REGION_DAILY_SELECT = """
SELECT CAST(day(c.date) AS BIGINT) AS day, CAST(month(c.date) AS BIGINT) AS month,
       CAST(weekofyear(c.date) AS BIGINT) AS iso_week, CAST(year(c.date) AS BIGINT) AS year,
       r.region_name, CAST(coalesce(n.nb, 0) AS BIGINT) AS nb_offers
FROM (
  SELECT region_name, CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT region_name FROM stg_postal_codes)) c
JOIN (SELECT DISTINCT region_name FROM stg_postal_codes) r USING (region_name)
LEFT JOIN (
  SELECT CAST(created_at AS DATE) AS date, region_name, count(job_offer_id) AS nb
  FROM mart_offers WHERE region_name IS NOT NULL GROUP BY ALL) n
ON n.date = c.date AND n.region_name = r.region_name
"""

# Every model as a named CTE over the raw tables, in build order.
MODEL_CTES = f"""
stg_offers AS ({STG_OFFERS_SQL}),
stg_postal_codes AS ({STG_POSTAL_CODES_SQL}),
dim_qualifications AS ({DIM_QUALIFICATIONS_SELECT}),
dim_sectors AS ({DIM_SECTORS_SELECT}),
dim_locations AS ({DIM_LOCATIONS_SELECT}),
dim_skills AS ({DIM_SKILLS_SELECT}),
dim_formations AS ({DIM_FORMATIONS_SELECT}),
fct_offers AS ({FCT_OFFERS_SELECT}),
mart_offers AS ({MART_OFFERS_SELECT}),
metric_region_daily AS ({METRIC_REGION_DAILY_SELECT})
"""


def over_models(select: str) -> str:
    """A query over the models, given as SQL over the raw tables."""
    return f"WITH {MODEL_CTES}\n{select}"


DIM_QUALIFICATIONS_SQL = over_models("SELECT * FROM dim_qualifications")
DIM_SECTORS_SQL = over_models("SELECT * FROM dim_sectors")
DIM_LOCATIONS_SQL = over_models("SELECT * FROM dim_locations")
DIM_SKILLS_SQL = over_models("SELECT * FROM dim_skills")
DIM_FORMATIONS_SQL = over_models("SELECT * FROM dim_formations")
FCT_OFFERS_SQL = over_models("SELECT * FROM fct_offers")
MART_OFFERS_SQL = over_models("SELECT * FROM mart_offers")
METRIC_REGION_DAILY_SQL = over_models("SELECT * FROM metric_region_daily")
