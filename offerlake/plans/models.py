"""The eleven job-offer models as pure DataFrame transformations.

Staging reduces the history to the current version of each offer and renames
the raw API fields; dimensions, fact, mart and metric are built from it.  No
function here reads or writes storage or looks at the clock: inputs are
DataFrames and the build instant ``as_of`` is passed in, so one build uses one
instant throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.functions import geolocation, parse_instant, utc_day, whole_days_between
from offerlake.operators import day_range, densify, first_per_key, iso_weeks, most_frequent

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 8, 0, 0)
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2029, 12, 31)
# Region name that marks the capital region in the postal lookup.
CAPITAL_REGION = "Ile-de-France"


def as_of_literal(as_of: dt.datetime) -> Column:
    """The build instant as a UTC timestamp literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the declared top-level fields a source lacks, as typed NULLs."""
    missing = [f for f in schema.fields if f.name not in df.columns]
    for field in missing:
        df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df


def latest_version_order() -> list[Column]:
    """Order that puts the current version of an offer first.

    Latest parsed ``dateActualisation`` (NULL last), then the smallest search
    key, then the smallest title, both in binary order.  Rows still tied are
    equally current; the smallest ``dateCreation`` text among them is kept so
    that rebuilds are reproducible.
    """
    return [
        parse_instant("dateActualisation").desc_nulls_last(),
        F.col(schemas.SEARCH_KEY_COLUMN).asc_nulls_last(),
        F.col("intitule").asc_nulls_last(),
        F.col("dateCreation").asc_nulls_last(),
    ]


def latest_versions(history: DataFrame) -> DataFrame:
    """One raw row per offer id: its current version."""
    return first_per_key(history, "id", latest_version_order())


# Staged column name, raw source expression.
STAGED_COLUMNS = [
    ("job_offer_id", "id"),
    ("job_title", "intitule"),
    ("rome_code", "romeCode"),
    ("rome_label", "romeLibelle"),
    ("job_appellation", "appellationlibelle"),
    ("contract_type_code", "typeContrat"),
    ("contract_type_label", "typeContratLibelle"),
    ("contract_nature", "natureContrat"),
    ("experience_required", "experienceExige"),
    ("experience_label", "experienceLibelle"),
    ("experience_comment", "experienceCommentaire"),
    ("qualification_id", "qualificationCode"),
    ("qualification_label", "qualificationLibelle"),
    ("workplace_postal_code", "lieuTravail.codePostal"),
    ("workplace_geolocation", None),
    ("company_name", "entreprise.nom"),
    ("is_adapted_company", "entreprise.entrepriseAdaptee"),
    ("salary_label", "salaire.libelle"),
    ("salary_complement", "salaire.complement1"),
    ("naf_code", "codeNAF"),
    ("activity_sector_code", "secteurActivite"),
    ("activity_sector_label", "secteurActiviteLibelle"),
    ("work_duration_label", "dureeTravailLibelle"),
    ("work_duration_converted", "dureeTravailLibelleConverti"),
    ("travel_requirement_code", "deplacementCode"),
    ("travel_requirement_label", "deplacementLibelle"),
    ("is_apprenticeship", "alternance"),
    ("is_disabled_accessible", "accessibleTH"),
    ("number_of_positions", "nombrePostes"),
    ("is_hard_to_fill", "offresManqueCandidats"),
    ("competences", "competences"),
    ("formations", "formations"),
    ("langues", "langues"),
    ("permis", "permis"),
    ("qualitesProfessionnelles", "qualitesProfessionnelles"),
    ("created_at", None),
    ("updated_at", None),
]


def stage_offers(history: DataFrame) -> DataFrame:
    """Current state of each offer, flattened and renamed (one row per id)."""
    current = latest_versions(conform(history, schemas.HISTORY_SCHEMA))
    computed = {
        "workplace_geolocation": geolocation(F.col("lieuTravail.latitude"), F.col("lieuTravail.longitude")),
        "created_at": parse_instant("dateCreation"),
        "updated_at": parse_instant("dateActualisation"),
        "number_of_positions": F.col("nombrePostes").cast("long"),
    }
    columns = [
        computed.get(name, F.col(source) if source else None).alias(name) for name, source in STAGED_COLUMNS
    ]
    return current.select(*columns)


def stage_postal_codes(raw: DataFrame) -> DataFrame:
    """One row per five-digit postal code that has a region.

    Codes lost their leading zero in the raw lookup, so they are left-padded
    to five characters.  Among rows sharing a code, the smallest by (region,
    town, département code, département name) wins, NULLs first: a partial
    then final ``min`` over a struct, so duplicates collapse map-side.
    """
    padded = raw.where(F.col("nom_region").isNotNull()).select(
        F.lpad("code_postal", 5, "0").alias("postal_code"),
        F.struct(
            F.col("nom_region").alias("region_name"),
            F.col("libelle").alias("city_name"),
            F.col("code_departement").alias("department_code"),
            F.col("nom_departement").alias("department_name"),
        ).alias("row"),
    )
    best = padded.groupBy("postal_code").agg(F.min("row").alias("row"))
    return best.select(
        "postal_code",
        "row.department_code",
        "row.city_name",
        "row.department_name",
        "row.region_name",
    )


def qualifications_dim(staged: DataFrame) -> DataFrame:
    """Distinct (qualification code, label) pairs with a code."""
    return (
        staged.where(F.col("qualification_id").isNotNull())
        .select("qualification_id", "qualification_label")
        .distinct()
    )


def sectors_dim(staged: DataFrame) -> DataFrame:
    """Distinct (NAF code, sector code, sector label) triples with a NAF code."""
    return (
        staged.where(F.col("naf_code").isNotNull())
        .select(
            F.col("naf_code").alias("naf_id"),
            F.col("activity_sector_code").alias("sector_code"),
            F.col("activity_sector_label").alias("sector_label"),
        )
        .distinct()
    )


def observed_postal_codes(staged: DataFrame) -> DataFrame:
    """Distinct workplace postal codes of current offers (bounded by the code space)."""
    return (
        staged.where(F.col("workplace_postal_code").isNotNull())
        .select(F.col("workplace_postal_code").alias("postal_code"))
        .distinct()
    )


def locations_dim(staged: DataFrame, postal: DataFrame) -> DataFrame:
    """Known postal codes that occur in at least one current offer.

    The offer side is reduced to its distinct codes first, so the semi join
    compares two relations of postal-code size, never the offers themselves.
    """
    return postal.join(observed_postal_codes(staged), on="postal_code", how="left_semi")


def skill_elements(staged: DataFrame, *extra: str) -> DataFrame:
    """One row per element of the competences lists that has a code."""
    return (
        staged.select(*extra, F.inline("competences"))
        .where(F.col("code").isNotNull())
    )


def skills_dim(staged: DataFrame) -> DataFrame:
    """One row per skill code with its most frequent non-NULL label, ties to the smallest."""
    elements = skill_elements(staged).select(F.col("code").alias("skill_id"), "libelle")
    return most_frequent(elements, "skill_id", "libelle", "skill_label")


def formations_dim(staged: DataFrame) -> DataFrame:
    """One row per training code; domain and level come from its smallest element."""
    elements = staged.select(F.inline("formations")).where(F.col("codeFormation").isNotNull())
    best = elements.groupBy(F.col("codeFormation").alias("formation_id")).agg(
        F.min(F.struct("domaineLibelle", "niveauLibelle")).alias("row")
    )
    return best.select(
        "formation_id",
        F.col("row.domaineLibelle").alias("domain_label"),
        F.col("row.niveauLibelle").alias("level_label"),
    )


FACT_COLUMNS = [
    "job_offer_id", "qualification_id", "naf_id", "rome_code", "contract_type_code",
    "travel_requirement_code", "postal_code", "job_title", "job_appellation", "company_name",
    "contract_type_label", "contract_nature", "experience_required", "experience_label",
    "work_duration_label", "work_duration_converted", "travel_requirement_label", "salary_label",
    "salary_complement", "rome_label", "number_of_positions", "is_apprenticeship",
    "is_disabled_accessible", "is_hard_to_fill", "is_adapted_company", "created_at", "updated_at",
]


def offers_fact(staged: DataFrame) -> DataFrame:
    """One row per current offer without lists or dimension attributes."""
    renamed = staged.withColumnRenamed("naf_code", "naf_id").withColumnRenamed(
        "workplace_postal_code", "postal_code"
    )
    return renamed.select(*FACT_COLUMNS)


MART_COLUMNS = [
    "job_offer_id", "qualification_id", "naf_id", "sector_code", "rome_code", "contract_type_code",
    "travel_requirement_code", "postal_code", "department_code", "city_name", "department_name",
    "region_name", "job_title", "company_name", "sector_label", "rome_label", "job_appellation",
    "contract_type_label", "contract_nature", "experience_required", "experience_label",
    "qualification_label", "work_duration_label", "work_duration_converted",
    "travel_requirement_label", "salary_label", "salary_complement", "number_of_positions",
    "days_since_creation", "is_apprenticeship", "is_disabled_accessible", "is_hard_to_fill",
    "is_adapted_company", "is_idf", "created_at", "updated_at",
]


# Keys of the mart with the dimension and column that each refers to.
MART_PARENTS = {
    "qualification_id": ("dim_qualifications", "qualification_id"),
    "postal_code": ("dim_locations", "postal_code"),
    "naf_id": ("dim_sectors", "naf_id"),
}


def match_flag(key: str) -> str:
    """Column that is true where the star join found ``key`` in its dimension, else NULL."""
    return f"known_{key}"


def matched_offers_mart(
    fact: DataFrame,
    qualifications: DataFrame,
    locations: DataFrame,
    sectors: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    capital_region: str = CAPITAL_REGION,
) -> DataFrame:
    """Each current offer with qualification, location and sector attributes, and a match flag per key.

    Left joins keep offers with NULL or unknown keys.  A key with several
    dimension rows repeats the offer (the mart's uniqueness check reports it).
    The dimensions are bounded by their code vocabularies; adaptive execution
    broadcasts them once their measured size is under the broadcast threshold
    and otherwise keeps a sort-merge join.
    """
    joined = fact
    for key, dimension in (("qualification_id", qualifications), ("postal_code", locations), ("naf_id", sectors)):
        joined = joined.join(dimension.withColumn(match_flag(key), F.lit(True)), on=key, how="left")
    enriched = joined.withColumn(
        "days_since_creation", whole_days_between(F.col("created_at"), as_of_literal(as_of))
    ).withColumn("is_idf", F.col("region_name").eqNullSafe(F.lit(capital_region)))
    return enriched.select(*MART_COLUMNS, *map(match_flag, MART_PARENTS))


def dates_dim(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per calendar day with its parts; ``built_at`` is the build instant."""
    days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    ts = day.cast("timestamp")
    return spark.range(0, days, 1, 1).select(
        ts.alias("timestamp_date"),
        F.dayofmonth(day).cast("long").alias("day"),
        F.month(day).cast("long").alias("month"),
        F.year(day).cast("long").alias("year"),
        F.quarter(day).cast("long").alias("quarter"),
        F.weekofyear(day).cast("long").alias("iso_week"),
        F.dayofweek(day).cast("long").alias("day_of_week"),
        F.dayofyear(day).cast("long").alias("day_of_year"),
        F.date_format(day, "yyyy-MM-dd").alias("date"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        as_of_literal(as_of).alias("built_at"),
    )


def calendar_end(as_of: dt.datetime, end: dt.date = CALENDAR_END) -> dt.date:
    """Last counted day: the calendar end or the UTC day of ``as_of``, whichever is first."""
    return min(end, as_of.date())


def _counted_mart_rows(mart: DataFrame, member: str, start: dt.date, last: dt.date) -> DataFrame:
    day = utc_day("created_at")
    return mart.where(
        F.col("job_offer_id").isNotNull()
        & F.col(member).isNotNull()
        & (day >= F.lit(start))
        & (day <= F.lit(last))
    ).withColumn("__day", day)


def region_daily_metric(
    postal: DataFrame,
    mart: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Offers created per UTC day and region, every (day, region) pair present.

    Counts are aggregated before they meet the grid (at most days x regions
    rows), and the grid is generated per region, not by a cross join.
    """
    counts = (
        _counted_mart_rows(mart, "region_name", start, calendar_end(as_of, end))
        .groupBy(F.col("__day").alias("date"), "region_name")
        .agg(F.count("job_offer_id").alias("nb_offers"))
    )
    return dense_region_days(postal, counts, as_of, start, end)


def dense_region_days(
    postal: DataFrame,
    counts: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Counts (``date``, ``region_name``, ``nb_offers``) with every missing day and region as 0."""
    last = calendar_end(as_of, end)
    regions = postal.where(F.col("region_name").isNotNull()).select("region_name").distinct()
    dense = densify(regions, day_range(start, last), "date", counts, ["region_name"], "nb_offers")
    return dense.select(
        F.dayofmonth("date").cast("long").alias("day"),
        F.month("date").cast("long").alias("month"),
        F.weekofyear("date").cast("long").alias("iso_week"),
        F.year("date").cast("long").alias("year"),
        "region_name",
        "nb_offers",
    )


def region_weekly_metric(
    postal: DataFrame,
    mart: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
) -> DataFrame:
    """Offers created per ISO week and region, zeros included.

    Weeks are those containing a day of [start, as_of day]; only offers
    created within that day range count, so the first and last weeks may be
    partial.
    """
    last = as_of.date()
    regions = postal.where(F.col("region_name").isNotNull()).select("region_name").distinct()
    monday = F.to_date(F.date_trunc("week", F.col("__day")))
    counts = (
        _counted_mart_rows(mart, "region_name", start, last)
        .groupBy(monday.alias("week_start"), "region_name")
        .agg(F.count("job_offer_id").alias("nb_offers"))
    )
    dense = densify(regions, iso_weeks(start, last), "week_start", counts, ["region_name"], "nb_offers")
    # The ISO year of a week is the calendar year of its Thursday.
    thursday = F.date_add("week_start", 3)
    return dense.select(
        F.year(thursday).cast("long").alias("iso_year"),
        F.weekofyear("week_start").cast("long").alias("iso_week"),
        "week_start",
        "region_name",
        "nb_offers",
    )


def department_daily_metric(
    postal: DataFrame,
    mart: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
) -> DataFrame:
    """Offers created per UTC day and workplace département, zeros included."""
    last = as_of.date()
    departments = (
        postal.where(F.col("department_code").isNotNull()).select("department_code").distinct()
    )
    counts = (
        _counted_mart_rows(mart, "department_code", start, last)
        .groupBy(F.col("__day").alias("date"), "department_code")
        .agg(F.count("job_offer_id").alias("nb_offers"))
    )
    dense = densify(
        departments, day_range(start, last), "date", counts, ["department_code"], "nb_offers"
    )
    return dense.select("date", "department_code", "nb_offers")
