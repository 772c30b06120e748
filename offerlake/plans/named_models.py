"""The models under their names in the session's catalog, for readers that know only SQL.

Staging, dimensions and fact are views over the files of the history and the postal lookup: they
show whatever those hold when they are read.  Mart and metric are tables that stay as built until
the next publication.  Where the catalog is a lasting one (a metastore), every later session finds
them; Spark's built-in catalog keeps them for all sessions of one application.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans import models

DESCRIPTIONS = {
    "stg_offers": "Current version of every job offer, one row per offer id",
    "stg_postal_codes": "Towns, departments and regions, one row per five-digit postal code",
    "dim_dates": "Calendar with the parts of every day",
    "dim_qualifications": "Qualification codes and labels of current offers",
    "dim_sectors": "Activity sectors of current offers by NAF code",
    "dim_locations": "Postal codes that occur in current offers, with town, department and region",
    "dim_skills": "Skill codes of current offers with their most frequent label",
    "dim_formations": "Training codes of current offers with domain and level",
    "fct_offers": "Current offers with codes, labels and flags, without lists",
    "mart_offers": "Current offers with qualification, location and sector; as of the last publication",
    "metric_region_daily": "Offers created per day and region, days without offers included; as of the last publication",
}

# Staged columns that are computed rather than renamed.
COMPUTED = {
    "workplace_geolocation": """CASE WHEN lieuTravail.latitude IS NOT NULL AND lieuTravail.longitude IS NOT NULL
        THEN format_string('%.6f,%.6f', lieuTravail.latitude, lieuTravail.longitude) END""",
    "created_at": "try_to_timestamp(dateCreation)",
    "updated_at": "try_to_timestamp(dateActualisation)",
    "number_of_positions": "CAST(nombrePostes AS BIGINT)",
}

# Fact columns that staging holds under another name.
RENAMED = {"naf_id": "naf_code", "postal_code": "workplace_postal_code"}


def view_definitions(history_path: str, postal_path: str, database: str, as_of: dt.datetime) -> dict[str, str]:
    """Spark SQL of every view, each after the views that it reads.

    Names are qualified, so that temporary views of the same name in a session change nothing.
    """
    staged = ", ".join(f"{COMPUTED.get(name, source)} AS {name}" for name, source in models.STAGED_COLUMNS)
    fact = ", ".join(f"{RENAMED.get(name, name)} AS {name}" for name in models.FACT_COLUMNS)
    offers = f"{database}.stg_offers"
    return {
        "stg_offers": f"""
            SELECT {staged} FROM (
              SELECT *, row_number() OVER (
                PARTITION BY id
                ORDER BY try_to_timestamp(dateActualisation) DESC NULLS LAST, departement_recherche ASC NULLS LAST,
                         intitule ASC NULLS LAST, dateCreation ASC NULLS LAST) AS place
              FROM {_files(history_path)})
            WHERE place = 1""",
        "stg_postal_codes": f"""
            SELECT postal_code, best.department_code, best.city_name, best.department_name, best.region_name FROM (
              SELECT lpad(CAST(code_postal AS STRING), 5, '0') AS postal_code, min(named_struct(
                'region_name', CAST(nom_region AS STRING), 'city_name', CAST(libelle AS STRING),
                'department_code', CAST(code_departement AS STRING),
                'department_name', CAST(nom_departement AS STRING))) AS best
              FROM {_files(postal_path)} WHERE nom_region IS NOT NULL GROUP BY 1)""",
        "dim_dates": f"""
            SELECT CAST(d AS TIMESTAMP) AS timestamp_date, CAST(day(d) AS BIGINT) AS day,
                   CAST(month(d) AS BIGINT) AS month, CAST(year(d) AS BIGINT) AS year,
                   CAST(quarter(d) AS BIGINT) AS quarter, CAST(weekofyear(d) AS BIGINT) AS iso_week,
                   CAST(dayofweek(d) AS BIGINT) AS day_of_week, CAST(dayofyear(d) AS BIGINT) AS day_of_year,
                   date_format(d, 'yyyy-MM-dd') AS date, date_format(d, 'yyyy-MM') AS year_month,
                   TIMESTAMP '{as_of.isoformat(sep=" ")}+00:00' AS built_at
            FROM (SELECT explode(sequence(DATE '{models.CALENDAR_START}', DATE '{models.CALENDAR_END}')) AS d)""",
        "dim_qualifications": f"""
            SELECT DISTINCT qualification_id, qualification_label FROM {offers} WHERE qualification_id IS NOT NULL""",
        "dim_sectors": f"""
            SELECT DISTINCT naf_code AS naf_id, activity_sector_code AS sector_code, activity_sector_label AS sector_label
            FROM {offers} WHERE naf_code IS NOT NULL""",
        "dim_locations": f"""
            SELECT * FROM {database}.stg_postal_codes
            WHERE postal_code IN (SELECT DISTINCT workplace_postal_code FROM {offers})""",
        "dim_skills": f"""
            SELECT skill_id, min(named_struct('unnamed', label IS NULL, 'fewer', -n, 'label', label)).label AS skill_label
            FROM (SELECT code AS skill_id, libelle AS label, count(*) AS n
                  FROM (SELECT inline(competences) FROM {offers}) WHERE code IS NOT NULL GROUP BY code, libelle)
            GROUP BY skill_id""",
        "dim_formations": f"""
            SELECT formation_id, best.domaineLibelle AS domain_label, best.niveauLibelle AS level_label
            FROM (SELECT codeFormation AS formation_id, min(struct(domaineLibelle, niveauLibelle)) AS best
                  FROM (SELECT inline(formations) FROM {offers}) WHERE codeFormation IS NOT NULL GROUP BY codeFormation)""",
        "fct_offers": f"SELECT {fact} FROM {offers}",
    }


def _files(path: str) -> str:
    """The Parquet files under ``path`` as a relation that is listed anew by each query."""
    return "parquet.`" + path.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_views(spark: SparkSession, definitions: dict[str, str], database: str) -> None:
    """Create or replace each view, with its description."""
    for name, query in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} COMMENT {_literal(DESCRIPTIONS[name])} AS {query}")


def publish_table(
    df: DataFrame, name: str, database: str, folder: str, key: str | None = None, buckets: int = 8
) -> None:
    """Write ``df`` to a new folder under ``folder`` and let the table ``name`` show it from then on.

    With ``key`` the table is bucketed: grouping or joining it by the key needs no shuffle.  The
    name changes hands only after everything is written.  Files of earlier publications stay where
    they are, for queries that still read them.  A table whose files belong to the catalog was not
    published here, and is refused instead of dropped.
    """
    spark = df.sparkSession
    target = f"{database}.{name}"
    if spark.catalog.tableExists(target) and spark.catalog.getTable(target).tableType != "EXTERNAL":
        raise ValueError(f"{target} exists and is not a published table")
    publication = uuid.uuid4().hex[:12]
    fresh = f"{target}_{publication}"
    if key:
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    else:
        writer = df.write
    writer.format("parquet").option("path", f"{folder}/{publication}").saveAsTable(fresh)
    spark.sql(f"COMMENT ON TABLE {fresh} IS {_literal(DESCRIPTIONS[name])}")
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {target}")


def published_models(spark: SparkSession, database: str) -> DataFrame:
    """(model, kind, description, columns, rows) of every model, as its name shows it now."""
    result = None
    for name in DESCRIPTIONS:
        entry = spark.catalog.getTable(f"{database}.{name}")
        model = spark.table(f"{database}.{name}")
        row = model.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"),
            F.lit("view" if entry.tableType == "VIEW" else "table").alias("kind"),
            F.lit(entry.description).alias("description"),
            F.lit(len(model.columns)).cast("long").alias("columns"),
            "rows",
        )
        result = row if result is None else result.unionByName(row)
    return result
