"""Views over the raw offer history: versions, partitions, completeness, point-in-time state.

These read the raw history (not the staged models) because they describe how
offers were loaded: repeated rows, versions per id, search keys and days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake import schemas
from offerlake.functions import parse_instant, utc_day
from offerlake.plans.models import as_of_literal, conform, latest_version_order
from offerlake.operators import first_per_key

# Raw fields whose completeness is tracked per partition; list fields also
# report how often they hold an empty list.
PROFILED_FIELDS = (
    "intitule", "description", "dateActualisation", "lieuTravail", "lieuTravail.codePostal",
    "lieuTravail.latitude", "romeCode", "entreprise", "entreprise.nom", "typeContrat",
    "qualificationCode", "codeNAF", "salaire", "salaire.libelle", "offresManqueCandidats",
    "competences", "formations", "langues", "permis", "qualitesProfessionnelles",
)
LIST_FIELDS = ("competences", "formations", "langues", "permis", "qualitesProfessionnelles")


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 128-bit digest of whole rows, nested values and NULL positions included.

    Spark's column hashes skip NULLs, so rows that differ only in which field
    is NULL would hash alike.  Each column therefore contributes a NULL flag,
    and nested columns (structs, lists) are hashed through their JSON text,
    where a NULL inside them stays visible.  Scalar columns, long texts
    included, are hashed directly.  Two hashes with different prefixes give
    128 bits: equal rows have equal digests, two different rows share one
    with a probability near 2^-128, so counting distinct digests counts
    distinct rows while shuffling 16 bytes per row instead of the row.
    """
    names = columns or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    nested = (T.StructType, T.ArrayType, T.MapType)
    values = [F.to_json(F.col(n)) if isinstance(types[n], nested) else F.col(n) for n in names]
    flags = F.concat_ws("", *[F.when(F.col(n).isNull(), F.lit("1")).otherwise(F.lit("0")) for n in names])
    return F.struct(
        F.xxhash64(flags, *values).alias("h1"),
        F.xxhash64(F.lit("#"), flags, *reversed(values)).alias("h2"),
    )


def version_stats(history: DataFrame) -> DataFrame:
    """Per offer id: rows, distinct parsed versions, update range, creation, search keys."""
    updated = parse_instant("dateActualisation")
    created = parse_instant("dateCreation")
    return history.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(updated).alias("versions"),
        F.min(updated).alias("first_update"),
        F.max(updated).alias("last_update"),
        F.min(created).alias("created_at"),
        F.count_distinct(schemas.SEARCH_KEY_COLUMN).alias("search_keys"),
        F.count_distinct(created).alias("creation_variants"),
    )


def partition_stats(history: DataFrame) -> DataFrame:
    """Per creation-day partition: rows, distinct ids, exact repeats, creation range, misfiled rows."""
    created = parse_instant("dateCreation")
    digest = row_digest(history)
    per_row = history.select(
        schemas.PARTITION_COLUMN, "id", created.alias("created"), digest.alias("digest")
    )
    main = per_row.groupBy(schemas.PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("digest").alias("distinct_rows"),
        F.min("created").alias("min_created"),
        F.max("created").alias("max_created"),
        F.count_if(~utc_day(F.col("created")).eqNullSafe(F.col(schemas.PARTITION_COLUMN))).alias("mismatched"),
    )
    return main.select(
        schemas.PARTITION_COLUMN,
        "rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "min_created",
        "max_created",
        "mismatched",
    )


def null_profile(history: DataFrame, fields: tuple[str, ...] = PROFILED_FIELDS) -> DataFrame:
    """Per partition and field: rows, NULLs, empty lists; one aggregate pass, then unpivoted."""
    history = conform(history, schemas.HISTORY_SCHEMA)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(fields):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
        empty = F.count_if(F.size(F.col(name)) == 0) if name in LIST_FIELDS else F.lit(0)
        aggs.append(empty.alias(f"e{i}"))
    wide = history.groupBy(schemas.PARTITION_COLUMN).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(f"n{i}").cast("long").alias("nulls"), F.col(f"e{i}").cast("long").alias("empty"))
            for i, name in enumerate(fields)
        ]
    )
    return wide.select(schemas.PARTITION_COLUMN, "rows", F.inline(cells)).select(
        schemas.PARTITION_COLUMN, "field", "rows", "nulls", "empty"
    )


def approx_distinct_per_partition(
    history: DataFrame, relative_error: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Rows and an estimated distinct id count per partition, within a few percent everywhere.

    Large partitions use HyperLogLog++ (a fixed-size sketch per partition, so
    almost nothing is shuffled).  On a partition of a handful of rows a single
    register collision is already a large relative error, so partitions with
    fewer than ``exact_below`` rows are counted exactly; the semi join on the
    partition column lets the scan read only those small partitions.
    """
    key = schemas.PARTITION_COLUMN
    sketch = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd=relative_error).alias("approx"),
    )
    small = sketch.where(F.col("rows") < exact_below).select(key)
    exact = (
        history.join(small, on=key, how="left_semi")
        .groupBy(key)
        .agg(F.count_distinct("id").alias("exact"))
    )
    return sketch.join(exact, on=key, how="left").select(
        key, "rows", F.coalesce("exact", "approx").cast("double").alias("approx_offers")
    )


def state_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each offer that was current at instant ``at``."""
    at_lit = as_of_literal(at)
    created = parse_instant("dateCreation")
    updated = parse_instant("dateActualisation")
    visible = history.where((created <= at_lit) & (updated.isNull() | (updated <= at_lit)))
    current = first_per_key(visible, "id", latest_version_order())
    return current.select(
        "id",
        parse_instant("dateCreation").alias("created_at"),
        parse_instant("dateActualisation").alias("updated_at"),
        schemas.SEARCH_KEY_COLUMN,
        "intitule",
        F.col("romeCode").alias("rome_code"),
    )


def location_coverage(history: DataFrame, postal: DataFrame) -> DataFrame:
    """Per search key of the current versions: postal code, known code and geolocation coverage."""
    current = first_per_key(history, "id", latest_version_order()).select(
        schemas.SEARCH_KEY_COLUMN,
        F.col("lieuTravail.codePostal").alias("postal_code"),
        F.col("lieuTravail.latitude").alias("lat"),
        F.col("lieuTravail.longitude").alias("lon"),
    )
    joined = current.join(postal.select("postal_code", "department_code"), on="postal_code", how="left")
    known = F.col("department_code").isNotNull()
    return joined.groupBy(schemas.SEARCH_KEY_COLUMN).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("postal_code").alias("with_postal_code"),
        F.count_if(known).alias("known_postal_code"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("with_geolocation"),
        F.count_if(known & (F.col("department_code") != F.col(schemas.SEARCH_KEY_COLUMN))).alias("key_mismatch"),
    )


def offers_by_department(history: DataFrame, postal: DataFrame) -> DataFrame:
    """Current offers per département: by workplace (postal lookup) and by search key."""
    current = first_per_key(history, "id", latest_version_order()).select(
        "id", schemas.SEARCH_KEY_COLUMN, F.col("lieuTravail.codePostal").alias("postal_code")
    )
    by_workplace = (
        current.join(postal.select("postal_code", "department_code"), on="postal_code", how="inner")
        .groupBy("department_code")
        .agg(F.count_distinct("id").alias("by_workplace"))
    )
    by_key = current.groupBy(F.col(schemas.SEARCH_KEY_COLUMN).alias("department_code")).agg(
        F.count(F.lit(1)).alias("by_search_key")
    )
    both = by_workplace.join(by_key, on="department_code", how="full_outer")
    return both.select(
        "department_code",
        F.coalesce("by_workplace", F.lit(0)).cast("long").alias("by_workplace"),
        F.coalesce("by_search_key", F.lit(0)).cast("long").alias("by_search_key"),
    )
