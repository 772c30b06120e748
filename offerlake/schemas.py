"""Declared schemas of the raw inputs.

The offer schema lists the raw API fields the models read, with their types.
Declared fields always have the same type; whatever else an offer carries is
kept as it is in one VARIANT column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SKILL = _struct(("code", S), ("libelle", S), ("exigence", S))
FORMATION = _struct(("codeFormation", S), ("domaineLibelle", S), ("niveauLibelle", S), ("exigence", S))
LABELLED = _struct(("libelle", S), ("exigence", S))
QUALITY = _struct(("libelle", S), ("description", S))

# Raw offer fields as the offer API names them (note the lower-case "l" of
# appellationlibelle), in the order the history stores them.
OFFER_SCHEMA = _struct(
    ("id", S),
    ("intitule", S),
    ("description", S),
    ("dateCreation", S),
    ("dateActualisation", S),
    ("lieuTravail", _struct(("libelle", S), ("latitude", D), ("longitude", D), ("codePostal", S), ("commune", S))),
    ("romeCode", S),
    ("romeLibelle", S),
    ("appellationlibelle", S),
    ("entreprise", _struct(("nom", S), ("description", S), ("entrepriseAdaptee", B))),
    ("typeContrat", S),
    ("typeContratLibelle", S),
    ("natureContrat", S),
    ("experienceExige", S),
    ("experienceLibelle", S),
    ("experienceCommentaire", S),
    ("formations", T.ArrayType(FORMATION, True)),
    ("langues", T.ArrayType(LABELLED, True)),
    ("permis", T.ArrayType(LABELLED, True)),
    ("competences", T.ArrayType(SKILL, True)),
    ("salaire", _struct(("libelle", S), ("complement1", S))),
    ("dureeTravailLibelle", S),
    ("dureeTravailLibelleConverti", S),
    ("alternance", B),
    ("nombrePostes", L),
    ("accessibleTH", B),
    ("qualificationCode", S),
    ("qualificationLibelle", S),
    ("codeNAF", S),
    ("secteurActivite", S),
    ("secteurActiviteLibelle", S),
    ("qualitesProfessionnelles", T.ArrayType(QUALITY, True)),
    ("deplacementCode", S),
    ("deplacementLibelle", S),
    ("offresManqueCandidats", B),
)

# Columns the loader adds to every history row.
SEARCH_KEY_COLUMN = "departement_recherche"
PARTITION_COLUMN = "date_creation"
# Everything an offer carries beyond the declared fields, as one VARIANT object.
OTHER_FIELDS = "other_fields"
HISTORY_SCHEMA = T.StructType(
    list(OFFER_SCHEMA.fields)
    + [T.StructField(SEARCH_KEY_COLUMN, S, True), T.StructField(PARTITION_COLUMN, T.DateType(), True)]
)

# One landed API request per row.
PAGE_SCHEMA = _struct(
    ("request_id", L),
    ("run_id", L),
    ("departement", S),
    ("range_start", L),
    ("status", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("body", S),
)

# Raw postal lookup: every column is text so that leading zeros and codes such
# as 2A survive.
POSTAL_COLUMNS = (
    "code_postal",
    "code_departement",
    "libelle",
    "nom_departement",
    "nom_region",
    "code_commune_insee",
    "code_commune",
)
POSTAL_SCHEMA = _struct(*[(name, S) for name in POSTAL_COLUMNS])

SEARCH_KEY_SCHEMA = _struct(("departement", S), ("label", S))


def type_conflicts(current: T.StructType, incoming: T.StructType, prefix: str = "") -> list[str]:
    """Fields present in both schemas with incompatible types.

    New and missing fields are allowed; a changed type is not.  A field whose
    incoming type is entirely unknown (``NullType``) is not a conflict.
    """
    conflicts = []
    current_by_name = {f.name: f.dataType for f in current.fields}
    for field in incoming.fields:
        old = current_by_name.get(field.name)
        new = field.dataType
        if old is None or isinstance(new, T.NullType) or isinstance(old, T.NullType):
            continue
        path = prefix + field.name
        if isinstance(old, T.StructType) and isinstance(new, T.StructType):
            conflicts += type_conflicts(old, new, path + ".")
        elif isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
            if isinstance(old.elementType, T.StructType) and isinstance(new.elementType, T.StructType):
                conflicts += type_conflicts(old.elementType, new.elementType, path + "[].")
            elif old.elementType != new.elementType and not isinstance(new.elementType, T.NullType):
                conflicts.append(f"{path}: {old.simpleString()} -> {new.simpleString()}")
        elif old != new:
            conflicts.append(f"{path}: {old.simpleString()} -> {new.simpleString()}")
    return conflicts
