"""A hand-worked example: six invented offers, a small postal file, expected values by hand.

Covers the latest-version pick, duplicates, NULL and unknown keys, label ties,
ages across midnight, the capital-region flag, the zero-filled metric, the
check suite and the star-join fan-out.  All names and values are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from offerlake import schemas
from pyspark.sql import functions as F
from offerlake.plans import quality
from offerlake.plans.build import ModelBuild
from offerlake.plans.ingest import cursor_of, high_water_mark
from offerlake.sources.tables import postal_codes_csv

AS_OF = dt.datetime(2024, 1, 3, 8, 0, 0)

# Invented postal lookup: padding, two towns per code, an exact repeat,
# a code under two départements in two regions, and a code without region.
POSTAL_CSV = """code_postal;code_departement;libelle;nom_departement;nom_region
75001;75;PARIS 01;Paris;Ile-de-France
1000;01;VILLE B;Ain;Auvergne-Rhône-Alpes
1000;01;VILLE A;Ain;Auvergne-Rhône-Alpes
20000;2A;AJACCIO;Corse-du-Sud;Corse
20000;2A;AJACCIO;Corse-du-Sud;Corse
05110;05;VILLE C;Hautes-Alpes;Provence-Alpes-Côte d'Azur
05110;26;VILLE D;Drôme;Auvergne-Rhône-Alpes
98000;99;MONACO;;
"""


def _offer(id_, created, updated, postal, naf=None, sector=None, qual=None, skills=None, trainings=None):
    return {
        "id": id_,
        "intitule": "Offre",
        "dateCreation": created,
        "dateActualisation": updated,
        "lieuTravail": None if postal is None else {"codePostal": postal, "latitude": 48.86, "longitude": 2.35},
        "romeCode": "R1",
        "typeContrat": "CDI",
        "qualificationCode": qual,
        "qualificationLibelle": None if qual is None else f"L{qual}",
        "codeNAF": naf,
        "secteurActivite": sector,
        "secteurActiviteLibelle": None if sector is None else f"L{sector}",
        "competences": None if skills is None else [{"code": c, "libelle": l} for c, l in skills],
        "formations": None if trainings is None else [
            {"codeFormation": c, "domaineLibelle": d, "niveauLibelle": n} for c, d, n in trainings
        ],
        "departement_recherche": "75",
        "date_creation": dt.date.fromisoformat(created[:10]),
    }


OFFERS = [
    _offer("A", "2024-01-01T09:00:00Z", "2024-01-01T09:00:00Z", "20000", "62.01Z", "62", "9", [("S3", "Obsolete")]),
    _offer("A", "2024-01-01T09:00:00Z", "2024-01-02T09:00:00.000Z", "75001", "62.01Z", "62", "9",
           [("S1", "SQL"), ("S2", "Python")]),
    _offer("B", "2024-01-01T23:00:00Z", "2024-01-01T23:00:00Z", "01000", "62.01Z", "62", "9",
           [("S1", "SQL"), (None, "Free text")], [("F1", "IT", "Master")]),
    _offer("B", "2024-01-01T23:00:00Z", "2024-01-01T23:00:00Z", "01000", "62.01Z", "62", "9",
           [("S1", "SQL"), (None, "Free text")], [("F1", "IT", "Master")]),
    _offer("C", "2024-01-02T23:00:00Z", "2024-01-02T23:00:00Z", "75001", skills=[("S1", "sql"), ("S2", "Pandas")],
           trainings=[("F1", "IT", "Bachelor"), (None, "Other", "Basic")]),
    _offer("D", "2024-01-02T10:00:00Z", "2024-01-02T10:00:00Z", "98000", "56.10A", "56", "6", [], []),
    _offer("E", "2024-01-02T11:00:00Z", "2024-01-02T11:00:00Z", None),
    _offer("F", "2023-12-31T12:00:00Z", "2023-12-31T12:00:00Z", "75001"),
]
FANOUT = _offer("G", "2024-01-03T07:00:00Z", "2024-01-03T07:00:00Z", "75001", "62.01Z", "63")


def _history(spark, offers):
    rows = [{f.name: o.get(f.name) for f in schemas.HISTORY_SCHEMA.fields} for o in offers]
    return spark.createDataFrame(rows, schemas.HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def postal(spark):
    folder = tempfile.mkdtemp(prefix="postal-csv-")
    with open(os.path.join(folder, "codes_postaux.csv"), "w", encoding="utf-8") as out:
        out.write(POSTAL_CSV)
    return postal_codes_csv(spark, folder)


@pytest.fixture(scope="module")
def build(spark, postal):
    return ModelBuild(spark, _history(spark, OFFERS), postal, AS_OF)


def test_staging(build):
    staged = {r.job_offer_id: r for r in build.stg_offers.collect()}
    assert sorted(staged) == ["A", "B", "C", "D", "E", "F"]
    assert staged["A"].workplace_postal_code == "75001"
    assert staged["A"].workplace_geolocation == "48.860000,2.350000"
    postal = {r.postal_code: r for r in build.stg_postal_codes.collect()}
    assert sorted(postal) == ["01000", "05110", "20000", "75001"]
    assert postal["01000"].city_name == "VILLE A"
    assert postal["05110"].city_name == "VILLE D"


def test_dimensions(build):
    assert build.dim_qualifications.count() == 2
    assert build.dim_sectors.count() == 2
    assert sorted(r.postal_code for r in build.dim_locations.collect()) == ["01000", "75001"]
    assert {r.skill_id: r.skill_label for r in build.dim_skills.collect()} == {"S1": "SQL", "S2": "Pandas"}
    assert [tuple(r) for r in build.dim_formations.collect()] == [("F1", "IT", "Bachelor")]


def test_mart(build):
    mart = {r.job_offer_id: r for r in build.mart_offers.collect()}
    assert len(mart) == 6 and build.mart_offers.count() == 6
    assert {k: r.days_since_creation for k, r in mart.items()} == {"A": 1, "B": 1, "C": 0, "D": 0, "E": 0, "F": 2}
    assert {k for k, r in mart.items() if r.is_idf} == {"A", "C", "F"}


def test_metric(build):
    rows = build.metric_region_daily.collect()
    assert len(rows) == 9
    counts = {(r.day, r.region_name): r.nb_offers for r in rows if r.nb_offers}
    assert counts == {(1, "Ile-de-France"): 1, (2, "Ile-de-France"): 1, (1, "Auvergne-Rhône-Alpes"): 1}


def test_checks(build):
    report = {(r.model, r.column, r.check): r for r in quality.suite_report(build).collect()}
    failing = {k: r.failures for k, r in report.items() if r.status != "pass"}
    assert len(report) == 36
    assert failing == {("mart_offers", "postal_code", "relationships"): 1}


def test_mark_and_cursor(spark):
    marks = high_water_mark(_history(spark, OFFERS))
    row = marks.select("last_creation", cursor_of(F.col("last_creation")).alias("cursor")).first()
    assert row.last_creation == dt.datetime(2024, 1, 2, 23, 0)
    assert row.cursor == dt.datetime(2024, 1, 2, 17, 0)


def test_fanout(spark, postal):
    build = ModelBuild(spark, _history(spark, OFFERS + [FANOUT]), postal, AS_OF)
    assert build.dim_sectors.count() == 3
    assert build.mart_offers.count() == 10
    repeated = quality.repeated_values(build.mart_offers, "mart_offers", "job_offer_id")
    assert sorted(r.value for r in repeated.collect()) == ["A", "B", "G"]
    assert sum(r.nb_offers for r in build.metric_region_daily.collect()) == 7


def test_error_severity_blocks_publishing(spark, postal):
    from offerlake.jobs.publish import check_and_publish
    from offerlake.streaming.versioned import VersionedTable

    target = tempfile.mkdtemp(prefix="publish-")
    build = ModelBuild(spark, _history(spark, OFFERS), postal, AS_OF)
    _, published = check_and_publish(build, target)
    assert published
    before = build.mart_offers.count()

    changed = ModelBuild(spark, _history(spark, OFFERS + [FANOUT]), postal, AS_OF)
    report, published = check_and_publish(
        changed, target, {("mart_offers", "job_offer_id", "unique"): "error"}
    )
    assert not published
    status = {(r.model, r.column, r.check): r.status for r in report.collect()}
    assert status[("mart_offers", "job_offer_id", "unique")] == "error"
    # The tables published by the first build are left as they were.
    assert VersionedTable(spark, f"{target}/mart_offers").read().count() == before
    assert VersionedTable(spark, f"{target}/check_report").latest_version() == 1


def test_publishing_counts_violations_while_it_writes_each_table_once(spark, postal):
    from pathlib import Path

    from offerlake.jobs.publish import check_and_publish

    target = tempfile.mkdtemp(prefix="publish-")
    report, _ = check_and_publish(ModelBuild(spark, _history(spark, OFFERS), postal, AS_OF), target)
    expected = quality.suite_report(ModelBuild(spark, _history(spark, OFFERS), postal, AS_OF))
    assert sorted(report.collect()) == sorted(expected.collect())
    assert report.where("check = 'relationships' AND failures > 0").count() == 1
    for name in ("mart_offers", "metric_region_daily"):
        assert len(list(Path(target, name).glob("v-*"))) == 1


def test_counts_of_rows_read_once_match_the_anti_join(spark, postal):
    build = ModelBuild(spark, _history(spark, OFFERS), postal, AS_OF)
    rows = quality.CountedRows(build, "mart_offers", quality.DECLARED_CHECKS)
    assert rows.rows.columns == build.mart_offers.columns
    rows.rows.write.parquet(tempfile.mkdtemp(prefix="counted-") + "/mart")
    related = [c for c in quality.DECLARED_CHECKS if c.check == "relationships"]
    orphans = {c: quality.orphans(build.mart_offers, c.column, build.model(c.parent[0]), c.parent[1]).count() for c in related}
    assert {c: rows.failures[c] for c in related} == orphans
