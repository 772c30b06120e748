"""Models published under their names: every session reads them, views follow the files."""

from __future__ import annotations

import os
import tempfile

import pytest

from offerlake.jobs.publish import publish_named_models
from offerlake.plans import named_models
from offerlake.plans.build import MODEL_NAMES, ModelBuild
from offerlake.session import configure, scratch_dir
from tests.conftest import rows_of, same_rows


@pytest.fixture()
def database(spark):
    name = "named_" + os.urandom(4).hex()
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.mark.parametrize("folder", ["small", "odd_untied"])
def test_new_session_reads_every_model_by_name(spark, request, folder, database):
    root = request.getfixturevalue(folder)
    spark.range(1).createOrReplaceTempView("stg_offers")  # a name taken in this session alone
    first = rows_of(publish_named_models(spark, root, database=database))
    assert [r[0] for r in first] == list(named_models.DESCRIPTIONS) and set(MODEL_NAMES) == {r[0] for r in first}
    assert {r[0] for r in first if r[1] == "table"} == {"mart_offers", "metric_region_daily"}
    assert all(r[2] for r in first)
    later = configure(spark.newSession())
    later.sql(f"USE {database}")
    build = ModelBuild.from_root(spark, root)
    for name, _, _, columns, rows in first:
        found, expected = later.table(name), build.model(name)
        assert found.dtypes == expected.dtypes and len(found.columns) == columns
        found_rows = rows_of(found)
        assert len(found_rows) == rows
        same_rows(found_rows, rows_of(expected))
    same_rows(rows_of(publish_named_models(spark, root, database=database)), first)
    assert spark.sql(f"SHOW TABLES IN {database}").where("NOT isTemporary").count() == len(first)


def test_views_follow_the_history_and_tables_stay(spark, small, database):
    root = tempfile.mkdtemp(prefix="offerlake-named-")
    for name in ("offer_history", "postal_codes"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    before = {r[0]: r[4] for r in rows_of(publish_named_models(spark, root, database=database))}
    history = spark.read.parquet(f"{root}/offer_history.parquet")
    history.limit(1).selectExpr("* EXCEPT (id)", "'made-up-id' AS id").select(*history.columns).write.mode(
        "append"
    ).parquet(f"{root}/offer_history.parquet")
    after = {r[0]: r[4] for r in rows_of(named_models.published_models(spark, database))}
    assert after["stg_offers"] == before["stg_offers"] + 1 and after["fct_offers"] == before["fct_offers"] + 1
    assert after["mart_offers"] == before["mart_offers"]


def test_grouping_the_mart_by_offer_needs_no_shuffle(spark, small, database):
    publish_named_models(spark, small, database=database)
    grouped = spark.table(f"{database}.mart_offers").groupBy("job_offer_id").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_a_table_of_somebody_else_is_refused(spark, database):
    spark.range(3).write.saveAsTable(f"{database}.mart_offers")
    with pytest.raises(ValueError, match="not a published table"):
        named_models.publish_table(spark.range(1), "mart_offers", database, scratch_dir(spark, "refused"))
    assert spark.table(f"{database}.mart_offers").count() == 3
