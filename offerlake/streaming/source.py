"""The landing zone of API result pages as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.session import configure
from offerlake.sources.tables import is_directory


def landed_pages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed requests from Parquet files at ``path``.

    ``path`` is a landing folder, or a single landed file, whose folder is then
    watched for that file name only.  The schema is declared: a file stream
    cannot change its schema while running.
    """
    configure(spark)
    reader = spark.readStream.schema(schemas.PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
