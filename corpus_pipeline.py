"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns a table, which is stored as
Parquet and read again as the documents of the next stage.  All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import benchmark_overlap, exact_copies, jobs, near_copies, packing, toxicity
from offerlake.llm.corpus import bound_batches, read, written


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic."""
    bound_batches(spark)
    model = jobs.toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_copies.exact_copies(docs, carry=True).where("kept").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    bound_batches(spark)
    surplus = written(near_copies.near_copies(docs).where("doc_id <> class_id").select("doc_id").distinct(), "surplus")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    bound_batches(spark)
    found = benchmark_overlap.benchmark_overlap(docs, read(spark, sf_dir, "benchmark"))
    return found.where(~jobs.is_contaminated(F.col("overlap"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their places in training sequences."""
    bound_batches(spark)
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
