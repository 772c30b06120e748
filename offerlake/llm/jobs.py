"""Jobs over the corpus tables of a folder: documents, pages, labels and benchmark.

Each job applies one operator to a whole table and returns a compact result: ids, counts and
digests of what the operator found.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import (
    benchmark_overlap,
    credentials,
    exact_copies,
    fill_in_middle,
    filter_audit,
    language,
    main_text,
    near_copies,
    packing,
    personal_data,
    quality_rules,
    toxicity,
    web_archive,
)
from offerlake.llm.corpus import held_out, read, written
from offerlake.session import scratch_dir


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_main_text(read(spark, root, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def _rendered(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = personal_data.personal_data(read(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    always = F.filter(spans, lambda s: s["kind"].isin(personal_data.BASE_KINDS))
    return docs.select(
        "doc_id",
        *(_counted(always, kind) for kind in personal_data.BASE_KINDS),
        F.sha2(_rendered(always), 256).alias("base_sha256"),
        _rendered(spans).alias("spans"),
    )


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, those inside encoded parts too."""
    docs = credentials.credentials(read(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("credentials")
    plain = F.filter(spans, lambda s: s["plain"])
    return docs.select(
        "doc_id",
        *(_counted(plain, kind) for kind in credentials.KINDS),
        F.sha2(_rendered(plain), 256).alias("base_sha256"),
        _rendered(spans).alias("spans"),
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    pieces = packing.pack(read(spark, root, "documents"), packing.tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def is_contaminated(overlap: Column) -> Column:
    """Whether at least a twentieth of a document's words, and one at least, repeat benchmark items."""
    hit = benchmark_overlap.hit_words(overlap)
    return (hit > 0) & (hit * 20 >= overlap["n_words"])


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    overlap = F.col("overlap")
    return benchmark_overlap.benchmark_overlap(docs, read(spark, root, "benchmark")).select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        benchmark_overlap.hit_words(overlap).alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labels outside the held-out fold."""
    return toxicity.fit(toxicity.labelled_sample(docs, labels, ~held_out("doc_id", 5, 0)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read(spark, root, "labels"))
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), toxicity.toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(language.training_sample(docs, ~held_out("doc_id", 4, 2)))
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), language.language_of(model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among the documents."""
    return exact_copies.exact_copies(read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    folder = scratch_dir(spark, "archive")
    web_archive.make_folder(folder)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = written(web_archive.write_archive(read(spark, root, "pages"), folder, date), "archive-files")
    return web_archive.read_archive(files, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents with nearly the same words."""
    return near_copies.near_copies(read(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    found = F.col("quality")
    return quality_rules.quality(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(found[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")),
        (~found["base_failed"] & found["failed_rule"].isNull()).alias("kept"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents in every order."""
    return filter_audit.filter_audit(read(spark, root, "documents"), read(spark, root, "labels"))


def filled_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved to the end, and rebuilt from that."""
    filled = F.col("filled")
    return fill_in_middle.fill_in_middle(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        filled["n_lines"].alias("n"),
        filled["form"].alias("form"),
        filled["prefix_chars"].alias("prefix_chars"),
        filled["middle_chars"].alias("middle_chars"),
        F.sha2(filled["output"], 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(filled), 256).alias("restored_sha256"),
    )
