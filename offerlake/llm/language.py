"""Language of texts: multinomial naive Bayes over hashed character n-grams.

The log-probability matrix (n-gram buckets by languages) has a fixed size and is sent to every
task; texts are scored in batches by gathering and summing its rows in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.corpus import in_share, share_of

# The model is fitted on at most about this many texts.
FIT_ROWS = 10_000
# Rarer languages are sampled up to this number of texts each.
LEAST_ROWS = 200
BUCKET_BITS = 15
GRAM_CHARS = (1, 2, 3)
UNDETERMINED = "und"
SLICE_CHARS = 1 << 18

RESULT_TYPE = "lang_pred string, score double"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probability: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def _buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text, slice by slice; digits and marks count as spaces."""
    for at in range(0, len(text), SLICE_CHARS):
        part = text[max(at - max(GRAM_CHARS) + 1, 0) : at + SLICE_CHARS].lower()
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = (code >= 128) | ((code >= 97) & (code <= 122))
        code = np.where(letter, code, np.uint32(32))
        gram = np.zeros(len(code), dtype=np.uint32)
        for n in range(1, max(GRAM_CHARS) + 1):
            gram = gram[: len(code) - n + 1] * np.uint32(0x01000193) + code[n - 1 :]
            if n in GRAM_CHARS:
                yield ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on texts (``text``, ``lang``); the caller bounds their number (FIT_ROWS).

    Rows without text or language are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for buckets in _buckets(text):
                    total += np.bincount(buckets, minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            buckets, counts = np.append(used, -1), np.append(total[used], texts[lang])
            yield pa.record_batch(
                [pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(counts)], names=["lang", "bucket", "n"]
            )

    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = (
        usable.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((1 << BUCKET_BITS, len(languages)))
    texts = counts["bucket"] < 0
    column = counts["lang"].map({lang: k for k, lang in enumerate(languages)})
    table[counts["bucket"][~texts].astype(int), column[~texts].astype(int)] = counts["n"][~texts]
    prior = np.ones(len(languages))
    prior[column[texts].astype(int)] += counts["n"][texts]
    table += 0.1
    return LanguageModel(
        languages, np.log(table / table.sum(0)).astype(np.float32) if languages else table, np.log(prior / prior.sum())
    )


def language_of(model: LanguageModel, text: str = "text"):
    """Struct column ``lang_pred``, ``score`` (its posterior probability).

    A null text or one without a letter is ``und`` with score 0.
    """

    @F.pandas_udf(RESULT_TYPE)
    def predict(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, has_letter in batches:
            langs, scores = [], []
            for t, letters in zip(texts, has_letter):
                if not letters or not model.languages:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = model.log_prior.copy()
                for buckets in _buckets(t):
                    total += model.log_probability[buckets].sum(0, dtype=np.float64)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    return predict(F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def training_sample(docs: DataFrame, usable, rows: int = FIT_ROWS, least: int = LEAST_ROWS) -> DataFrame:
    """About ``rows`` texts that meet ``usable``, and about ``least`` of each language or all it has."""
    known = docs.where(usable & F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return known.select("text", "lang")
    total = sum(sizes.values())
    shares = [F.lit(x) for lang, n in sizes.items() for x in (lang, max(share_of(rows, total), share_of(least, n)))]
    return known.where(in_share("doc_id", F.create_map(*shares)[F.col("lang")])).select("text", "lang")
