"""Toxicity of texts by weak supervision.

Many voters look at a text: one for each word beginning that toxic labelled texts use far more
often than clean ones, and one for each pattern of careless writing.  A generative model
estimates by expectation maximisation how often each voter fires on toxic and on clean texts,
with the annotator's label as one more fallible voter, and discounts voters that agree beyond
what the class explains.  Its posterior labels train a linear classifier on the voters, which
scores every text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.corpus import sampled
from offerlake.llm.shingles import word_bytes

# The model is fitted on at most about this many labelled texts.
FIT_ROWS = 20_000
PREFIX_BYTES = (4, 5, 6, 7, 8, 10)
MIN_SUPPORT = 5
# A word must be so many times more frequent in toxic texts, and beyond chance.
MIN_RATIO = 10
MIN_SIGNIFICANCE = 25.0
MAX_VOTERS = 256
PATTERNS = ("!!", "$$$", "###", " | ")
EM_ROUNDS = 20


class ToxicityModel(NamedTuple):
    beginnings: list[str]
    weights: np.ndarray
    bias: float


def _normal(text: str | None) -> str:
    """Words in lower case after single-byte separators; each character stands for one UTF-8 byte."""
    return " " + word_bytes((text or "").lower()).decode("latin-1")


def _beginnings(text: str | None) -> set[str]:
    words = set(_normal(text).split(" "))  # other white space may be part of a letter here
    return {w[:n] for w in words for n in PREFIX_BYTES if len(w) >= n}


def voters(beginnings: list[str]) -> int:
    """Number of voters: words, patterns, and one that fires with any of the words."""
    return len(beginnings) + len(PATTERNS) + 1


class Voters:
    """Which voters fire on a text."""

    def __init__(self, beginnings: list[str]) -> None:
        import ahocorasick

        self.size = voters(beginnings)
        self.offset = len(beginnings)
        self.automaton = ahocorasick.Automaton()
        for k, word in enumerate(beginnings):
            self.automaton.add_word(" " + word, k)
        if beginnings:
            self.automaton.make_automaton()

    def votes(self, text: str | None) -> np.ndarray:
        fired = np.zeros(self.size, dtype=np.uint8)
        if self.offset:
            for _, k in self.automaton.iter(_normal(text)):
                fired[k] = 1
        for k, pattern in enumerate(PATTERNS):
            fired[self.offset + k] = pattern in (text or "")
        fired[-1] = fired[: self.offset].any()
        return fired


def _significance(in_toxic: int, in_clean: int, share: float) -> float:
    """Log-likelihood ratio of a word's use against the share of toxic texts."""
    n = in_toxic + in_clean
    clean = in_clean * math.log(in_clean / (n * (1 - share))) if in_clean else 0.0
    return 2 * (in_toxic * math.log(in_toxic / (n * share)) + clean)


def _select(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> list[str]:
    """Beginnings typical of toxic texts; a longer one only if it tells clearly more than its own beginning."""
    share = toxic / (toxic + clean)
    chosen: dict[str, float] = {}
    for word, in_toxic, in_clean in sorted(counts, key=lambda c: (len(c[0]), c[0])):
        typical = in_toxic * clean >= MIN_RATIO * (in_clean + 0.5) * toxic
        score = _significance(in_toxic, in_clean, share)
        shorter = max((chosen.get(word[:n], 0.0) for n in range(1, len(word))), default=0.0)
        if typical and score >= MIN_SIGNIFICANCE and score > shorter * 1.1:
            chosen[word] = score
    return sorted(sorted(chosen, key=lambda w: (-chosen[w], w))[:MAX_VOTERS])


def posterior_labels(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, by the generative model over voters and annotator."""
    v = np.column_stack([votes, labels]).astype(float)
    q = np.where(labels == 1, 0.95, 0.05)
    discount = np.ones(v.shape[1])
    for _ in range(EM_ROUNDS):
        on = ((q @ v) + 0.5) / (q.sum() + 1)
        off = (((1 - q) @ v) + 0.5) / ((1 - q).sum() + 1)
        prior = np.clip(q.mean(), 1e-4, 1 - 1e-4)
        rest = v - (q[:, None] * on + (1 - q)[:, None] * off)
        norm = np.sqrt((rest**2).sum(0)) + 1e-9
        agreement = np.clip((rest.T @ rest) / np.outer(norm, norm), 0, 1)
        discount = 1 / np.where(agreement > 0.1, agreement, 0).sum(0).clip(1)
        evidence = v * np.log(on / off) + (1 - v) * np.log((1 - on) / (1 - off))
        logit = np.log(prior / (1 - prior)) + evidence @ discount
        q = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return q


def train_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - target) + penalty * w)
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on labelled texts (``text``, ``toxic`` 0/1); the caller bounds their number (FIT_ROWS).

    Rows without a label are left out.  Without any toxic text the model has no words and
    scores every text alike.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic].update(_beginnings(text))
                seen[toxic][""] += 1
        words = list(seen[0].keys() | seen[1].keys())
        yield pa.record_batch(
            [pa.array(words, pa.string()), *(pa.array([seen[k][w] for w in words], pa.int64()) for k in (1, 0))],
            names=["word", "in_toxic", "in_clean"],
        )

    counts = labelled.mapInArrow(count, "word string, in_toxic long, in_clean long")
    frequent = (
        counts.groupBy("word")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where((F.col("word") == "") | ((F.col("in_toxic") >= MIN_SUPPORT) & (F.col("in_toxic") * 3 >= F.col("in_clean"))))
        .collect()
    )
    totals = next((r for r in frequent if r.word == ""), None)
    toxic, clean = (totals.in_toxic, totals.in_clean) if totals else (0, 0)
    beginnings = _select([tuple(r) for r in frequent if r.word], toxic, clean) if toxic else []

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        panel = Voters(beginnings)
        for batch in batches:
            fired = [panel.votes(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(fired, pa.binary()), batch["toxic"]], names=["votes", "toxic"])

    rows = labelled.mapInArrow(vote, "votes binary, toxic int").collect()
    size = voters(beginnings)
    if not rows:
        return ToxicityModel([], np.zeros(size), 0.0)
    votes = np.frombuffer(b"".join(bytes(r.votes) for r in rows), dtype=np.uint8).reshape(len(rows), size)
    labels = np.array([r.toxic for r in rows])
    weights, bias = train_linear(votes, posterior_labels(votes, labels))
    # The posterior ranks texts well but may lie low as a whole; the labels set its scale.
    (scale,), shift = train_linear((votes @ weights + bias)[:, None], labels, ridge=1e-3)
    scale = max(scale, 1e-3)
    return ToxicityModel(beginnings, weights * scale, bias * scale + shift)


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """Column with the probability (0 to 1) that a text is toxic; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        panel = Voters(model.beginnings)
        for texts in batches:
            logits = np.array([model.weights @ panel.votes(t) + model.bias for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(F.col(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable, rows: int = FIT_ROWS) -> DataFrame:
    """About ``rows`` labelled texts, spread evenly by a hash of ``doc_id``.

    ``usable`` is a condition on ``doc_id`` that a label must meet.  Only the sampled labels meet
    the texts, so the join broadcasts a table of bounded size.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = sampled(known, "doc_id", rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
