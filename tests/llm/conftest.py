"""Small made-up corpora with nulls, empty and very long texts, repeated rows and extra columns."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, overlap string, kept string, row int"


def sentence(seed: int, words: int = 60) -> str:
    """Made-up words in a made-up order, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents whose extra columns clash with names that the operators use."""
    base = sentence(1)
    texts = [
        base,
        base.upper(),
        base + " one more word",
        base,
        None,
        "",
        "É is a word",
        "é is a word",
        "two words",
        "Two Words!",
        sentence(2, 40_000),
        sentence(3) + " " + base[:150],
        " \n\t",
    ]
    rows = [(k, t, "x", "y", k) for k, t in enumerate(texts)]
    rows += [(3, base, "x", "y", 3), (None, base, "x", "y", 0), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
