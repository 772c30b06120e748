"""Passages of benchmark items inside documents, by a prefix-filtered set join.

An item's windows are its runs of 13 consecutive words (an item of fewer words is one window).
A document contains a window only if it contains every word of it, so the rarest word is a
sufficient prefix: each window is filed under that word, and only documents with the word meet
the window.  The word's position in the window fixes where the passage would start; length and
position bounds drop what cannot fit, and the whole passage is then compared word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.corpus import written
from offerlake.llm.shingles import word_bytes

WINDOW_WORDS = 13
# Items are sent to the tasks in blocks of at most about this many bytes of text.
BLOCK_BYTES = 16 << 20

OVERLAP_TYPE = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


class WindowIndex(NamedTuple):
    """Windows by their rarest word: (position of that word in the window, its words, item ids)."""

    by_word: dict[bytes, list[tuple[int, list[bytes], list[str]]]]


def build_index(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> WindowIndex:
    texts = [(item, word_bytes(text).split()) for item, text in items]
    frequency = Counter(w for _, words in texts for w in words)
    windows: dict[tuple[bytes, ...], set[str]] = {}
    for item, words in texts:
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + window]), set()).add(item)
    by_word: dict[bytes, list] = {}
    for words, found_in in windows.items():
        at = min(range(len(words)), key=lambda k: (frequency[words[k]], words[k], k))
        by_word.setdefault(words[at], []).append((at, list(words), sorted(found_in)))
    return WindowIndex(by_word)


def find_windows(index: WindowIndex, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged word ranges (end exclusive) inside any window, and the items found."""
    words = word_bytes(text).split()
    by_word = index.by_word
    ranges, items = [], set()
    for here in [k for k, word in enumerate(words) if word in by_word]:
        for at, passage, found_in in by_word[words[here]]:
            start, end = here - at, here - at + len(passage)
            if start >= 0 and end <= len(words) and words[start:end] == passage:
                ranges.append((start, end))
                items.update(found_in)
    return len(words), merge_ranges(ranges), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(index: WindowIndex):
    @F.pandas_udf(OVERLAP_TYPE)
    def scan(texts: pd.Series) -> pd.DataFrame:
        results = [find_windows(index, t) for t in texts]
        return pd.DataFrame(
            {
                "n_words": [n for n, _, _ in results],
                "hits": [[{"start": s, "end": e} for s, e in ranges] for _, ranges, _ in results],
                "items": [sorted(items) for _, _, items in results],
            }
        )

    return scan


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, one in the driver's memory at a time."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull()
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        yield [(r.item, r.text) for r in block.toLocalIterator()]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    item: str = "item_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a column ``overlap``: ``n_words``, ``hits`` (word ranges), ``items`` (sorted ids).

    A null text has no words.  Items without words or id match nothing; an empty benchmark hits
    nothing.  An input column of that name is replaced.  A benchmark beyond ``block_bytes`` is
    matched block by block, each against every document.
    """
    found = None
    for items in _blocks(benchmark, item, text, block_bytes):
        scan = _scan(build_index(items, window))
        if found is None:
            found = docs.withColumn("overlap", scan(F.col("text")))
            continue
        more = written(found, "overlap").withColumn("_more", scan(F.col("text")))
        found = more.withColumn(
            "overlap",
            F.struct(
                F.col("overlap.n_words").alias("n_words"),
                _union(F.concat("overlap.hits", "_more.hits")).alias("hits"),
                F.array_sort(F.array_union("overlap.items", "_more.items")).alias("items"),
            ),
        ).drop("_more")
    return found


def _union(ranges):
    """Word ranges merged where they touch."""

    def step(done, r):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        return F.when(
            r["start"] <= last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        ).otherwise(F.concat(done, F.array(r)))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(F.array_sort(ranges), empty, step)


def hit_words(overlap):
    """Number of words inside any occurrence of a window."""
    return F.aggregate(overlap["hits"], F.lit(0).cast("long"), lambda n, r: n + (r["end"] - r["start"]).cast("long"))
