"""Similarity join of texts on word shingles, by MinHash with Bayesian pruning and an exact check.

1. Texts with the same words count once from here on.
2. Each text gets MinHash values of its shingles.  Texts that agree on all values of a band
   share a bucket, and every two texts of a bucket are a candidate pair.
3. Buckets with more than a few texts hold variants of one template, where all pairs would be too
   many.  Their texts are joined on their rarest shingles instead: two similar texts must share one
   of them, early enough for the rest to reach the threshold.  Of the texts around a shingle each
   first meets the most typical one; after that, only texts that links do not connect yet are paired.
4. Candidates are compared a few MinHash values at a time; a pair is dropped as soon as the
   posterior probability of reaching the threshold falls below a tolerance.
5. The others are checked exactly on their whole texts; verified pairs are links, and linked texts
   form classes.
6. Similar texts are always of one class, so the links of each text are counted there, among all
   texts of its class.  Large classes are compared tile by tile; only counts leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.components import components
from offerlake.llm.corpus import written
from offerlake.llm.shingles import jaccard, mix, shingles_of, word_bytes, words_of

THRESHOLD = 0.8
BANDS, BAND_VALUES = 24, 6
# One byte of each of so many MinHash values is kept for the comparison.
COMPARED = 128
STEP = 16
TOLERANCE = 1e-4
# Buckets with more texts are searched by rare shingles.
CROWDED = 16
# Shingles are ordered by their counts in a table of this fixed size.
COUNT_BITS = 20
# Shingles of texts that recur in the exact check are kept up to this size.
KEPT_BYTES = 32 << 20
# A class is cut into tiles of about so many texts and characters; common shingles are counted in steps.
TILE_TEXTS, TILE_CHARS = 1024, 4 << 20
COUNTED_SHINGLES = 4096

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)


def minhash(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values, one row per text that has shingles, and the numbers of those texts."""
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.empty(0, int)
    values = np.empty((len(first), len(_FACTORS)), dtype=np.uint64)
    if len(first):
        for k, (factor, mask) in enumerate(zip(_FACTORS, _MASKS)):
            values[:, k] = np.minimum.reduceat((shingles ^ mask) * factor, first)
    return mix(values), owner[first]


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of values compared so far, the matches below which a pair is dropped.

    The similarity has a uniform prior; unequal values share a byte once in 256 times.
    """
    similarity = np.linspace(0, 1, 2001)
    match = similarity + (1 - similarity) / 256
    limits = []
    for n in range(STEP, COMPARED + 1, STEP):
        for m in range(n + 1):
            log_likelihood = m * np.log(match) + (n - m) * np.log(np.maximum(1 - match, 1e-300))
            posterior = np.exp(log_likelihood - log_likelihood.max())
            if posterior[similarity >= threshold].sum() / posterior.sum() >= tolerance:
                break
        limits.append(m)
    return limits


def compare(left: np.ndarray, right: np.ndarray, limits: list[int]) -> np.ndarray:
    """Matching values of each pair of rows; -1 for the pairs dropped on the way."""
    left = np.broadcast_to(left, right.shape)
    alive = np.arange(len(right))
    matches = np.zeros(len(right), dtype=np.int64)
    for k, limit in enumerate(limits):
        part = slice(k * STEP, (k + 1) * STEP)
        matches[alive] += (right[alive, part] == left[alive, part]).sum(1)
        alive = alive[matches[alive] >= limit]
    result = np.full(len(right), -1)
    result[alive] = matches[alive]
    return result


def _signatures(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``same_words``, ``bands``, ``bytes``) of every text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
            for some in _portions(texts):
                words, owner = words_of(texts[some])
                values, present = minhash(*shingles_of(words, owner))
                first = np.searchsorted(owner, present)
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(first, np.diff(np.append(first, len(words)))).astype(np.uint64)
                same = [
                    np.add.reduceat(mix(words + mix(place * np.uint64(2) + np.uint64(k))), first) if len(first) else first.astype(np.uint64)
                    for k in (0, 1)
                ]
                grouped = values.reshape(len(values), BANDS, BAND_VALUES)
                bands = np.zeros((len(values), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_VALUES):
                    bands = mix(bands + grouped[:, :, k])
                kept = (values[:, :COMPARED] & np.uint64(255)).astype(np.uint8)
                yield pa.record_batch(
                    [
                        pa.array(ids[some][present]),
                        pa.array([r.tobytes() for r in np.column_stack(same)], pa.binary()),
                        pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                        pa.array([r.tobytes() for r in kept], pa.binary()),
                    ],
                    names=["doc_id", "same_words", "bands", "bytes"],
                )

    return docs.mapInArrow(run, "doc_id long, same_words binary, bands array<long>, bytes binary")


def _portions(texts: list[str | None], chars: int = 1 << 19) -> Iterator[slice]:
    """Slices of about ``chars`` characters, so that numpy's arrays stay in the processor's cache."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _values(column: pa.Array | pd.Series) -> np.ndarray:
    """The kept MinHash bytes of many texts, one row each."""
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(len(column), COMPARED)


def _bucket_pairs(members: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Likely pairs (``a``, ``b``) within every ``bucket``; none has more than ``crowded`` texts."""
    limits = least_matches(threshold, TOLERANCE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            if not len(table):
                continue
            bucket, ids, values = table["bucket"].to_numpy(), table["doc_id"].to_numpy(), _values(table["bytes"].to_pylist())
            # The last bucket may go on in the next batch, so its rows are taken along; a pair of
            # rows that met before is not compared again.
            seen = 0 if rest is None else len(rest)
            for apart in range(1, min(crowded, len(ids))):
                first = np.flatnonzero(bucket[apart:] == bucket[:-apart])
                first = first[first + apart >= seen]
                first = first[compare(values[first], values[first + apart], limits) >= 0]
                yield pa.record_batch([pa.array(ids[first]), pa.array(ids[first + apart])], names=["a", "b"])
            rest = table.slice(int(np.flatnonzero(bucket == bucket[-1])[0]))

    members = members.select("bucket", "doc_id", "bytes").repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    return members.mapInArrow(run, "a long, b long")


def _likely(pairs: DataFrame, bytes_of: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose MinHash values leave the threshold within reach."""
    limits = least_matches(threshold, TOLERANCE)

    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(compare(_values(left), _values(right), limits) >= 0)

    both = pairs.join(bytes_of.toDF("a", "bytes_a"), "a").join(bytes_of.toDF("b", "bytes_b"), "b")
    return both.where(likely("bytes_a", "bytes_b")).select("a", "b").distinct()


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """In how many of the texts each shingle occurs, in a table of fixed size: never too low."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                shingles = np.unique(shingles_of(*words_of([text]))[0])
                total += np.bincount(_place(shingles), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["place", "n"])

    found = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["place"]] = found["n"]
    return counts


def _place(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """(``shingle``, ``doc_id``, ``size``, ``left``, ``typical``): the shingles of which similar texts must share one.

    A text's shingles are ordered by their counts; ``left`` is how many the text has from this one
    on, ``typical`` the mean count.  Shingles of a single text are left out.
    """
    counts = _shingle_counts(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                shingles = np.unique(shingles_of(*words_of([text]))[0])
                frequency = counts[_place(shingles)]
                order = np.lexsort([shingles, frequency])
                left = np.arange(len(order), 0, -1)
                used = (left >= threshold * len(order)) & (frequency[order] > 1)
                yield pa.record_batch(
                    [
                        pa.array(shingles[order][used].view(np.int64)),
                        pa.array(np.full(used.sum(), doc_id, dtype=np.int64)),
                        pa.array(np.full(used.sum(), len(order), dtype=np.int64)),
                        pa.array(left[used]),
                        pa.array(np.full(used.sum(), frequency.mean() if len(order) else 0.0)),
                    ],
                    names=["shingle", "doc_id", "size", "left", "typical"],
                )

    return texts.mapInArrow(run, "shingle long, doc_id long, size long, left long, typical double")


def _within_reach(threshold: float, left: Column, size: Column, other_size: Column) -> Column:
    """Whether ``left`` common shingles would be enough for two texts of these sizes."""
    return left * (1 + threshold) >= threshold * (size + other_size) - 1e-6


def _template_links(crowd: DataFrame, bytes_of: DataFrame, docs: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Verified pairs that, with ``links``, connect all similar texts among ``crowd`` (``doc_id``)."""
    texts = written(docs.join(crowd, "doc_id", "left_semi"), "crowded")
    rare = written(_rare_shingles(texts, threshold), "rare-shingles")
    around = rare.groupBy("shingle").agg(
        F.min("size").alias("least"),
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("doc_id", "size", "left"), F.struct("typical", "doc_id")).alias("centre"),
    )
    reached = _within_reach(threshold, F.col("left"), F.col("size"), F.greatest("least", F.col("size") * threshold))
    rare = written(rare.join(around.where("n > 1"), "shingle").where(reached), "rare-shingles")

    def checked(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        return written(_verified(_likely(ordered, bytes_of, threshold), docs, threshold), "verified")

    enough = _within_reach(threshold, F.least("left", "centre.left"), F.col("size"), F.col("centre.size"))
    first = checked(rare.where(enough).select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b")))

    # Every two texts around a shingle that are not connected, but for those of its largest component.
    nodes = components(links.union(first)).withColumnRenamed("node", "doc_id")
    rare = rare.select("shingle", "doc_id", "size", "left").join(nodes, "doc_id", "left")
    rare = written(rare.withColumn("component", F.coalesce("component", "doc_id")), "rare-shingles")
    largest = (
        rare.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
        .where("n > largest.n")
    )
    x = rare.join(largest, "shingle").where("component <> largest.component").alias("x")
    y = rare.join(largest.select("shingle"), "shingle", "left_semi").alias("y")
    enough = _within_reach(threshold, F.least("x.left", "y.left"), F.col("x.size"), F.col("y.size"))
    apart = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough)
    return first.union(checked(apart.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))))


def _links(texts: DataFrame, docs: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Verified pairs that connect all texts which share a bucket, survive the pruning and are similar enough."""
    buckets = texts.select("doc_id", F.explode("bands").alias("bucket"))
    bytes_of = texts.select("doc_id", "bytes")
    shared = written(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = buckets.join(shared.where(F.col("n") <= crowded), "bucket").join(bytes_of, "doc_id")
    pairs = _bucket_pairs(members, threshold, crowded).where("a <> b")
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(_verified(written(pairs, "candidates"), docs, threshold), "verified")
    large = shared.where(F.col("n") > crowded)
    if large.isEmpty():
        return links
    crowd = written(buckets.join(large, "bucket", "left_semi").select("doc_id").distinct(), "crowd")
    return links.union(_template_links(crowd, bytes_of, docs, links, threshold)).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts have a Jaccard similarity of at least ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, np.ndarray] = {}
        held = 0

        def shingles(text: str) -> np.ndarray:
            nonlocal held
            plain = word_bytes(text)
            if plain not in seen:
                if held > KEPT_BYTES:
                    seen.clear()
                    held = 0
                seen[plain] = np.unique(shingles_of(*words_of([text]))[0])
                held += len(plain) + seen[plain].nbytes
            return seen[plain]

        for batch in batches:
            good = [
                jaccard(shingles(s), shingles(t)) >= threshold for s, t in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist())
            ]
            yield pa.record_batch([batch["a"].filter(pa.array(good)), batch["b"].filter(pa.array(good))], names=["a", "b"])

    texts = docs.select("doc_id", "text")
    with_a = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    both = with_a.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").distinct()


def _shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted by shingle, and the number of the text of each."""
    shingles, owner = shingles_of(*words_of(texts))
    order = np.lexsort([owner, shingles])
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], owner[new]


def similar(left: list[str], right: list[str], threshold: float) -> np.ndarray:
    """For every text of ``left`` and every one of ``right``: whether their similarity reaches the threshold."""
    (a, of_a), (b, of_b) = _shingle_sets(left), _shingle_sets(right)
    shared = np.intersect1d(a, b)
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(shared), COUNTED_SHINGLES):
        some = shared[start : start + COUNTED_SHINGLES]
        has = []
        for shingles, owner, n in ((a, of_a, len(left)), (b, of_b, len(right))):
            part = slice(np.searchsorted(shingles, some[0]), np.searchsorted(shingles, some[-1], side="right"))
            place = np.searchsorted(some, shingles[part])
            known = some[place] == shingles[part]
            table = np.zeros((n, len(some)), dtype=np.float32)
            table[owner[part][known], place[known]] = 1
            has.append(table)
        common += has[0] @ has[1].T
    sizes = np.bincount(of_a, minlength=len(left))[:, None] + np.bincount(of_b, minlength=len(right))
    return common / np.maximum(sizes - common.astype(np.float64), 1) >= threshold


def _link_counts(members: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """(``doc_id``, ``all_links``): the similar texts of each one of ``members`` (``doc_id``, ``component``).

    Classes of two are left out, as their only link is known.
    """

    def count(tiles: pd.DataFrame) -> pd.DataFrame:
        tiles = tiles.sort_values("doc_id")
        left, right = (tiles[tiles["tile"] == tiles[side].iloc[0]] for side in ("low", "high"))
        found = similar(left["text"].tolist(), right["text"].tolist(), threshold)
        # Versions that share an id count as one text.
        (ids, first), (others, first_other) = (np.unique(side["doc_id"], return_index=True) for side in (left, right))
        found = np.logical_or.reduceat(np.logical_or.reduceat(found, first, axis=0), first_other, axis=1)
        if left["tile"].iloc[0] == right["tile"].iloc[0]:
            np.fill_diagonal(found, False)
            return pd.DataFrame({"doc_id": ids, "n": found.sum(1)})
        return pd.DataFrame({"doc_id": np.concatenate([ids, others]), "n": np.concatenate([found.sum(1), found.sum(0)])})

    large = members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 2").select("component")
    texts = written(docs.join(members.join(large, "component"), "doc_id").select("doc_id", "component", "text"), "class-texts")
    tiles = F.greatest(F.ceil(F.count(F.lit(1)) / TILE_TEXTS), F.ceil(F.sum(F.length("text")) / TILE_CHARS))
    dealt = texts.join(texts.groupBy("component").agg(tiles.alias("tiles")), "component")
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    met = met.select("component", "doc_id", "text", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    # A tile may have got no text, so one side of a meeting can be missing.
    counts = met.groupBy("component", "low", "high").applyInPandas(
        lambda tiles: count(tiles) if {tiles["low"].iloc[0], tiles["high"].iloc[0]} <= set(tiles["tile"]) else pd.DataFrame({"doc_id": [], "n": []}),
        "doc_id long, n long",
    )
    return counts.groupBy("doc_id").agg(F.sum("n").alias("all_links"))


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, crowded: int = CROWDED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id``, ``n_links``.

    ``class_id`` is the smallest id of all texts that verified links connect.  ``n_links`` counts
    the other texts of the class that are similar enough, and the copies with the same words.
    Rows that share an id count as one text with several versions.  A text without words or with
    a null id is linked to nothing and keeps its own id as class.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    signatures = written(_signatures(known), "signatures")
    texts = written(
        signatures.groupBy("same_words")
        .agg(F.min(F.struct("doc_id", "bands", "bytes")).alias("s"), F.count(F.lit(1)).alias("copies"))
        .select("same_words", "copies", "s.*"),
        "texts",
    )
    links = _links(texts, known, threshold, crowded)
    versions = signatures.join(texts.select("same_words", "copies", F.col("doc_id").alias("text_id")), "same_words")
    versions = versions.select("doc_id", "text_id", "copies")
    linked = components(links.union(versions.select(F.col("doc_id").alias("a"), F.col("text_id").alias("b"))))
    degree = links.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count(F.lit(1)).alias("links"))
    members = texts.select("doc_id").distinct().join(linked.withColumnRenamed("node", "doc_id"), "doc_id")
    counted = _link_counts(members, known, threshold).withColumnRenamed("doc_id", "text_id")
    degree = degree.join(counted, "text_id", "left").select("text_id", F.coalesce("all_links", "links").alias("links"))
    per_doc = (
        versions.join(degree, "text_id", "left")
        .groupBy("doc_id")
        .agg((F.max("copies") - 1 + F.coalesce(F.max("links"), F.lit(0))).alias("n_links"))
    )
    return (
        docs.select("doc_id")
        .join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )
