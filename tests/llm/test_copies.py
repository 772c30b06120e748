"""Exact and near copies, benchmark passages and components against plain brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from offerlake.llm import near_copies as near
from offerlake.llm.benchmark_overlap import benchmark_overlap, hit_words
from offerlake.llm.components import components
from offerlake.llm.exact_copies import exact_copies
from tests.llm.conftest import sentence


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def classes(nodes, links):
    """Smallest member of each node's class."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_exact_copies_equal_texts_share_a_group_and_one_row_stays(odd_docs):
    groups = defaultdict(list)
    rows = odd_docs.collect()
    for r in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")].append(r.doc_id)
    found = exact_copies(odd_docs, carry=True).collect()
    assert len(found) == len(rows)
    kept = defaultdict(int)
    for r in found:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.row.text or "")
        assert r.group_size == len(groups[text])
        assert r.keep_id == max((i for i in groups[text] if i is not None), default=None)
        kept[text] += r.kept
    assert set(kept.values()) == {1}


def test_exact_copies_differ_late_in_long_texts(spark):
    long = sentence(5, 3000)
    docs = spark.createDataFrame([(1, long + "a"), (2, long + "b"), (3, long + "A")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_copies(docs).collect()} == {(1, 3), (2, 2), (3, 3)}


def test_empty_tables_give_empty_results(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_copies(no_docs).count() == 0
    assert near.near_copies(no_docs).count() == 0
    assert benchmark_overlap(no_docs, items).count() == 0


def similar_pairs(texts, threshold=0.8):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 5, 0) + 1)} if w else set()
    return [
        (a, b) for a, b in itertools.combinations(texts, 2) if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("crowded", [1024, 16, 2])
def test_near_copies_match_all_pairs(spark, crowded):
    """One large group of edited texts, groups around the threshold, and texts that stand alone."""
    r = random.Random(7)
    texts = {}
    for k in range(60):
        w = sentence(100, 80).split()
        w[r.randrange(80)] = "edited"
        texts[k] = " ".join(w)
    for k in range(60, 160):
        w = sentence(200 + k // 4, 70).split()
        for _ in range(k % 4):
            w[r.randrange(70)] = f"x{k}"
        texts[k] = " ".join(w)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = classes(texts, similar_pairs(texts))
    found = near.near_copies(docs, crowded=crowded).collect()
    assert {r.doc_id: r.class_id for r in found} == expected
    assert all((r.n_links > 0) == (list(expected.values()).count(r.class_id) > 1) for r in found)


@pytest.mark.parametrize("crowded", [1024, 16])
def test_near_copies_among_texts_of_one_template(spark, crowded):
    """Made-up texts in pairs just above the threshold, while all other pairs lie just below it."""
    r = random.Random(1)
    texts = {}
    for pair in range(100):
        places = r.sample(range(398), 50)
        for side in (0, 1):
            w = [f"w{k}" for k in range(2000)]
            for k in places[:6]:
                w[k * 5 + 4] = f"both{pair}"
            for k in places[6 + 22 * side : 28 + 22 * side]:
                w[k * 5 + 4] = f"own{pair}x{side}"
            texts[2 * pair + side] = " ".join(w)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near.near_copies(docs, crowded=crowded).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {k: (k - k % 2, 1) for k in texts}


@pytest.mark.parametrize("tile", [1024, 20])
def test_every_link_of_a_large_class_is_counted(spark, monkeypatch, tile):
    """Texts with one to four edits of one sentence: some pairs are similar enough, others are not."""
    monkeypatch.setattr(near, "TILE_TEXTS", tile)
    r, texts = random.Random(3), {}
    for k in range(70):
        w = sentence(100, 90).split()
        for _ in range(1 + k % 4):
            w[r.randrange(90)] = f"edit{k}"
        texts[k] = " ".join(w)
    pairs = similar_pairs(texts)
    found = near.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == {k: sum(k in pair for pair in pairs) for k in texts}


def test_near_copies_of_odd_rows(odd_docs):
    rows = near.near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: r.class_id for r in rows}
    assert [found[i] for i in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert found[8] == found[9] == 8
    assert found[4] == 4 and found[5] == 5 and found[12] == 12 and found[None] is None


def test_pruning_keeps_similar_pairs():
    limits = near.least_matches(0.8, 1e-4)
    r = np.random.default_rng(1)
    leader = r.integers(0, 256, near.COMPARED, dtype=np.uint8)
    others = np.where(r.random((4000, near.COMPARED)) < 0.8, leader, leader + 1).astype(np.uint8)
    unlike = np.where(r.random((4000, near.COMPARED)) < 0.3, leader, leader + 1).astype(np.uint8)
    assert (near.compare(leader, others, limits) >= 0).mean() > 0.995
    assert (near.compare(leader, unlike, limits) >= 0).mean() < 0.01


def test_components_of_chains_stars_and_rings(spark):
    r = random.Random(3)
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(300, k) for k in range(200, 260)]
    ring = [(400 + k, 400 + (k + 1) % 30) for k in range(30)]
    links = [pair if r.random() < 0.5 else pair[::-1] for pair in chain + star + ring]
    r.shuffle(links)
    found = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == classes({n for pair in links for n in pair}, links)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages_match_all_windows(spark, odd_docs, block_bytes):
    items = [(1, sentence(1)), (2, "two words"), (3, "?!"), (4, None), (5, sentence(9, 13)), (6, sentence(2, 400)[-300:]), (None, "x")]
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(len(w) - 13, 0) + 1 if w and i is not None else 0):
            windows[tuple(w[k : k + 13])].add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap(odd_docs, benchmark, block_bytes=block_bytes)
    for r in found.select("text", "overlap", hit_words(found["overlap"]).alias("hit")).collect():
        w, hit, ids = words(r.text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[tuple(w[k : k + size])]
        assert (r.overlap.n_words, r.hit, list(r.overlap["items"])) == (len(w), len(hit), sorted(ids))
