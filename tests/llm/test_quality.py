"""Quality rules, their interactions and fill-in-the-middle against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from offerlake.llm import corpus, fill_in_middle, filter_audit, jobs, quality_rules
from offerlake.llm.quality_rules import RULES, best_order, cascade, quality
from tests.llm.conftest import sentence

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(n: int, seed: int) -> list[str | None]:
    """Made-up texts of few different parts, so that windows, lines and whole texts repeat."""
    r = random.Random(seed)
    parts = ["a", "b", "Ab", "é", " ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", " ", " ", "#", "$x", "…", "語", "<P", ">", "."]
    texts = ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(n)]
    return [None, "", *texts, sentence(4, 260), sentence(4, 260), (sentence(6, 70) + "\n") * 3, sentence(7, 50_000)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_tables(spark, folder, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = random_texts(500, 11)
    r = random.Random(2)
    docs = [(k * 3, t, r.choice(["en", "de", None]), "s", "x") for k, t in enumerate(texts)]
    r.shuffle(docs)
    labels = [(d[0], r.choice([0, 1, None]), r.choice([0, 1, None])) for d in docs if r.random() < 0.6]
    folder = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=(docs, "doc_id long, text string, lang string, source string, failed string"),
        labels=(labels, "doc_id long, quality int, toxic int"),
    )
    return folder, docs, labels


def test_quality_counts_match_plain_ones(spark, tables):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).collect()}
    assert len(found) == len(docs)
    for doc_id, text, *_ in docs:
        text = text or ""
        words = WORDS.findall(text)
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if times[w] > 1 for i in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_any_order_of_rules_gives_the_same_verdict(spark):
    # Made-up texts, each against one rule, and one against none.
    good = sentence(1, 80)
    texts = [
        good,
        " ".join(w + "##" for w in good.split()),
        good.upper(),
        "\n".join(["one line of some words here"] + [sentence(k, 5) + "..." for k in range(30)]),
        " ".join(f"{k}" for k in range(100, 180)),
        " ".join(w * 9 for w in good.split()),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    verdicts = [
        [r.quality.failed_rule is None and not r.quality.base_failed for r in quality(docs, order).orderBy("doc_id").collect()]
        for order in (list(RULES), list(RULES)[::-1], None)
    ]
    assert verdicts == [[True] + [False] * 5] * 3


def test_the_cheapest_rejections_come_first():
    # Rule 0 rejects most but is slow; rule 2 rejects nothing that rule 1 leaves.
    assert best_order({0b001: 50, 0b010: 20, 0b110: 20, 0b000: 10}, [10.0, 1.0, 0.9]) == [1, 0, 2]


def test_cascade_names_every_rule_also_without_texts(spark, no_docs, odd_docs):
    assert sorted(cascade(no_docs)) == sorted(cascade(odd_docs)) == sorted(RULES)
    assert quality(no_docs).count() == 0


def test_samples_keep_their_size_in_tables_of_any_size(spark):
    share = corpus.share_of(10_000, 100_000_000_000)
    assert share * 100_000_000_000 == pytest.approx(10_000)
    ids = spark.range(200_000)
    assert 1_800 < corpus.sampled(ids, "id", 2_000).count() < 2_200
    assert corpus.sampled(ids, "id", 200_000).count() == 200_000


def test_filter_steps_match_filtering_in_every_order(spark, tables):
    folder, docs, labels = tables
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    first = {}
    for doc_id, text, *_ in sorted(docs):
        first.setdefault(text or "", doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = WORDS.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, *marks.get(doc_id, (False, False))))
    expected = {}
    for part, rows in parts.items():
        totals = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                totals[f] += len(gone)
                failing = sum(f in r[0] for r in rows)
                only = sum(r[0] == {f} for r in rows)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), only, sum(r[1] for r in gone), sum(r[2] for r in gone),
                ]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(totals[order[step - 1]])
    found = {tuple(r)[:3]: list(r)[3:] for r in jobs.filter_interactions(spark, folder).collect()}
    assert found == expected


def test_filter_audit_of_odd_rows(spark, no_docs, odd_docs):
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    with_lang = "CASE WHEN doc_id < 5 THEN 'en' END AS lang"
    assert filter_audit.filter_audit(no_docs.selectExpr("*", with_lang), labels).count() == 0
    rows = filter_audit.filter_audit(odd_docs.selectExpr("*", with_lang), labels).collect()
    assert len(rows) == 2 * 600
    assert sum(r.kept + r.removed for r in rows if r.filter_order == "EABCD" and r.step == 1) == odd_docs.count()
    # Sixteen rows hold ten different texts; null and empty are the same one.
    assert sum(r.removed for r in rows if r.filter_order == "EABCD" and r.step == 1) == 16 - len(
        {r.text or "" for r in odd_docs.collect()}
    )


def test_filled_texts_are_cut_and_ordered_as_drawn(spark, tables):
    folder, docs, _ = tables
    forms = Counter()
    found = {r.doc_id: r for r in jobs.filled_in_middle(spark, folder).collect()}
    for doc_id, text, *_ in docs:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = sha(f"7:{doc_id}")
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
        if not text or re.search("<[PSM]>", text):
            expected = ("plain", None, None, sha(text))
        elif h[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected = ("psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"))
        row = found[doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output_sha256) == (len(lines), *expected)
        assert row.restored_sha256 == sha(text)
        forms[row.form] += 1
    assert min(forms[f] for f in ("plain", "spm", "psm")) > 1


def test_fill_in_middle_of_odd_rows(spark, no_docs, odd_docs):
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0
    filled = fill_in_middle.fill_in_middle(odd_docs)
    rows = filled.select("*", fill_in_middle.restored(filled["filled"]).alias("back")).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.back == (r.text or "") for r in rows)
    assert {r.filled.form for r in rows if not r.text} == {"plain"}


def test_rotations_exchange_and_restore_segments():
    buffer = bytearray(b"0123456789")
    fill_in_middle.rotate(buffer, 2, 5, 9)
    assert buffer == b"0156782349"
    fill_in_middle.rotate(buffer, 2, 6, 9)
    assert buffer == b"0123456789"


def test_shares_add_up_to_all_removed_documents():
    removed = filter_audit.removals({0: 7, 0b00001: 5, 0b00011: 6, 0b11111: 10})
    shares = filter_audit.shapley_values(removed)
    assert shares == [5 + 3 + 2, 3 + 2, 2, 2, 2] and sum(shares) == removed[-1] == 21


def test_measured_text_of_one_repeated_word_fails():
    assert quality_rules.measure("word " * 60).base_failed
