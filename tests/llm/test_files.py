"""Round trips: tokens through packed sequences, pages through web archives, documents through all stages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offerlake.llm import packing, web_archive
from offerlake.llm.corpus import written
from tests.llm.conftest import sentence


@pytest.mark.parametrize("size,open_sequences", [(64, 3), (4096, 32)])
def test_packed_pieces_rebuild_every_document(odd_docs, size, open_sequences):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    tokenizer.encode_special_tokens = True
    rows = packing.pack(odd_docs, packing.tokenizer_path(), size, open_sequences).collect()
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.tokens)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or end & (end - 1) == 0
    docs = [(d.doc_id, tokenizer.encode(d.text or "", add_special_tokens=False).ids + [2]) for d in odd_docs.collect()]
    for doc_id, ids in docs:
        parts = pieces[doc_id, len(ids)]
        assert all(b"".join(i.to_bytes(4, "little") for i in ids[s : s + len(t) // 4]) == t for s, t in parts)
        covered = sorted(k for s, t in parts for k in range(s, s + len(t) // 4))
        assert covered == sorted(list(range(len(ids))) * docs.count((doc_id, ids)))


def test_words_keep_their_ids_apart_from_their_surroundings():
    tokenizer = packing.WordTokenizer(packing.tokenizer_path())
    for text in ["ΑΣ ΣΑΣ. İstanbul it's don't", "été 12.5 ...a.b x²ⅷ", "a\tb c <|endoftext|> 'S", " \n ", "日本語 テスト، ١٢"]:
        ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_archive_round_trip_with_ranges_that_cut_records(spark, tmp_path):
    pages = [(k, f"http://example.org/{k}", f"<p>{sentence(k % 7, 200)}</p>") for k in range(40)]
    pages += [(90, None, None), (91, "http://example.org/é", ""), (92, "u", "x\r\n\r\ny\x1f\x8b\x08 é"), (None, "u", "no id")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archive")
    web_archive.make_folder(folder)
    files = written(web_archive.write_archive(frame, folder, "2024-01-01T00:00:00Z"), "files")
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[html or ""].append(page_id)
    for split_bytes in (500, 1 << 20):
        rows = {r.page_id: r for r in web_archive.read_archive(files, folder, split_bytes).collect()}
        assert len(rows) == len(pages)
        for page_id, url, html in pages:
            data, r = (html or "").encode(), rows[page_id]
            first = max((i for i in groups[html or ""] if i is not None), default=page_id)
            assert (r.url, r.payload_bytes, r.refers_to) == (url, len(data), None if first == page_id else first)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
    # Any gzip tool reads the files.
    text = b"".join(gzip.open(os.path.join(folder, r.file)).read() for r in files.collect())
    assert text.count(b"WARC/1.1\r\n") == len(pages)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    """Invented insults, one exact copy, one near copy and one benchmark passage among clean texts."""
    clean = {k: sentence(k, 50) for k in range(400)}
    texts = clean | {500 + k: sentence(1000 + k, 40) + " zorgface blimpoid zorgface" for k in range(60)}
    texts |= {700: clean[7].upper(), 701: clean[8] + " tail", 702: sentence(9999, 30), 703: None}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, kept string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(500 <= i < 600)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, texts[702])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "kept"]
    assert {r.doc_id for r in docs.collect()} == set(clean) - {7} | {700, 703}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(clean) - {7} | {700, 703}
