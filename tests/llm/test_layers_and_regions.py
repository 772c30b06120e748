"""Encoded layers, misleading class names and token ids; all texts and secrets are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
import sys
import unicodedata
import zlib

import pytest

from offerlake.llm import credentials
from offerlake.llm.credentials import KINDS, find_credentials
from offerlake.llm.main_text import main_text
from offerlake.llm.packing import tokenizer_of
from tests.llm.conftest import sentence

SECRET = "password = hunter2hunter2 "


def inside(data: bytes) -> list[str]:
    return [KINDS[rank] for _, rank, _, plain in find_credentials(f"see {base64.b64encode(data).decode()} end") if not plain]


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(gzip.compress(SECRET.encode())),
        gzip.compress(zlib.compress(SECRET.encode())),
        zlib.compress(gzip.compress(b"first ") + gzip.compress(SECRET.encode())),
        SECRET.encode("utf-16"),
        gzip.compress(SECRET.encode("utf-16-be")),
        gzip.compress(base64.b64encode(gzip.compress(SECRET.encode()))),
    ],
)
def test_secrets_are_found_in_every_layer(data):
    assert inside(data) == ["assign"]


def test_encoded_parts_across_pieces_are_searched_whole():
    r = random.Random(1)
    part = base64.b64encode(r.randbytes(200) + b"\n" * 3_000_000 + SECRET.encode() + r.randbytes(200))
    assert inside(gzip.compress(b"word " * 700_000 + part + b" word" * 300_000)) == ["assign"]


def test_data_that_unpacks_to_itself_ends(monkeypatch):
    # Stands for an archive that holds itself.
    monkeypatch.setattr(credentials, "_decompressed", lambda data, chunks: iter([data]))
    assert inside(b"\x1f\x8b" + SECRET.encode()) == ["assign"]


def test_plain_findings_match_plain_patterns():
    patterns = [
        (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    parts = ["password", "Api_Key", "token", "=", ": ", '"', " ", "é", "abc123", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "\n", "-", "secret:'x"]
    r = random.Random(3)
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randint(1, 12)))
        expected = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m)]
        assert [span[:3] for span in find_credentials(text) if span[3]] == sorted(expected), text


@pytest.mark.parametrize(
    "names", ["post comments-open", "has-sidebar", "no-comments", "ad-free", "search-result", "hentry related", "story"]
)
@pytest.mark.parametrize("element", ["article", "div"])
def test_class_names_about_the_page_lose_no_text(names, element):
    blocks = [sentence(k, 40) for k in range(4)]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    page = f'<body><nav><a href="/">Home</a> <a href="/b">More</a></nav><{element} class="{names}">{body}</{element}><footer>Imprint</footer></body>'
    assert main_text(page) == "\n".join(blocks)


def test_apostrophes_in_unquoted_values_end_no_tag():
    assert main_text("<article><p title=don't>It's here</p><p>and there</p></article>") == "It's here\nand there"


def test_pages_of_menus_alone_have_no_text():
    assert main_text("<nav>" + "<a href='/'>One link</a> " * 30 + "</nav>") == ""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_capitals_with_marks_get_the_tokenizers_ids():
    words = tokenizer_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    marks = [chr(c) for c in range(0x300, 0x370)]
    capitals = [c for c in map(chr, range(sys.maxunicode)) if c.isupper() and unicodedata.category(c) == "Lu" and ord(c) < 0x530]
    for capital in capitals:
        for mark in marks:
            text = capital + mark
            ids = words.tokenizer.encode(text, add_special_tokens=False).ids
            assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), ascii(text)
