"""Secrets in text, also inside nested encodings.

A worklist holds texts still to scan, at first the document itself.  Each is searched for
assignments (``assign``), access key ids (``access``) and long hexadecimal strings (``hex``);
parts of it that are URL, Unicode-escape or base64 encoded or compressed are decoded and join
the worklist, unless the same part gave that text before.  A finding inside a decoded part is
reported with the span that the outermost encoded part takes in the document.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Compressed parts are unpacked and searched in overlapping pieces, so that a small one cannot fill a
# worker's memory.  A piece grows until the encoded part at its end is whole, up to PART_BYTES.
PIECE_BYTES, OVERLAP_BYTES, PART_BYTES = 4 << 20, 1 << 20, 64 << 20
PART_END = re.compile(rb"[^A-Za-z0-9+/_=%\\\r\n-]+")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# The shortest secret, a keyword of five letters with a value of six, takes 16 characters of base64.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?![A-Za-z0-9+/_=-])")
# An encoded part takes in the plain characters before it, back to the last space or quote.
URL_ENCODED = re.compile(r"""(?<![^\s"'<>%])[^\s"'<>%]*+(?:%[0-9A-Fa-f]{2}[^\s"'<>%]*+)+""")
ESCAPED = re.compile(r"""(?<![^\s"'<>\\])[^\s"'<>\\]*+(?:\\u[0-9A-Fa-f]{4}[^\s"'<>\\]*+)+""")

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,plain:boolean>>"


def _plain_matches(text: str, runs: list[re.Match]) -> Iterator[tuple[int, int, int]]:
    """(start, rank of the kind, end) of every finding in one text."""
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 20:
                yield m.start(), 1, m.end()
    if runs:
        for m in HEX.finditer(text):
            yield m.start(), 2, m.end()


def _inflated(chunks: Iterator[bytes], seen: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """The bytes, decompressed for as long as they are gzip or zlib data.

    Data that unpacks to itself, directly or after some layers, is given as it is.
    """
    first = next(chunks, b"")
    mark = hashlib.blake2b(first, digest_size=16).digest()
    if mark in seen or not (first[:2] == b"\x1f\x8b" or first[:1] == b"\x78"):
        yield first
        yield from chunks
        return
    unpacked = _decompressed(first, chunks)
    try:
        start = next(unpacked)
    except (StopIteration, zlib.error):  # it only looked like compressed data
        yield first
        yield from chunks
        return
    yield from _inflated(chain([start], unpacked), seen | {mark})


def _decompressed(data: bytes, chunks: Iterator[bytes]) -> Iterator[bytes]:
    """What the members of a compressed file hold, in pieces, up to the first damage."""
    stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
    some = False
    while data:
        try:
            piece = stream.decompress(data, PIECE_BYTES)
        except zlib.error:
            if not some:
                raise
            return
        if piece:
            some = True
            yield piece
        if stream.eof:
            data = stream.unused_data or next(chunks, b"")
            if data[:2] != b"\x1f\x8b":
                return
            stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
        else:
            data = stream.unconsumed_tail or next(chunks, b"")


def _pieces(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Overlapping pieces that end outside of encoded parts, but for parts beyond PART_BYTES."""
    buffer, new = bytearray(), False
    for chunk in chunks:
        buffer += chunk
        new = new or bool(chunk)
        end = len(buffer)
        if end > PIECE_BYTES:
            ends = [m.end() for m in PART_END.finditer(buffer, end - len(chunk))]
            if ends or end > PART_BYTES:
                end = ends[-1] if ends else end
                yield bytes(buffer[:end])
                del buffer[: max(end - OVERLAP_BYTES, 0)]
                new = False
    if new or buffer:
        yield bytes(buffer)


def _readable(data: bytes) -> Iterator[str]:
    """The bytes as text, in pieces; nothing if a quarter of the characters or more are no text."""
    for piece in _pieces(_inflated(iter([data]))):
        # Every other byte of most UTF-16 texts is zero.
        low, high = piece[::2].count(0), piece[1::2].count(0)
        wide = 4 * max(low, high) > len(piece)
        text = piece.decode(("utf-16-be" if low > high else "utf-16-le") if wide else "utf-8", "replace")
        if text.count("\ufffd") * 4 <= len(text):
            yield text


def _base64(encoded: str) -> bytes:
    body = re.sub(r"[\s=]+", "", encoded).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return b""


def _wrapped_end(text: str, run: re.Match) -> int:
    """End of the block of lines that starts with a run: all as long as the run, the last one may be shorter."""
    end = run.end()
    while (line := NEXT_LINE.match(text, end)) and len(line[1]) <= len(run[0]):
        end = line.end()
        if len(line[1]) < len(run[0]) or line[1].endswith("="):
            break
    return end


def _decoded_parts(text: str, runs: list[re.Match]) -> Iterator[tuple[int, int, Iterator[str]]]:
    """(start, end, pieces of the decoded text) of every encoded part of one text."""
    if "%" in text:
        for m in URL_ENCODED.finditer(text):
            yield m.start(), m.end(), _readable(unquote_to_bytes(m[0]))
    if "\\u" in text:
        for m in ESCAPED.finditer(text):
            yield m.start(), m.end(), iter([re.sub(r"\\u([0-9A-Fa-f]{4})", lambda x: chr(int(x[1], 16)), m[0])])
    block_end = 0
    for m in runs:
        if m.start() >= block_end and not m[0].endswith("=") and (end := _wrapped_end(text, m)) > m.end():
            block_end = end
            yield m.start(), end, _readable(_base64(text[m.start() : end]))
        yield m.start(), m.end(), _readable(_base64(m[0]))


def _kinds_inside(pieces: Iterator[str]) -> set[int]:
    """Ranks of the kinds found in a decoded text and in everything encoded in it."""
    kinds: set[int] = set()
    seen: set[bytes] = set()
    work = [pieces]
    while work and len(kinds) < len(KINDS):
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        mark = hashlib.blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if mark not in seen:
            seen.add(mark)
            runs = list(LONG_RUN.finditer(layer))
            kinds.update(rank for _, rank, _ in _plain_matches(layer, runs))
            work.append(chain.from_iterable(inner for _, _, inner in _decoded_parts(layer, runs)))
    return kinds


def find_credentials(text: str | None) -> list[tuple[int, int, int, bool]]:
    """(start, rank of the kind, end, found without decoding), ordered, each span and kind once."""
    if not text:
        return []
    runs = list(LONG_RUN.finditer(text))
    found = dict.fromkeys(_plain_matches(text, runs), True)
    inside: dict[str, set[int]] = {}  # a part that the text repeats is searched once and reported everywhere
    decoded = []
    for start, end, pieces in _decoded_parts(text, runs):
        part = text[start:end]
        if part not in inside:
            inside[part] = _kinds_inside(pieces)
        decoded += [(start, -end, rank) for rank in inside[part]]
    reported = [0] * len(KINDS)
    for start, minus_end, rank in sorted(decoded):
        if -minus_end > reported[rank]:  # else it lies in a wider part with the same finding
            reported[rank] = -minus_end
            found.setdefault((start, rank, -minus_end), False)
    return sorted((*span, plain) for span, plain in found.items())


def credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``credentials``: every span by start, then in the order of KINDS.

    Offsets count code points; ends are exclusive; ``plain`` tells findings in the text itself
    from those in decoded parts.  A null or empty text has none.  An input column of that name is
    replaced.
    """

    @F.pandas_udf(SPAN_TYPE)
    def scan(texts: pd.Series) -> pd.Series:
        fields = ("start", "rank", "end", "kind", "plain")
        return pd.Series(
            [[dict(zip(fields, (s, r, e, KINDS[r], plain))) for s, r, e, plain in find_credentials(t)] for t in texts],
            dtype=object,
        )

    return docs.withColumn("credentials", scan(F.col(text)))
