"""Words, word shingles and MinHash values of many texts at once, in numpy.

A word is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as
a-z.  A shingle is five consecutive words; a text of one to four words has one shingle, all
its words.  Words and shingles are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def word_bytes(text: str | None) -> bytes:
    """UTF-8 of the text with A-Z lower-cased and a space for every character outside words."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(table)
    return table


def word_hashes(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every space-separated word, worked through in slices that end at a space."""
    hashes, starts, at = [], [], 0
    while at < len(buffer):
        end = min(at + SLICE_BYTES, len(buffer))
        if end < len(buffer):
            cut = buffer.rfind(b" ", at, end)
            cut = buffer.find(b" ", end) if cut < 0 else cut
            end = len(buffer) if cut < 0 else cut + 1
        part = np.frombuffer(buffer, dtype=np.uint8, count=end - at, offset=at)
        inside = np.empty(len(part) + 2, dtype=bool)
        inside[0] = inside[-1] = False
        np.not_equal(part, 32, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(part))[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the number of the text that each lies in."""
    parts = [word_bytes(t) for t in texts]
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    hashes, starts = word_hashes(b" ".join(parts))
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingles_of(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in order, and the number of its text."""
    n = len(words)
    if not n:
        return words, owner
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    of = np.concatenate([owner, np.full(SHINGLE_WORDS - 1, -1)])
    total = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        same = of[k : n + k] == owner
        total = total * _BASE + np.where(same, padded[k : n + k], np.uint64(k + 1))
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    keep = same | first  # a text's first word always starts a shingle, however short the text
    return mix(total[keep]), owner[keep]


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays of distinct shingles."""
    if not len(a) or not len(b):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)
