"""Pack tokenised documents into training sequences of a fixed length, with almost no padding.

Bounded-space online packing: every partition keeps a fixed number of open sequences.  A
document longer than a sequence is cut into full ones first; its rest goes to the open sequence
that it fills best.  If none has room, the fullest is topped up with the head of the rest and
emitted.  At the end the open sequences are merged into full ones, and what is left is cut to
powers of two, which need no padding in batches grouped by length.  No data moves between
partitions, and memory holds the open sequences only.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
OPEN_SEQUENCES = 32
TOKEN_BYTES = 4
# A worker remembers the ids of between one and two times so many words.
CACHED_WORDS = 300_000
MARKS = (".", ",", ";", ":", "!", "?")

PIECE_TYPE = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
PIECE_SCHEMA = pa.schema(
    [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PIECE_TYPE.split(", ")]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    tokens: bytes  # little-endian unsigned 32-bit ids
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.tokens) // TOKEN_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = self.tokens[: at * TOKEN_BYTES], self.tokens[at * TOKEN_BYTES :]
        return self._replace(tokens=head), self._replace(start=self.start + at, tokens=tail)


class WordTokenizer(dict):
    """Ids of texts by a tokenizer that lower-cases and never joins letters with anything else.

    Such a tokenizer gives a word the same ids wherever it stands.  The dictionary remembers the
    words met lately: once it is full it starts anew and takes over what is asked for again.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.id_bytes = [i.to_bytes(TOKEN_BYTES, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(part)
        if ids is None:
            if part.isalpha():
                plain = part if part.isascii() else self.letters.pre_tokenize_str(part)[0][0]
                ids = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(plain)])
            elif part[-1:] in MARKS and part[:-1].isalpha():
                ids = self[part[:-1]] + self[part[-1]]
            else:
                ids = b"".join([self.id_bytes[i] for i in self.tokenizer.encode(part, add_special_tokens=False).ids])
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text, the same as the tokenizer's own."""
        if "\u0130" in text:  # in lower case it has a mark that normalising its word again could move
            return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        # Lower case is taken character by character, so a capital sigma never becomes a final one.
        plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().replace("\n", " ")
        if not unicodedata.is_normalized("NFC", plain):  # some marks join small letters only
            return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        return b"".join(map(self.__getitem__, plain.split(" ")))


@cache
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return WordTokenizer(path)


class Packer:
    """Emits finished sequences as lists of pieces; each list fills a sequence without a gap."""

    def __init__(self, size: int, open_sequences: int) -> None:
        self.size, self.limit = size, open_sequences
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def _close(self, k: int) -> list[Piece]:
        self.room.pop(k)
        return self.open.pop(k)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.size >= self.size:
            head, piece = piece.cut(self.size)
            yield [head]
        if not piece.size:
            return
        fitting = [(room, k) for k, room in enumerate(self.room) if room >= piece.size]
        if not fitting and len(self.open) == self.limit:
            k = self.room.index(min(self.room))
            head, piece = piece.cut(self.room[k])
            self.open[k].append(head)
            yield self._close(k)
            fitting = [(room, k) for k, room in enumerate(self.room) if room >= piece.size]
        if fitting:
            _, k = min(fitting)
            self.open[k].append(piece)
            self.room[k] -= piece.size
            if not self.room[k]:
                yield self._close(k)
        else:
            self.open.append([piece])
            self.room.append(self.size - piece.size)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the open sequences into full ones; cut the last to powers of two."""
        pieces = [p for sequence in self.open for p in sequence]
        left = sum(p.size for p in pieces)
        target = self.size
        sequence: list[Piece] = []
        room = 0
        for piece in pieces:
            while piece.size:
                if not room:
                    target = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    room = target
                head, piece = piece.cut(min(room, piece.size))
                sequence.append(head)
                room -= head.size
                if not room:
                    yield sequence
                    left -= target
                    sequence = []


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    end_token: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``): its ids and its place in a sequence.

    ``tokens`` holds little-endian unsigned 32-bit ids; ``start`` and ``doc_tokens`` count the
    document's ids, its end token included.  Pieces of a sequence follow each other from offset
    0.  A null or empty text is its end token alone.  Every row is packed, repeated ids too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_file)
        packer = Packer(sequence_tokens, open_sequences)
        end = end_token.to_bytes(TOKEN_BYTES, "little")
        sequence_id = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def place(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, p.size, p.tokens, p.doc_tokens, sequence_id, offset))
                    offset += p.size
                sequence_id += 1

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(PIECE_SCHEMA)
            rows.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                tokens = (tokenizer.encode(text) if text else b"") + end
                place(packer.add(Piece(doc_id, 0, tokens, len(tokens) // TOKEN_BYTES)))
            yield table()
        place(packer.finish())
        yield table()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_TYPE)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every machine has that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
