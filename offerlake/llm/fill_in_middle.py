"""Fill-in-the-middle: move the middle of a text behind its end, so that a model learns to fill gaps.

A text is cut at two line ends into prefix, middle and suffix, and sentinels mark the three parts:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is, if it is empty, holds a sentinel or is not drawn

The parts change places inside one buffer by rotations of three reversals each.  A rotation is its
own inverse with the cut moved, so the exact text can be rebuilt from the result and its form.
Cuts and forms are drawn from a hash of the id: a task that runs again gives the same result.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7
# Percent of the texts that are transformed, and percent of these in the form spm.
TRANSFORMED, SPM = 100, 50

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

RESULT_TYPE = "n_lines long, form string, prefix_chars long, middle_chars long, output string"


class Filled(NamedTuple):
    n_lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed alone; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def line_ends(data: bytes | bytearray) -> np.ndarray:
    """0 and the end of every line; a line includes its line break."""
    ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    open_end = [len(data)] if data and not data.endswith(b"\n") else []
    return np.concatenate([[0], ends, open_end]).astype(np.int64)


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring segments ``start:cut`` and ``cut:end`` by three reversals."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def fill(text: str | None, doc_id: int | None, seed: int = SEED) -> Filled:
    """One text with its middle moved to the end."""
    buffer = bytearray((text or "").encode("utf-8"))
    ends = line_ends(buffer)
    n_lines = len(ends) - 1
    first, second, chance, order = draws(doc_id, seed)
    if not buffer or chance % 100 >= TRANSFORMED or any(mark in buffer for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Filled(n_lines, "plain", None, None, text or "")

    prefix_end, middle_end = (int(ends[k]) for k in sorted((first % (n_lines + 1), second % (n_lines + 1))))
    prefix_chars = len(buffer[:prefix_end].decode("utf-8"))
    middle_chars = len(buffer[prefix_end:middle_end].decode("utf-8"))

    # From the last cut to the first, so that the cuts before keep their places.
    for at, mark in ((middle_end, SUFFIX), (prefix_end, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle_at = len(PREFIX) + prefix_end
    suffix_at = len(PREFIX) + len(MIDDLE) + middle_end
    form = "spm" if order % 100 < SPM else "psm"
    rotate(buffer, 0 if form == "spm" else middle_at, suffix_at, len(buffer))
    return Filled(n_lines, form, prefix_chars, middle_chars, buffer.decode("utf-8"))


def unfill(output: str, form: str) -> str:
    """The exact text that ``fill`` was given, from its output and form alone."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode("utf-8"))
    size = len(buffer)
    start = 0 if form == "spm" else buffer.find(SUFFIX)
    cut = buffer.find(PREFIX if form == "spm" else MIDDLE)
    rotate(buffer, start, cut, size)
    suffix_at = start + size - cut
    middle_at = buffer.find(MIDDLE)
    for at, mark in ((suffix_at, SUFFIX), (middle_at, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return buffer.decode("utf-8")


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with a struct column ``filled`` of RESULT_TYPE.

    A null or empty text is ``plain`` with no lines and an empty output.  Rows that share an id are
    cut by the same draws.  An input column ``filled`` is replaced.
    """

    @F.pandas_udf(RESULT_TYPE)
    def transform(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        rows = [fill(text, int(i) if i else None, seed) for text, i in zip(texts, ids)]
        result = pd.DataFrame(rows, columns=Filled._fields)
        return result.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # As text, since pandas would turn long ids beside a null into inexact numbers.
    return docs.withColumn("filled", transform(F.col("text"), F.col("doc_id").cast("string")))


def restored(filled: Column) -> Column:
    """The original text (empty for null) of a ``filled`` column, from its output and form."""

    @F.pandas_udf("string")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([unfill(output, form) for output, form in zip(outputs, forms)], dtype=object)

    return restore(filled["output"], filled["form"])
