"""Quality rules in a short-circuit cascade: the rule that rejects most per unit of time comes first.

Every text is measured once.  A text that is too short or repeats itself fails at once; the others
pass through further rules until the first one rejects them.  On a sample, the time that each rule
takes and the texts that it rejects are measured, and the rules are put in the order that ends the
cascade soonest.  The order decides on the time only: a text is rejected if any rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.corpus import sampled

# The order of the rules is estimated on about this many texts.
SAMPLE_ROWS = 2_000

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3

RESULT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, failed_rule string"
)

_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_ELLIPSIS = re.compile("(?:\\.\\.\\.|…)[ \t\r]*$", re.MULTILINE)
_BULLET = re.compile("^[ \t]*[-*•‣▪●]", re.MULTILINE)


class Measured(NamedTuple):
    """A text, its words in UTF-8, its lines that hold a word, and its base counts."""

    text: str
    words: list[bytes]
    lines: list[str]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        return len(self.words) < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * len(self.words)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that the text holds more than once."""
    if len(words) <= WINDOW:
        return 0
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    count = len(words) - WINDOW + 1
    window = ids[:count]
    for k in range(1, WINDOW):
        # Numbered anew at each word, so that the numbers never outgrow 64 bits.
        _, window, times = np.unique(window * len(number) + ids[k : k + count], return_inverse=True, return_counts=True)
    repeated = times[window] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(WINDOW):
        inside[k : k + count] |= repeated
    return int(inside.sum())


def measure(text: str | None) -> Measured:
    """Count one text; null counts as empty.  Words end at ASCII white space only."""
    text = text or ""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return Measured(
        text,
        words,
        lines,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _mostly_capitals(m: Measured) -> bool:
    data = m.text.encode("utf-8")
    capitals, small = (len(data) - len(data.translate(None, letters.encode())) for letters in (ascii_uppercase, ascii_lowercase))
    return capitals > small


def _few_words_with_letters(m: Measured) -> bool:
    return 5 * sum(1 for w in m.words if _LETTER.search(w)) < 4 * len(m.words)


# Each rule tells whether it rejects a measured text.  Limits follow published web-corpus rules;
# lines may repeat up to half, since short texts often hold a heading or notice twice.
RULES: dict[str, Callable[[Measured], bool]] = {
    "word length": lambda m: not 2 * len(m.words) <= m.word_chars <= 15 * len(m.words),
    "symbols": lambda m: 10 * m.n_symbols > len(m.words),
    "repeated lines": lambda m: 2 * m.n_dup_lines > len(m.lines),
    "capitals": _mostly_capitals,
    "words without letters": _few_words_with_letters,
    "cut-off lines": lambda m: 10 * len(_ELLIPSIS.findall(m.text)) > 3 * len(m.lines),
    "bullet lines": lambda m: 10 * len(_BULLET.findall(m.text)) > 9 * len(m.lines),
}


def best_order(rejected: dict[int, int], cost: list[float]) -> list[int]:
    """Numbers of the rules, each time the one that rejects most of the texts still left per cost.

    ``rejected`` counts texts by the bit set of the rules that reject them.
    """
    left, order = dict(rejected), []
    while len(order) < len(cost):

        def gain(k: int) -> float:
            return sum(n for rules, n in left.items() if rules >> k & 1) / max(cost[k], 1e-12)

        best = max((k for k in range(len(cost)) if k not in order), key=lambda k: (gain(k), -cost[k]))
        order.append(best)
        left = {rules: n for rules, n in left.items() if not rules >> best & 1}
    return order


def cascade(docs: DataFrame, rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of RULES in the order of rejections per time, estimated on about ``rows`` texts of ``docs``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected, costs = [], []
            for text in batch["text"].to_pylist():
                measured = measure(text)
                if measured.base_failed:
                    continue
                bits, times = 0, []
                for k, rule in enumerate(RULES.values()):
                    start = time.perf_counter()
                    bits |= rule(measured) << k
                    times.append(time.perf_counter() - start)
                rejected.append(bits)
                costs.append(times)
            yield pa.record_batch([pa.array(rejected, pa.int64()), pa.array(costs, pa.list_(pa.float64()))], names=["rejected", "costs"])

    judged = sampled(docs, "doc_id", rows).select("text").mapInArrow(judge, "rejected long, costs array<double>")
    totals = [F.sum(F.col("costs")[k]) for k in range(len(RULES))]
    found = judged.groupBy("rejected").agg(F.count(F.lit(1)).alias("n"), F.array(*totals).alias("costs")).collect()
    cost = [sum(r.costs[k] for r in found) for k in range(len(RULES))]
    names = list(RULES)
    return [names[k] for k in best_order({r.rejected: r.n for r in found}, cost)]


def quality(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with a struct column ``quality`` of RESULT_TYPE.

    ``failed_rule`` is the first rule in ``order`` (by default that of ``cascade``) that rejects the
    text; it is null if none does, and if the text failed before any rule was tried
    (``base_failed``).  A null or empty text has no words and fails.  An input column ``quality``
    is replaced.
    """
    rules = [(name, RULES[name]) for name in (cascade(docs) if order is None else order)]

    @F.pandas_udf(RESULT_TYPE)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            m = measure(text)
            failed = None if m.base_failed else next((name for name, rejects in rules if rejects(m)), None)
            rows.append((len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.base_failed, failed))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in RESULT_TYPE.split(", ")])

    return docs.withColumn("quality", judge(F.col("text")))
