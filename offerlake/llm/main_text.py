"""Main text of web pages as the best-scoring contiguous region.

A page is a sequence of words and tags.  Words score positive and tags negative, each with a
weight learned from labelled pages; one linear scan finds the run with the highest sum.  The
weights depend on whether the page has an ``article`` or ``main`` element and whether the token
lies in it.  Elements whose name or class the labelled pages show only around text (menus,
adverts, comments, ...) are left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.labelled_pages import LABELLED_PAGES

# Scripts and the like up to their end tag, comments, tags, declarations, a tag cut off at the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>
    |<(?P<end2>/?)(?P<name2>[a-z][^\s/>]*)(?P<more2>[^>]*)>
    |<[!?][^>]*(?:>|\Z)
    |</?[a-z][^>]*\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
CONTAINERS = {"article", "main"}
WHOLE_PAGE = {"html", "body", "main"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Class names with these words tell about the page, not about the element ("has-sidebar", "comments-open").
STATES = set("has have no not with without is open closed free enabled disabled".split())
# Log-odds below which an element counts as surroundings.
SURROUNDINGS = -2.0

ABSENT, INSIDE, OUTSIDE = range(3)


class Run(NamedTuple):
    """Text between two tags."""

    text: str
    block: int
    tags: int  # since the run before
    inside: bool  # an article or main element
    linked: bool
    labelled: bool
    around: frozenset[str]


class Weights(NamedTuple):
    element: dict[str, float]
    token: dict[tuple[int, str], float]


def _names(tag: str, attributes: str) -> list[str]:
    """The element's name, and the words of its class, id and role."""
    names = [tag]
    if attributes and tag not in WHOLE_PAGE:
        for value in NAMES.findall(attributes):
            for name in value.lower().split():
                words = re.findall("[a-z]+", name)
                names += ["." + word.rstrip("s") for word in words if STATES.isdisjoint(words)]
    return names


def parse(page: str, element_weights: dict[str, float] | None, most: float = math.inf) -> tuple[list[Run], list[bool]]:
    """The page's runs of text, and which of them lie in surroundings.

    An element that its class alone marks as surroundings is none if it holds more than ``most``
    words.  Without weights every run carries the names of all elements around it, for learning.
    """
    learning = element_weights is None
    weight = (element_weights or {}).get
    runs: list[Run] = []
    dropped: list[bool] = []
    stack: list[tuple[str, int, int, bool, frozenset[str]]] = []
    opened: Counter[str] = Counter()
    containers = block = tags = at = 0
    around: frozenset[str] = frozenset()
    labels = 0

    def text(until: int) -> None:
        nonlocal tags
        if until > at and not (part := page[at:until]).isspace():
            inside = any(opened[c] > 0 for c in CONTAINERS)
            runs.append(Run(part, block, tags, inside, opened["a"] > 0, labels > 0, around))
            dropped.append(False)
            tags = 0
        elif until > at and runs and runs[-1].block == block:
            runs[-1] = runs[-1]._replace(text=runs[-1].text + " ")

    def close(entry: tuple) -> None:
        """An element that holds an article or main element is never surroundings."""
        nonlocal labels, around
        name, first, seen, surrounding, outer = entry
        opened[name] -= 1
        around = outer
        if surrounding and containers == seen and not (
            weight(name, 0.0) >= SURROUNDINGS and most < sum(len(run.text.split()) for run in runs[first:])
        ):
            dropped[first:] = [True] * (len(dropped) - first)

    for m in MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        name = (m["name"] or m["name2"] or "").lower()
        if not name:
            continue
        tags += 1
        if name not in INLINE:
            block += 1
        elif name == "br" and runs and runs[-1].block == block:
            runs[-1] = runs[-1]._replace(text=runs[-1].text + " ")
        if m["end"] or m["end2"]:
            while opened[name] > 0:
                entry = stack.pop()
                close(entry)
                if learning and entry[3]:
                    labels -= 1
                if entry[0] == name:
                    break
        elif name not in VOID:
            attributes = m["more"] or m["more2"] or ""
            names = _names(name, attributes)
            if learning:
                marked = "data-text" in attributes
                labels += marked
                stack.append((name, 0, -1, marked, around))
                around = around | frozenset(names)
            else:
                surrounding = min(weight(n, 0.0) for n in names) < SURROUNDINGS
                containers += name in CONTAINERS and not surrounding
                stack.append((name, len(runs), containers, surrounding, around))
            opened[name] += 1
    text(len(page))
    while stack:
        close(stack.pop())
    return runs, dropped


def _place(run: Run, has_container: bool) -> int:
    return (INSIDE if run.inside else OUTSIDE) if has_container else ABSENT


@cache
def learned_weights() -> Weights:
    """Log-odds of element names around text, and of words, linked words and tags in text."""
    element: dict[bool, Counter] = {True: Counter(), False: Counter()}
    token: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for page in LABELLED_PAGES:
        runs, _ = parse(page, None)
        has_container = any(r.inside for r in runs)
        first = next(k for k, r in enumerate(runs) if r.labelled)
        for k, run in enumerate(runs):
            words = len(run.text.split())
            element[run.labelled].update({name: words for name in run.around})
            place = _place(run, has_container)
            token[run.labelled][place, "linked" if run.linked else "word"] += words
            token[run.labelled and k > first][place, "tag"] += run.tags
    names = element[True].keys() | element[False].keys()
    totals = {label: sum(c.values()) for label, c in token.items()}

    def odds(key: tuple[int, str]) -> float:
        return math.log((token[True][key] + 1) / totals[True]) - math.log((token[False][key] + 1) / totals[False])

    return Weights(
        {n: math.log((element[True][n] + 0.5) / (element[False][n] + 0.5)) for n in names},
        {(place, kind): odds((place, kind)) for place in range(3) for kind in ("word", "linked", "tag")},
    )


def main_text(page: str | None) -> str:
    """Blocks of the main text, one a line, with character references decoded; empty if there is none."""
    if not page:
        return ""
    weights = learned_weights()
    runs, dropped = parse(page, weights.element)
    if text := _best_region(runs, dropped, weights):
        return text
    # Perhaps the element around the whole text has a misleading class.
    words = sum(len(run.text.split()) for run in runs)
    return _best_region(*parse(page, weights.element, words / 2), weights)


def _best_region(runs: list[Run], dropped: list[bool], weights: Weights) -> str:
    """The text of the runs with the highest sum of weights."""
    has_container = any(r.inside and not d for r, d in zip(runs, dropped))
    best = total = 0.0
    start, region = 0, range(0)
    for k, (run, drop) in enumerate(zip(runs, dropped)):
        if drop:
            continue
        place = _place(run, has_container)
        total += run.tags * weights.token[place, "tag"]
        if total <= 0:
            total, start = 0.0, k
        total += len(run.text.split()) * weights.token[place, "linked" if run.linked else "word"]
        if total > best:
            best, region = total, range(start, k + 1)
    blocks: dict[int, list[str]] = {}
    for k in region:
        if not dropped[k] and (runs[k].inside or not has_container):
            blocks.setdefault(runs[k].block, []).append(html.unescape(runs[k].text))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text``; null, empty and text-free pages give an empty text.

    An input column of that name is replaced.
    """

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return batch.map(main_text)

    return pages.withColumn("main_text", extract(F.col(page)))
