"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is a DataFrame expression, so the scan stays inside Spark's own executors.

Four kinds are always reported when their check passes: ``email``, ``ip`` (each part at most
255), ``card`` (14 to 19 digits with a valid Luhn sum) and ``phone`` (``+`` and 10 to 15
digits).  Two more need a score of ``MIN_SCORE``: ``iban`` (valid mod-97 sum) and
``national_id`` (no checksum, so only beside a word that announces one).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.6
PATTERN_SCORE, CHECK_SCORE, CONTEXT_SCORE = 0.5, 0.3, 0.2
CONTEXT_CHARS = 40
# Spans are gathered in chunks of so many matches: appending them to one long array one by one would copy it each time.
CHUNK = 512

# Between the entries of a list; context of one entry holds for the next.
LIST_GAP = r"^[\s,;/|&]*(?:and|or)?[\s,;/|&]*$"

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNTS = "|".join(
    f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()
)

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


class Kind(NamedTuple):
    """``pattern`` starts only where no earlier start is possible, so it runs in linear time.

    ``\\G`` allows a start right behind the previous match.
    """

    name: str
    pattern: str
    context: str
    always: bool


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail|contact|write to",
        True,
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "address|host|server|login", True),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", "card|visa|payment|credit", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "phone|call|tel|mobile|fax", True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])", "iban|account|bank", False),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "ssn|social security|tax id|national id|insurance n",
        False,
    ),
]
BASE_KINDS = [k.name for k in KINDS if k.always]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """Remainder of an IBAN read as a number: country and check digits last, A-Z as 10 to 35."""
    compact = F.replace(account, F.lit(" "))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step)


def _check(kind: str, match: Column) -> Column | None:
    """Whether the kind's validator confirms a match; None for a kind that has none."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod_97(match) == 1
    return None


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Accepted matches of one kind.

    Offsets are running sums over the pieces between matches and the matches themselves.  Context
    is sought on both sides of a match, across other matches.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
    after = F.regexp_extract_all(text, F.lit(rf"{kind.pattern}(?=([\s\S]{{0,{CONTEXT_CHARS}}}))"), F.lit(1))
    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), after.alias("after"))

    def last(*parts: Column) -> Column:
        return F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        check = _check(kind.name, pair["match"])
        before = last(state["before"], last(pair["gap"]))
        inherited = state["near"] & (F.length(pair["gap"]) <= CONTEXT_CHARS) & pair["gap"].rlike(LIST_GAP)
        near = F.lower(before).rlike(kind.context) | F.lower(pair["after"]).rlike(kind.context) | inherited
        score = F.lit(PATTERN_SCORE + (CHECK_SCORE if check is not None else 0.0)) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        accepted = check if check is not None else F.lit(True)
        if not kind.always:
            accepted = accepted & (score >= MIN_SCORE)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")
        )
        found = F.when(accepted, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(
            end.cast("int").alias("at"),
            last(before, pair["match"]).alias("before"),
            (near & accepted).alias("near"),
            found.cast(SPAN_TYPE).alias("found"),
        )

    none = F.array().cast(SPAN_TYPE)

    def gathered(pairs: Column) -> Column:
        def chunk(state: Column, first: Column) -> Column:
            start = F.struct(*(state[c].alias(c) for c in ("at", "before", "near")), none.alias("found"))
            return F.aggregate(
                F.slice(pairs, first, F.lit(CHUNK)),
                start,
                step,
                lambda s: F.struct(
                    *(s[c].alias(c) for c in ("at", "before", "near")), F.concat(state["found"], s["found"]).alias("found")
                ),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"), none.alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(CHUNK)), start, chunk, lambda s: s["found"])

    # As the element of an array the pairs are computed once, not again for every chunk.
    return F.when(F.size(matches) > 0, F.transform(F.array(pairs), gathered)[0]).otherwise(none)


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``: every span by start, then in the order of KINDS.

    Offsets count code points; ends are exclusive.  A null or empty text has no span.  An input
    column of that name is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = [_spans(content, rank, kind) for rank, kind in enumerate(KINDS)]
    return docs.withColumn("personal_data", F.array_sort(F.concat(*found)))
