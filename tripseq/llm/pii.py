"""Find and mask personal data: patterns propose, check digits confirm, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
#: Score without any help from the context, after the check digits were right.
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.6, "phone": 0.5, "iban": 0.6}
#: Words that make a kind likelier when they stand near.
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|mailto|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|client|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|payment|karte|tarjeta|carte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|transfer|konto|cuenta|compte)\b"),
}
#: Words that speak against personal data, unless they are part of an address.
AGAINST = re.compile(r"(?i)(?<![\w@.-])(?:example|version|build|isbn|order no|serial)\b(?!\.\w)")
#: Spans below this score are left alone when texts are masked: numbers that nearby words explain otherwise.
LEAST_SCORE = 0.4
CONTEXT_CHARS = 40
#: Letters and digits in an IBAN, by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IS IR TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
#: What follows the start of an IBAN, by the whole length without spaces.
_IBAN_REST = {n: re.compile(rf"(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
_OTHER_IBAN_REST = re.compile(r"(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As the pattern LOCAL+@LABEL(.LABEL)+ would find them from left to right, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs as long as their country has them, so that capitals and digits behind them do not count.

    A country that is not listed may have any length up to the next other character.
    """
    free = 0
    for m in _IBAN_START.finditer(text):
        rest = _IBAN_REST.get(IBAN_LENGTHS.get(m[0][:2]), _OTHER_IBAN_REST).match(text, m.end())
        if m.start() >= free and rest and mod97(m[0] + rest[0]):
            free = rest.end()
            yield m.start(), free


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    return round(BASE_SCORE[kind] + 0.2 * bool(CONTEXT[kind].search(near)) - 0.2 * bool(AGAINST.search(near)), 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Personal data in one text as (kind, start, end, score), by start and then kind.

    Positions are code points, the end is exclusive. Kinds may overlap one another. A null or empty
    text has none.
    """
    found = [(kind, a, b, _score(text, kind, a, b)) for kind, a, b in _candidates(text or "")]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str | None, least_score: float) -> str | None:
    """The text with each stretch of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the name of the first.
    """
    if not text:
        return text
    pieces, done = [], 0
    for kind, start, end, score in find_spans(text):
        if score < least_score:
            continue
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, see ``find_spans``."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(t) for t in texts], dtype=object)

    return spans(text)


def masked(text: Column, least_score: float = LEAST_SCORE) -> Column:
    """The text column with personal data of at least this score masked, see ``mask``."""

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, least_score) for t in texts], dtype=object)

    return apply(text)
