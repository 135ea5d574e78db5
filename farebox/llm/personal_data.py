"""Find personal data in texts, disguised forms included, at its place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern
and checked. Then each text passes through two transducers: one replaces look-alike
letters one for one, the other rewrites spelled digits and ``at``/``dot``
disguises and remembers which source characters every part came from. What the
patterns find only in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.words import text_column

KINDS = ("email", "ip", "card", "phone")
# E-mail addresses are found from their @ on, and IP addresses only at the start of a number, so
# that a text of a million letters or digits in a row is still read once.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NOT_DIGIT = re.compile(r"[^0-9]")

# Letters of other scripts that look like Latin ones; full-width forms follow by rule.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһկոսАВЕКМНОРСТУХІЈЅοανρτικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhknuABEKMHOPCTYXIJSoavptikABEZHIKMNOPTYX", strict=True))
_TO_LATIN = str.maketrans(LOOK_ALIKES | {chr(c + 0xFEE0): chr(c) for c in range(33, 127)})
_HAS_LOOK_ALIKE = re.compile("[Ͱ-֏！-～]")
DIGIT_WORDS = {  # English, German, French and Spanish
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "null": 0, "eins": 1, "zwei": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8, "neun": 9,
    "zéro": 0, "un": 1, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_DOT = "(?:dot|punkt|punto|point)"
# "point" is an English word too, so it stands for a dot only before these ends of addresses.
_ENDS = "(?:com|org|net|info|example|fr|ch|lu|ca|eu|de|es)"
_DISGUISES = re.compile(
    rf"""(?P<at>\s{{0,9}}[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*
           |(?<=[a-z0-9_%+-])\s+at\s+(?=[a-z0-9-]+(?:\s+(?:dot|punkt|punto)\s+
               |\s+point\s+(?:[a-z0-9-]+\s+point\s+){{0,5}}{_ENDS}\b|\s*[\[({{<]\s*{_DOT})))
       |(?P<dot>\s{{0,9}}[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))
       |(?P<host_dot>(?<=[a-z0-9])\s+(?:(?:punkt|punto)(?=\s+[a-z0-9])
                     |point(?=\s+(?:[a-z0-9-]+\s+point\s+){{0,5}}{_ENDS}\b)))
       |(?P<digits>\b(?:plus\s+)?{_DIGIT}(?:[\s,-]+(?:{_DIGIT}|{_DOT}|[0-9]+)\b){{3,}})
       |(?P<nothing>[​-‍⁠﻿­]+)""", re.I | re.X)
_BRACKETED = re.compile(rf"[\[({{<]\s*(?:at|@|\.|{_DOT})\s*[\])}}>]", re.I)
_SPELLED = re.compile(rf"\s{_DOT}\s|\b{_DIGIT}[\s,-]+(?:{_DIGIT}|{_DOT}|[0-9])", re.I)
_HOST = re.compile(r"[a-z0-9-]+", re.I)
_SPACE = re.compile(r"\s*")
# Letters that patterns take for i and s when case doesn't count.
_PLAIN_CASE = str.maketrans("İıſ", "iis")
_UNSEEN = re.compile("[\u200b-\u200d\u2060\ufeff\xad]")
_PARTS = re.compile(rf"(?P<plus>plus)|(?P<digit>{_DIGIT})|(?P<dot>{_DOT})|(?P<number>[0-9]+)", re.I)

Span = tuple[int, int, int]  # start, place in KINDS, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    digits = _NOT_DIGIT.sub("", text)
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and _luhn(digits)


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the leftmost matches of a kind that don't overlap."""
    free = 0
    for m in PATTERNS[kind].finditer(text):
        start = m.start()
        if kind == "email":
            start = free + len(text[free:start].rstrip(_LOCAL_PART))
            free = m.start() + 1
            if start == m.start():
                continue
        free = m.end()
        yield start, free


def plain_spans(text: str) -> list[Span]:
    """Identifiers written openly: leftmost matches of each kind that pass its check."""
    kinds = [k for k in KINDS if k != "email" and (k != "phone" or "+" in text)] if re.search("[0-9]", text) else []
    if "@" in text:
        kinds.append("email")
    return sorted((start, KINDS.index(k), end) for k in kinds for start, end in _matches(k, text)
                  if _valid(k, text[start:end]))


def _rewritten(text: str) -> Iterator[tuple[str, int, int]]:
    """Parts (new text, source start, source end) that stand for something else in ``text``."""
    free, host = 0, -1  # end of the last part, and where a host name goes on after an at or dot
    for m in _DISGUISES.finditer(text):
        if m.start() < free:
            continue
        if m.lastgroup == "host_dot":
            if host >= 0 and _HOST.fullmatch(text, host, m.start()):
                free = host = _SPACE.match(text, m.end()).end()
                yield ".", m.start(), free
            continue
        free, host = m.end(), m.end() if m.lastgroup in ("at", "dot") else -1
        if m.lastgroup == "digits":
            for p in _PARTS.finditer(text, m.start(), m.end()):
                new = {"plus": "+", "dot": ".", "number": p[0]}.get(p.lastgroup)
                yield new or str(DIGIT_WORDS[p[0].translate(_PLAIN_CASE).lower()]), p.start(), p.end()
        else:
            yield {"at": "@", "dot": ".", "nothing": ""}[m.lastgroup], m.start(), m.end()


def _worth_rewriting(text: str) -> bool:
    """A cheap test that every disguise passes."""
    if any(b in text for b in "[({<") and _BRACKETED.search(text):
        return True
    if not text.isascii() and _UNSEEN.search(text):
        return True
    return bool(_SPELLED.search(text))


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and its parts (start there, source start, source end, changed)."""
    out, parts, at, place = [], [], 0, 0
    last_digit = False
    for new, start, end in _rewritten(text):
        between = text[at:start]
        digit = new.isdigit() or new in "+."
        if between and not (last_digit and digit and not between.strip(" \t\n,-")):
            out.append(between)
            parts.append((place, at, start, False))
            place += len(between)
        if new:
            out.append(new)
            parts.append((place, start, end, True))
            place += len(new)
        at, last_digit = end, digit and new != ""
    out.append(text[at:])
    parts.append((place, at, len(text), False))
    return "".join(out), parts


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are undone, where they stand in ``text``."""
    latin = text.translate(_TO_LATIN) if not text.isascii() and _HAS_LOOK_ALIKE.search(text) else text
    if latin is text and not _worth_rewriting(text):
        return []
    plain, parts = rewrite(latin)
    starts, found = [p[0] for p in parts], []
    for start, kind, end in plain_spans(plain):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        a, b = parts[first], parts[last]
        begin = a[1] if a[3] else a[1] + start - a[0]
        stop = b[2] if b[3] else b[1] + end - b[0]
        if any(p[3] for p in parts[first:last + 1]) or latin[begin:stop] != text[begin:stop]:
            if all(stop <= k[0] or begin >= k[2] for k in known):
                found.append((begin, kind, stop))
    return found


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` per document: kind, start, end (characters, end exclusive), disguised.

    Spans are in order of start, then of kind as in ``KINDS``. Null and empty texts
    have none, repeated rows stay repeated, extra columns are not looked at.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def spans_of(text: str) -> list[dict]:
        plain = plain_spans(text)
        spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)]
        return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in sorted(spans)]

    def find(batches):
        for batch in batches:
            texts = text_column(batch.column(1))
            for at in range(0, len(texts), 500):
                part = texts.slice(at, 500)
                yield pa.record_batch([batch.column(0).slice(at, len(part)),
                                       pa.array([spans_of(t) for t in part.to_pylist()], pa.list_(span))],
                                      ["id", "spans"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        find, f"id {kind}, spans array<struct<kind:string,start:long,end:long,disguised:boolean>>"
    ).withColumnRenamed("id", id_col)
