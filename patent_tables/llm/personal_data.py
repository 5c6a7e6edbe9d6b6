"""Personal data in texts, also where it is disguised.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their plain patterns. A second look undoes disguises first: look-alike
characters, digits written as words, and "at" and "dot" in place of their
signs. Each rewriting keeps, for every character it writes, the stretch of the
source text it stands for, so that what is found in the rewritten text is
reported at its place in the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import bounded_batches

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where its first run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    free = 0  # where the next address may begin
    at = text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(LOCAL_PART))
        found = begin < at and DOMAIN.match(text, at)
        if found:
            yield begin, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind, leftmost first; a match that fails its check is dropped."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class Rewritten(NamedTuple):
    """A text whose character ``i`` stands for ``source[starts[i]:ends[i]]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    changed: np.ndarray

    def sub(self, pattern: re.Pattern, write) -> Rewritten:
        """Replace each match by ``write(match)``, which stands for all of it."""
        return self.replace((*m.span(), write(m)) for m in pattern.finditer(self.text))

    def replace(self, changes: Iterable[tuple[int, int, str]]) -> Rewritten:
        """Put a new text in place of each stretch, given in order; it stands for all of the stretch."""
        parts, at = [], 0
        for first, last, new in changes:
            if new == self.text[first:last]:
                continue
            n = len(new)
            begin, end = self.starts[first], self.ends[last - 1]
            parts.append(self._slice(at, first))
            parts.append(Rewritten(new, np.full(n, begin), np.full(n, end), np.ones(n, bool)))
            at = last
        if not parts:
            return self
        parts.append(self._slice(at, len(self.text)))
        return Rewritten("".join(p.text for p in parts), *(np.concatenate(x) for x in list(zip(*parts))[1:]))

    def _slice(self, a: int, b: int) -> Rewritten:
        return Rewritten(self.text[a:b], self.starts[a:b], self.ends[a:b], self.changed[a:b])


# Cyrillic and Greek letters that look like the Latin letters below them.
LOOK_ALIKE = dict(
    zip(
        "аеорсухіјѕԁԛԝһАВЕКМНОРСТУХІЈЅαοενρτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxijsdqwhABEKMHOPCTYXIJSaoevptABEZHIKMNOPTYX",
    )
)
INVISIBLE = "­​‌‍⁠﻿"
# Besides the letters above: dashes, special spaces, digits of other scripts,
# full-width forms and mathematical letters.
DISGUISED = re.compile(
    f"[{''.join(LOOK_ALIKE)}{INVISIBLE}  -  ‐-―−"
    "٠-٩۰-۹०-९！-～\U0001d400-\U0001d7ff]"
)

DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine oh".split(), "01234567890"))
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_RUN = rf"{_DIGIT}(?:[ ,-]+{_DIGIT})*"
# Four digit words in a row or more, or any number of them after a plus or
# between digits; others are ordinary prose.
SPELLED = re.compile(
    rf"\bplus[ ,-]+{_RUN}\b|\b{_DIGIT}(?:[ ,-]+{_DIGIT}){{3,}}\b|(?<=[0-9][ -]){_RUN}(?=[ -][0-9])", re.IGNORECASE
)
# A number in digits or spelled, as long as it goes on.
NUMBER = re.compile(rf"\b(?:{_DIGIT}\b(?:[ ,-]++{_DIGIT}\b)*+|[0-9]++\b)", re.IGNORECASE)
# (at), [dot] and the like, also around the sign itself.
BRACKETED = re.compile(r"[ ]?[(\[{<][ ]?(at|dot|@|\.)[ ]?[)\]}>][ ]?", re.IGNORECASE)
# name at host dot domain, without brackets; the ending tells it from prose:
# a country's or one of the common others.
COUNTRIES = """
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd
cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf
gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km
kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz
na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg
sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc
ve vg vi vn vu wf ws ye yt za zm zw"""
OTHERS = """com org net edu gov mil int info biz name pro mobi app dev online site shop store tech cloud xyz club blog
live email agency digital group world life news media studio design systems solutions network company"""
ENDINGS = "|".join([*COUNTRIES.split(), *OTHERS.split()])
_HOST = r"(?!(?:the|an?|this|that|each|every|one|its?|his|her|their|our|your|my)\b)[A-Za-z0-9-]+"
SPOKEN = re.compile(
    r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]+)(?: at |@)"
    rf"({_HOST}(?:(?: dot |\.)[A-Za-z0-9-]+)*(?: dot |\.)(?:{ENDINGS})\b)",
    re.IGNORECASE,
)
# What stands before "at" and a web address in prose.
NO_NAMES = set(
    """us me him her them it you is are was were be been here there and or only also now online available accessible
    look looking found find visit hosted located published posted listed shown page site website web more read see
    code source project documentation details information""".split()
)
HINT = re.compile(
    rf"{BRACKETED.pattern}| dot | at [a-z0-9.-]+\.[a-z]|\b{_DIGIT}[ ,-]+{_DIGIT}\b"
    rf"|\bplus[ ,-]+{_DIGIT}\b|[0-9][ -]{_DIGIT}[ -][0-9]",
    re.IGNORECASE,
)


def _plain_character(c: str) -> str:
    if c in INVISIBLE:
        return ""
    if c in LOOK_ALIKE:
        return LOOK_ALIKE[c]
    if unicodedata.category(c) in ("Pd", "Sm") and c not in "＋＜＝＞｜～":
        return "-"
    return str(unicodedata.digit(c, "")) or unicodedata.normalize("NFKC", c)


def _spoken_digits(m: re.Match) -> str:
    words = re.split(r"[ ,-]+", m[0].lower())
    return "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in words)


def _dotted_numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Stretches of four numbers with a dot, or "dot", between them, and how they look in digits."""
    row: list[re.Match] = []
    for m in NUMBER.finditer(text):
        if row and text[row[-1].end() : m.start()].lower() not in (" dot ", "."):
            row = []
        row.append(m)
        if len(row) == 4:
            numbers = ("".join(DIGIT_WORDS.get(w, w) for w in re.split(r"[ ,-]+", x[0].lower())) for x in row)
            yield row[0].start(), m.end(), ".".join(numbers)
            row = []


def _spoken_address(m: re.Match) -> str:
    if " " not in m[0] or (" dot " not in m[0].lower() and m[1].lower() in NO_NAMES):
        return m[0]
    return f"{m[1]}@{re.sub(' dot ', '.', m[2], flags=re.IGNORECASE)}"


def find_disguised(text: str) -> list[tuple[str, int, int]]:
    """Spans that only show once disguises are undone."""
    strange = not text.isascii() and DISGUISED.search(text)
    if not strange and not HINT.search(text):
        return []
    at = np.arange(len(text))
    plain = Rewritten(text, at, at + 1, np.zeros(len(text), bool))
    if strange:
        plain = plain.sub(DISGUISED, lambda m: _plain_character(m[0]))
    plain = plain.sub(BRACKETED, lambda m: "@" if m[1].lower() in ("at", "@") else ".")
    plain = plain.sub(SPOKEN, _spoken_address)
    plain = plain.replace(_dotted_numbers(plain.text))
    plain = plain.sub(SPELLED, _spoken_digits)
    return [
        (kind, int(plain.starts[a]), int(plain.ends[b - 1]))
        for kind, spans in find_plain(plain.text).items()
        for a, b in spans
        if plain.changed[a:b].any()
    ]


def find_all(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans by kind, and those with the disguised ones added.

    A disguised span that overlaps a plain one is added only if it holds all
    of it, as when one letter of an address is a look-alike.
    """
    plain = find_plain(text)
    taken = [span for spans in plain.values() for span in spans]
    every = {kind: list(spans) for kind, spans in plain.items()}
    for kind, a, b in find_disguised(text):
        if all(b <= c or d <= a or (a <= c and d <= b and b - a > d - c) for c, d in taken):
            every[kind].append((a, b))
            taken.append((a, b))
    return plain, {kind: sorted(spans) for kind, spans in every.items()}


def written(found: dict[str, list[Span]]) -> str:
    """``kind:start:end``, comma-joined, by kind and place."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in found[kind])


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of each text, as character spans (end exclusive).

    ``n_email, n_ip, n_card, n_phone`` count the plain spans, ``base_sha256``
    is the hash of their list, and ``spans`` lists them with the disguised
    ones. One row per input row; a null text has no spans, and very long texts
    are read whole, in time that grows with their length.
    """

    def find(batches):
        for batch in bounded_batches(batches):
            found = [find_all(t) for t in pc.fill_null(batch.column(1), "").to_pylist()]
            counts = [pa.array([len(plain[kind]) for plain, _ in found], pa.int64()) for kind in KINDS]
            sums = [hashlib.sha256(written(plain).encode()).hexdigest() for plain, _ in found]
            spans = [written(every) for _, every in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(sums, pa.string()), pa.array(spans, pa.string())],
                names=[id, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    kind = docs.schema[id].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col(id), F.col(text).alias("text")).mapInArrow(
        find, f"`{id}` {kind}, {counts}, base_sha256 string, spans string"
    )
