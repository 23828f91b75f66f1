"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also in disguise.

Identifiers written plainly are found in the text itself.  Others are hidden
from such patterns by look-alike characters, spelled digits or words for the
at sign and the dot.  A cascade of transducers rewrites these disguises and
records every edit, so that what is found in the rewritten text is reported by
its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import text_of

KINDS = ("email", "ip", "card", "phone")
MOST_PER_PART = 255
CARD_DIGITS, PHONE_DIGITS = range(12, 20), range(9, 16)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats keep long runs linear; they match what plain repeats match.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# All numbers, so that none is tried again from its second digit on; those of four parts are addresses.
_IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile("[^0-9]+")

# Letters and signs that look like ASCII ones but are not their compatibility forms: look-alikes, then what they stand for.
LOOKALIKES = {
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁ": "ABESIJKMHOPCTYXaesijopcyxd",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧονικρ": "ABEZHIKMNOPTYXovikp",
    "‐‑‒–—−·•∙": "------...",
}
# Characters without a width.
INVISIBLE = "­​‌‍⁠﻿"
# Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
AT_WORDS = "at|arobase|arroba|klammeraffe"
DOT_WORDS = "dot|punkt|point|punto"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers that stand in the text as they are, in order."""
    spans: list[Span] = []
    start = 0  # of what may belong to the next local part
    if "@" in text:
        at = text.find("@")
        while at >= 0:
            local = text[start:at]
            length = len(local) - len(local.rstrip(LOCAL))
            start = at + 1
            if length and (domain := _DOMAIN.match(text, at)):
                start = domain.end()
                spans.append((at - length, 0, start))
            at = text.find("@", start)
    for found in _IP.finditer(text):
        parts = found[0].split(".")
        # a part may be longer than what int() reads
        if len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= MOST_PER_PART for part in parts):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= CARD_DIGITS.start:
            digits = found[0].replace(" ", "").replace("-", "")
            if len(digits) in CARD_DIGITS and luhn(digits):
                spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if len(_NO_DIGITS.sub("", found[0])) in PHONE_DIGITS:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


class Rewriting:
    """A text rewritten at the matches of a pattern, with the source of every part."""

    def __init__(self, source: str, pattern: re.Pattern, replacement: Callable[[re.Match], str]):
        parts, at, length = [], 0, 0
        # edits: where they start and end in the new text, and in the source
        self.starts, self.ends, self._from, self._to = [], [], [], []
        for found in pattern.finditer(source):
            new = replacement(found)
            parts += (source[at:found.start()], new)
            length += found.start() - at
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            self._from.append(found.start())
            self._to.append(at := found.end())
        self.text = "".join([*parts, source[at:]]) if parts else source

    def origin(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source's start and end of a part of the new text, and whether an edit lies in it."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        edited = last > first or last >= 0 and start < self.ends[last]
        return self._source(first, start, False), self._source(last, end - 1, True), edited

    def _source(self, edit: int, place: int, end: bool) -> int:
        if edit < 0:
            return place + end
        if place < self.ends[edit]:
            return self._to[edit] if end else self._from[edit]
        return self._to[edit] + place - self.ends[edit] + end


def _made_transducers() -> list[tuple[Sequence[str], re.Pattern, Callable[[re.Match], str]]]:
    """Disguises in the order in which they are undone: strings one of which a text must hold, pattern, and what a match stands for.

    They read lower-case text.
    """
    plain = {a.lower(): b.lower() for alike, meant in LOOKALIKES.items() for a, b in zip(alike, meant)}
    plain |= dict.fromkeys(INVISIBLE, "")
    # the pattern has all mathematical letters as one range, as single characters above U+FFFF are slow to find
    maths = range(0x1D400, 0x1D800)
    for code in (*range(0x80, 0x10000), *maths):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        meant = unicodedata.normalize("NFKC", char).lower() if digit is None else str(digit)
        if len(meant) == 1 and "!" <= meant <= "~" and char not in "ªº¹²³":
            plain.setdefault(char, meant)
    signs = "".join(re.escape(c) for c in plain if ord(c) not in maths)
    digits = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())}
    word = rf"(?:{'|'.join(sorted(digits, key=len, reverse=True))})"
    dot = rf"(?: {{1,3}}(?:{DOT_WORDS}) {{1,3}}| ?[\[({{<] ?(?:{DOT_WORDS}|\.) ?[\])}}>] ?)(?=[a-z0-9])"
    # a bare word for the at sign counts only before a name with a disguised dot: "look at example.com" has no address
    at = (rf"(?: {{1,3}}(?:{AT_WORDS}|@) {{1,3}}(?=[a-z0-9-]{{1,63}}(?:\.[a-z0-9-]{{1,63}}){{0,8}}{dot})"
          rf"| ?[\[({{<] ?(?:{AT_WORDS}|@) ?[\])}}>] ?(?=[a-z0-9]))")
    signs_of_dots = (*"[({<", *DOT_WORDS.split("|"))
    return [
        ((), re.compile(f"[{signs}{chr(maths.start)}-{chr(maths.stop - 1)}]"), lambda m: plain.get(m[0], m[0])),
        # letters that stand for 0 and 1 between digits
        ((), re.compile(r"(?<=[0-9])[. -]?[oil]{1,3}(?=[ .-]?[0-9])"),
         lambda m: m[0].replace("o", "0").replace("i", "1").replace("l", "1")),
        (signs_of_dots, re.compile(at), lambda m: "@"),
        (signs_of_dots, re.compile(dot), lambda m: "."),
        (("plus ",), re.compile(r"\bplus (?=[a-z0-9])"), lambda m: "+"),
        # single words for digits are common in clean text, so only several in a row count
        ((), re.compile(rf"\b{word}(?:[ .-]{word})+\b"),
         lambda m: "".join(digits.get(part, part) for part in re.split("([.])|[ -]", m[0]) if part)),
    ]


_transducers: list = []


def transducers() -> list[tuple[Sequence[str], re.Pattern, Callable[[re.Match], str]]]:
    """The transducers, made once in a process; a cached function would not travel to workers without this package."""
    if not _transducers:
        _transducers.extend(_made_transducers())
    return _transducers


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only the rewritten text shows, by their place in the source."""
    steps: list[Rewriting] = []
    text = text.replace("İ", "i").lower()  # the only letter that would become two
    for signs, pattern, replacement in transducers():
        if signs and not any(sign in text for sign in signs):
            continue
        step = Rewriting(text, pattern, replacement)
        if step.starts:
            steps.append(step)
            text = step.text
    spans = []
    for start, kind, end in plain_spans(text) if steps else []:
        disguised = False
        for step in reversed(steps):
            start, end, edited = step.origin(start, end)
            disguised |= edited
        if disguised:
            spans.append((start, kind, end))
    return spans


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and these with the disguised ones that no plain span of the kind covers, both in order."""
    plain = plain_spans(text)
    covered = {kind: [s for s in plain if s[1] == kind] for kind in range(len(KINDS))}

    def is_new(span: Span) -> bool:
        start, kind, end = span
        at = bisect_right(covered[kind], (start, kind, len(text))) - 1
        return at < 0 or covered[kind][at][2] < end

    return plain, sorted({*plain, *filter(is_new, disguised_spans(text))})


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(text: Column) -> Column:
    """Struct of ``plain`` and ``spans`` (as ``kind:start:end``, by start) and the number of plain spans by kind.

    For a text column without NULLs.  Places count code points, ends are exclusive.
    """
    numbers = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(f"plain string, spans string, {', '.join(f'{n} bigint' for n in numbers)}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                plain, spans = all_spans(text)
                kinds = [s[1] for s in plain]
                rows.append((written(plain), written(spans), *map(kinds.count, range(len(KINDS)))))
            yield pd.DataFrame(rows, columns=["plain", "spans", *numbers])

    return find(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: the id column, counts and places of plain spans, and all ``spans``.

    One narrow pass over whole texts.  NULL and empty texts have none.
    Repeated rows stay.  Of identifiers that overlap within a kind the first
    counts; a number can be a card and a phone number at once.
    """
    return (docs.select(F.col(id_col), personal_data(text_of(text_col)).alias("found"))
            .select(id_col, *(f"found.n_{kind}" for kind in KINDS), "found.plain", "found.spans"))
