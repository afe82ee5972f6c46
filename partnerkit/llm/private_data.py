"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Every text is searched as it stands. Then transducers undo common disguises: look-alike letters and digits of
other scripts, invisible characters, digits spelled as words, and `at` and `dot` in place of the marks. Each
keeps a record of what it rewrote, so what is found in the plain form is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from partnerkit.llm.common import map_texts

KINDS = ("email", "ip", "card", "phone")
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
                   StructField("disguised", BooleanType())])

# No pattern can start again inside a run of characters that it has already refused, so time grows with the length only.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP_HINT = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOKALIKES = ("АВЕКМНОРСТУХаеорсухіјѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧονικ",
              "ABEKMHOPCTYXaeopcyxijsdqwhABEZHIKMNOPTYXovik")
# Dashes and blanks of print.
MARKS = {**dict.fromkeys(map(ord, "\u2010\u2011\u2012\u2013\u2014\u2212"), "-"),
         **dict.fromkeys(map(ord, "\u00a0\u2007\u2009\u202f"), " ")}
BEYOND_LATIN = re.compile("[^\0-\x9f\xa1-\xff]")  # characters of these tables and the like
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")
# The digits in English, German, French and Spanish.
DIGIT_WORDS = {word: str(i) for i, words in enumerate([
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve"])
    for word in words.split()}
WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
DOT = "(?:dot|punkt|point|punto)"
# Bare words are taken for an address only if it ends like this.
LAST_LABEL = "(?:com|org|net|edu|gov|info|biz|io|eu|uk|us|de|at|ch|fr|be|es|mx)"
SPELLED = re.compile(rf"(?i)(?<!\w)(?:plus )?(?:{WORD}|[0-9]+)(?:(?: {DOT} |[ -]){WORD}(?!\w)|(?: {DOT} |(?<=[a-z])[ -])[0-9]+(?!\w))+")
SPELLED_HINT = re.compile(rf"[ -](?=[{''.join(sorted({w[0] for w in DIGIT_WORDS}))}]){WORD}(?: {DOT} |[ -]){WORD}")
SPELLED_PART = re.compile(rf"(?i)(plus )|( {DOT} )|({WORD})(?!\w)|[0-9]+|([ -])")
BRACKETED = re.compile(rf"[\[({{<] ?(?:([aA][tT]|@)|(?i:{DOT})|\.) ?[\])}}>] ?")
ADDRESS = re.compile(rf"(?i)(?<= )at ([a-z0-9-]++(?: {DOT} (?!{LAST_LABEL}(?![a-z0-9-]))[a-z0-9-]++)*+ {DOT} {LAST_LABEL})(?![a-z0-9-])")
SPELLED_DOT = re.compile(rf"(?i) {DOT} ")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits))) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """Identifiers as they stand in a text: (start, kind number, end), in order."""
    found, last = [], 0
    for m in HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, last := m.end()))
    found += [(m.start(), 1, m.end()) for m in (IP.finditer(text) if IP_HINT.search(text) else ())
              if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(found)


@cache
def plain_characters() -> dict[int, str]:
    """Characters that stand for one ASCII letter, digit or mark: wide and styled forms, digits of all scripts, look-alikes."""
    table = {}
    for code in range(128, 0x20000):
        kind, _, form = unicodedata.decomposition(chr(code)).partition(" ")
        if kind in ("<wide>", "<narrow>", "<font>") and " " not in form and int(form, 16) < 128:
            table[code] = chr(int(form, 16))
        elif unicodedata.category(chr(code)) == "Nd":
            table[code] = str(unicodedata.digit(chr(code)))
    return table | MARKS | {ord(a): b for a, b in zip(*LOOKALIKES)}


Edit = tuple[int, int, str]  # a span of the input and what it becomes


def without_invisible(text: str) -> Iterator[Edit]:
    """Drop soft hyphens, zero-width characters and direction marks."""
    return ((*m.span(), "") for m in INVISIBLE.finditer(text))


def spelled_digits(text: str) -> Iterator[Edit]:
    """Write runs with three or more spelled digits as numerals, without the blanks; a leading `plus` becomes the sign."""
    for run in SPELLED.finditer(text) if SPELLED_HINT.search(text.lower()) else ():
        parts = list(SPELLED_PART.finditer(text, *run.span()))
        for m in parts if sum(bool(m.group(3)) for m in parts) > 2 else ():
            plus, dot, word, blank = m.groups()
            if plus or dot or word or blank:
                yield *m.span(), "+" if plus else "." if dot else DIGIT_WORDS[word.lower()] if word else ""


def bracketed_marks(text: str) -> Iterator[Edit]:
    """Replace `[at]`, `(dot)` and the like by the marks."""
    return ((m.start() - (text[m.start() - 1:m.start()] == " "), m.end(), "@" if m.group(1) else ".")
            for m in BRACKETED.finditer(text))


def spelled_addresses(text: str) -> Iterator[Edit]:
    """Replace a bare `at` before a host name with spelled dots, and all dots of that address."""
    for m in ADDRESS.finditer(text):
        start, before = m.start() - 1, []
        while True:  # dots of the part before the `at`
            word = start
            while word and text[word - 1] in LOCAL:
                word -= 1
            dot = next((d for d in SPELLED_DOT.finditer(text, max(0, word - 7), word) if d.end() == word), None)
            if word == start or not dot:
                break
            before.append((*dot.span(), "."))
            start = dot.start()
        yield from reversed(before)
        yield m.start() - 1, m.start() + 3, "@"
        yield from ((*d.span(), ".") for d in SPELLED_DOT.finditer(text, m.start(1), m.end()))


TRANSDUCERS: tuple[Callable[[str], Iterable[Edit]], ...] = (without_invisible, bracketed_marks, spelled_addresses, spelled_digits)


def rewrite(text: str, edits: Iterable[Edit]) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Apply edits and return the new text with a function that maps its spans back to those of the old one.

    A character that came from an edit maps to all that the edit replaced.
    """
    parts, starts, ends, at, size = [], [0], [(0, 0, 0)], 0, 0
    for a, b, new in edits:
        if a < at:
            continue  # overlaps the edit before
        parts += [text[at:a], new]
        size += a - at
        starts.append(size)
        size += len(new)
        ends.append((size, a, b))
        at = b
    parts.append(text[at:])

    def back(start: int, end: int) -> tuple[int, int]:
        after, a, b = ends[bisect_right(starts, start) - 1]
        last, c, d = ends[bisect_right(starts, end - 1) - 1]
        return a if start < after else start - after + b, d if end - 1 < last else end - last + d

    return "".join(parts), back


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only once disguises are undone, at their places in the source.

    One that lies within a plain one of its kind is no news; one that extends it is.
    """
    now = text.translate(plain_characters()) if BEYOND_LATIN.search(text) else text
    maps = []
    for transducer in TRANSDUCERS:
        edits = list(transducer(now))
        if edits:
            now, back = rewrite(now, edits)
            maps.append(back)
    if now == text:
        return []
    added = set()
    for start, kind, end in find_plain(now):
        for back in reversed(maps):
            start, end = back(start, end)
        if not any(k == kind and s <= start and end <= e for s, k, e in plain):
            added.add((start, kind, end))
    return sorted(added)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans go together."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_private_data(df: DataFrame, text_col: str = "text", *, keep: list[str] | None = None,
                      with_text: bool = False) -> DataFrame:
    """Add ``private``, the spans of personal data of each whole text, to the columns ``keep`` (default: all).

    A span has its kind (email, ip, card or phone), start, end (exclusive, in code points) and whether it was
    disguised; spans are sorted by start and then kind. Addresses need a dot in the host, IP parts
    are at most 255, cards have 14 to 19 digits with a right check sum, phone numbers a plus and 10 to 15
    digits. ``with_text`` adds ``masked_text``, where the kind stands in place of each span. A null text has no
    spans and stays null; repeated rows get the same result; a kept column named like a new one gives way.
    """
    def compute(texts: list[bytes | None]) -> list:
        lists, clean = [], []
        for data in texts:
            text = (data or b"").decode("utf-8", "replace")
            plain = find_plain(text)
            found = sorted([(*s, False) for s in plain] + [(*s, True) for s in find_disguised(text, plain)])
            lists.append([(KINDS[kind], start, end, hidden) for start, kind, end, hidden in found])
            if with_text:
                clean.append(None if data is None else masked(text, [s[:3] for s in found]))
        return [lists, clean] if with_text else [lists]

    fields = [StructField("private", ArrayType(SPAN))] + [StructField("masked_text", StringType())] * with_text
    return map_texts(df, text_col, df.columns if keep is None else keep, fields, compute)
