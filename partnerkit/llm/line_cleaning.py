"""Line-first cleaning: judge every line by simple rules, drop the failures, then judge the document."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField

from partnerkit.llm.common import map_texts

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
# Marks that may end a sentence, and quotes or brackets that may follow them.
SENTENCE_END = re.compile(r"""[.!?…:;。！？।؟]["'”’»)\]*_]*(\s|$)""")
# Marks that separate the entries of menus and link lists.
MENU_MARKS = re.compile(r"[|»«›•·→]|\s[>/-]\s")
BOILERPLATE = re.compile(
    r"cookies?\b.*\b(policy|accept|use)|privacy policy|terms of (use|service)|all rights reserved"
    r"|\blicensed under\b|©|enable javascript|\bsubscribe\b.*\bnewsletter|lorem ipsum"
    r"|^\s*(share|tweet|read more|log ?in|sign ?up|home)\b\W*$", re.I)

LINE_RULES = ("unended", "menu", "symbols", "boilerplate")


def failed_rule(line: str) -> str | None:
    """The first rule that a line breaks, or None for a good line.

    ``menu``: at least three separators, one for every four words or more. ``symbols``:
    one symbol of ``#*$%&|<>`` for every three words or more. ``boilerplate``: a
    phrase of notices, licences or buttons. ``unended``: not one finished sentence.
    """
    n = len(line.split())
    marks = len(MENU_MARKS.findall(line))
    if marks >= 3 and 4 * marks >= n:
        return "menu"
    if 3 * sum(line.count(c) for c in "#*$%&|<>") >= max(n, 3):
        return "symbols"
    if BOILERPLATE.search(line):
        return "boilerplate"
    if not SENTENCE_END.search(line):
        return "unended"
    return None


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    n = len(words) - 2
    if n < 2:
        return 0
    keys = np.fromiter(map(hash, zip(words, words[1:], words[2:])), np.int64, n)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.searchsorted(twice, keys)
    hit = twice[np.minimum(found, len(twice) - 1)] == keys
    covered = np.zeros(n + 2, bool)
    for shift in range(3):
        covered[shift:n + shift] |= hit
    return int(covered.sum())


def clean_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_words: int = 50,
                max_repeat_percent: int = 50, max_lost_percent: int = 50, with_text: bool = True) -> DataFrame:
    """Drop bad lines of every text, then reject documents that lose too much.

    Returns ``id_col``, the counts n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of the whole text, base_failed (fewer than ``min_words`` words, or more
    than ``max_repeat_percent`` of them in repeated three-word windows), lost_share (the
    share of word characters on dropped lines), one count of dropped lines per rule,
    kept, and clean_text with the lines that passed (null if ``with_text`` is false).
    A null or blank text has no words and is rejected. Other columns are ignored and
    repeated rows are judged one by one.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    dropped = [f"n_{r}_lines" for r in LINE_RULES]
    fields = [*(StructField(c, LongType()) for c in counts), StructField("base_failed", BooleanType()),
              StructField("lost_share", DoubleType()), *(StructField(c, LongType()) for c in dropped),
              StructField("kept", BooleanType()), StructField("clean_text", StringType())]

    def one(data: bytes | None) -> tuple:
        data = data or b""
        text = data.decode("utf-8", "replace")
        words = data.split()
        word_chars = len(text) - sum(data.count(c) for c in SPACES)
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        repeated = repeated_window_words(words)
        failed = len(words) < min_words or 100 * repeated > max_repeat_percent * len(words)
        breaks, lost, good = dict.fromkeys(LINE_RULES, 0), 0, []
        for line in lines:
            rule = failed_rule(line)
            if rule:
                breaks[rule] += 1
                lost += len("".join(line.split()))
            else:
                good.append(line)
        share = min(1.0, lost / word_chars) if word_chars else 0.0
        return (len(words), word_chars, sum(data.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
                repeated, failed, share, *breaks.values(), not failed and 100 * share <= max_lost_percent,
                "\n".join(good) if with_text else None)

    def compute(texts: list[bytes | None]) -> list:
        return list(zip(*map(one, texts))) or [[] for _ in fields]

    return map_texts(df.select(F.col(id_col), F.col(text_col)), text_col, [id_col], fields, compute)
