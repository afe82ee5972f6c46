"""Personal data: plain identifiers against their definition, disguised ones at their places in the source.

All names, addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from partnerkit.llm import private_data
from partnerkit.llm.private_data import KINDS, find_disguised, find_plain


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(d := re.sub("[ -]", "", t)) <= 19 and luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15)]


def test_plain_identifiers_match_their_definition():
    rng = random.Random(1)
    parts = ["a", "b", "@", ".", "-", " ", "1", "0", "25", "+", "(", "12345", "é", "4111111111111111", "\n", "_", "٣", "🙂"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(PATTERNS)
                      for m in re.finditer(pattern, text) if holds(m.group()))
        assert find_plain(text) == want, text


@pytest.mark.parametrize("kind, disguised", [
    ("email", "john [at] example [dot] com"), ("email", "j.doe(AT)mail(dot)example.org"), ("email", "ann dot lee at mail dot example dot com"),
    ("email", "jоhn@exаmple.com"), ("email", "jo­hn​@example.com"), ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "4111 1111 1111 one one one one"), ("card", "4111–1111–1111–1111"), ("ip", "one nine two dot one six eight dot zero dot one"),
    ("phone", "plus four nine one seven two five five five one two three four"), ("phone", "+٤٩ ١٧٢ ٥٥٥١٢٣٤")])
def test_disguised_identifiers_keep_their_place(kind, disguised):
    for before, after in (("", ""), ("Ça va: ", " soon"), ("zero​ width [dot] page: ", ", or­ later")):
        text = before + disguised + after
        found = find_disguised(text, find_plain(text))
        assert [(KINDS[k], text[s:e]) for s, k, e in found] == [(kind, disguised)]


def test_prose_is_left_alone():
    for text in ("We met one two three times at noon", "look at this dot and that", "+1 (848) 555-1373 un deux", "pages 10–12 [at] home",
                 "12² + 3² = 153", "at zero point five"):
        assert [k for _, k, _ in find_disguised(text, find_plain(text)) if KINDS[k] != "phone"] == []
    assert find_disguised("+1 (848) 555-1373 Un", find_plain("+1 (848) 555-1373 Un")) == []


def test_long_texts_take_time_in_proportion():
    for text in ("1" * 10 ** 6, "a" * 10 ** 6, "@" * 10 ** 6, "+1" + "(" * 10 ** 6, "a@b." * 10 ** 5, "one " * 10 ** 5, "at a dot " * 10 ** 5):
        start = time.process_time()
        find_disguised(text, find_plain(text))
        assert time.process_time() - start < 10


def test_spans_and_masks_of_a_table(spark):
    rows = [(1, "mail a@b.cd or c [at] d.ef", "x"), (1, "mail a@b.cd or c [at] d.ef", "x"), (2, None, None), (None, "", "y")]
    df = spark.createDataFrame(rows, "doc_id int, text string, private string")
    got = private_data.find_private_data(df, keep=["doc_id", "private"], with_text=True).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.private], r.masked_text) for r in got if r.masked_text) == [
        (1, [("email", 5, 11, False), ("email", 15, 26, True)], "mail [email] or [email]")] * 2
    assert [(r.private, r.masked_text) for r in got if not r.masked_text] == [([], None), ([], "")]
    assert private_data.find_private_data(df.limit(0)).collect() == []
