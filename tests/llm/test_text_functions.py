"""The text algorithms against brute force, without Spark."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash

from partnerkit.llm.decontamination import build_index, edited, edits_within, normalise, search_texts
from partnerkit.llm.decontamination import TABLE_BITS
from partnerkit.llm.language_id import codewords, fit
from partnerkit.llm.line_cleaning import failed_rule, repeated_window_words
from partnerkit.llm.packing import pack_block
from partnerkit.llm.page_text import main_text, page_lines, shared_lines
from partnerkit.llm.quality_model import FactorisationMachine
from partnerkit.llm.repeats import stretches, suffix_array
from partnerkit.llm.simhash import fingerprint, trie_links


def test_suffix_array():
    rng = np.random.default_rng(1)
    for n in (1, 5, 9, 50, 300):
        for letters in (1, 2, 4):
            x = rng.integers(0, letters, n).astype(np.uint8)
            assert suffix_array(x).tolist() == sorted(range(n), key=lambda i: bytes(x[i:]))


def test_stretches_cover_every_string_once_and_agree_on_the_gram():
    rng = np.random.default_rng(2)
    parts = [bytes(rng.integers(97, 100, 400).astype(np.uint8)) for _ in range(3)]
    grams: dict[bytes, set] = {}
    for text in (parts[0] + parts[1], parts[2] + parts[0], b"ab" * 500, b"x" * 99):
        starts, counts, found, _ = stretches(text, 100)
        assert [p for s, c in zip(starts, counts) for p in range(s, s + c)] == list(range(len(text) - 99))
        for s, c, g in zip(starts, counts, found):
            for p in range(s, s + c):
                grams.setdefault(text[p:p + 100], set()).add(int(g))
    assert {len(g) for g in grams.values()} == {1}


def test_fingerprint_matches_its_definition():
    text = "The cat SAT on\tthe mat \n the cat sat é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % (1 << 64) == want
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"One Two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)


def test_trie_links_find_exactly_the_near_pairs():
    rng = np.random.default_rng(3)
    values = np.unique(np.array([7, 1 << 63, 0], np.uint64)[rng.integers(0, 3, 400)]
                       ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
                       ^ (np.uint64(1) << rng.integers(0, 9, 400).astype(np.uint64)))
    zero = np.zeros(len(values), np.int64)
    a, b = trie_links(values, zero, zero, 2)
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if int(values[i] ^ values[j]).bit_count() <= 2}
    assert len(a) == len(want) and {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == want
    half = (values >> np.uint64(63)).astype(np.int64)
    a, b = trie_links(values, zero, half, 2)
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in want if half[i] != half[j]}


def test_edit_distance_and_search():
    def plain(a: bytes, b: bytes) -> int:
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row)

    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (bytes(rng.integers(97, 100, rng.integers(m, n)).astype(np.uint8)) for m, n in ((1, 30), (0, 50)))
        assert edits_within(a, b, 99) == plain(a, b)
        assert edits_within(a, b, 3) == (plain(a, b) if plain(a, b) <= 3 else None)
    # Items and filler of words made up for the test.
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(3000)]
    items = [(i, normalise(" ".join(rng.choice(words, 40)).encode())) for i in range(40)]
    index = build_index(items, 0.07, 0.99)
    table = np.zeros(1 << TABLE_BITS, bool)
    table[index.seeds >> np.uint64(64 - TABLE_BITS)] = True
    filler = " ".join(rng.choice(words, 100)).encode()
    texts = [filler + b" " + edited(t, index.limits[i], rng) + b" " + filler for i, t in items * 5]
    found = {(a, b) for a, b, _, _ in search_texts(index, table, texts)}
    assert np.mean([(k, k % 40) in found for k in range(len(texts))]) > 0.95
    assert all(a % 40 == b for a, b in found)
    assert search_texts(index, table, [filler, b"", b"x"]) == []


def test_line_rules():
    assert failed_rule("Home | News | Sport | Contact") == "menu"
    assert failed_rule("a### b### c###.") == "symbols"
    assert failed_rule("© 2020 Someone. All rights reserved.") == "boilerplate"
    assert failed_rule("Just a heading") == "unended"
    assert failed_rule("A good sentence, with a comma.") is None
    assert repeated_window_words(b"a b c d a b c e".split()) == 6
    assert repeated_window_words(b"a a a a".split()) == 4
    assert repeated_window_words(b"a b".split()) == 0


def test_shared_lines_are_a_longest_common_subsequence():
    def length(a: list, b: list) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b, 1):
                new.append(row[j - 1] + 1 if x == y else max(row[j], new[-1]))
            row = new
        return row[-1]

    random.seed(5)
    for _ in range(500):
        a, b = ([random.choice(s) for _ in range(random.randint(0, 12))] for s in ("abcde", "abcdf"))
        flags, rest = shared_lines(a, b), iter(b)
        assert sum(flags) == length(a, b) and all(x in rest for x, f in zip(a, flags) if f)


def test_main_text():
    # Pages made up for the test.
    page = page_lines('<title>T</title><div class="cookie-bar">We use cookies</div><nav><li>a</li></nav><article>'
                      "<h1>Big&nbsp;title &amp; more</h1><p>One <b>two</b><br>three<p class='ad'>buy<p>Four"
                      '<script>x("</article>")</script><form><p>mail</p></form><section id="comments"><p>first!</p></section>'
                      "<div>Print this</div></article><footer>f</footer>")
    assert main_text(page, [])[0] == "Big title & more\n\nOne two three\n\nFour\n\nPrint this"
    other = page_lines("<article><h1>Else</h1><p>Four</p><div>Print this</div></article>")
    assert main_text(page, [page, other])[0] == "Big title & more\n\nOne two three\n\nFour"
    bare = [page_lines(f"<div>Our site</div><p>{t}</p><div>Imprint</div>") for t in ("First text", "Second text")]
    assert main_text(bare[0], [bare[1]]) == ("First text", 2)
    assert main_text(page_lines(""), []) == ("", 0)


def test_packing_keeps_every_piece_and_shrinks_bins():
    lengths = np.random.default_rng(6).integers(1, 65, 500)
    bins, offsets, used, sizes = pack_block(lengths, [16, 32, 64], 1 << 16)
    spans = sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist()))
    ends: Counter = Counter()
    for b, start, n in spans:
        assert start == ends[b]
        ends[b] += n
    assert all(ends[b] == u <= s and (s == 16 or u > s // 2) for b, (u, s) in enumerate(zip(used, sizes)))
    assert used.sum() / sizes.sum() > 0.95


def test_codewords_and_pair_identity():
    for n in (1, 2, 4, 7, 30):
        code = codewords(n)
        assert len(np.unique(code, axis=0)) == n
    rng = np.random.default_rng(8)
    model = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(6) for j in range(i + 1, 6))
    assert np.isclose(model.score(x[None])[0], 1 / (1 + np.exp(-(0.3 + model.weights @ x + pairs))))


def test_layout_classes_do_not_hide_the_article():
    # Pages made up for the test.
    for html, want in [
            ('<body class="home right-sidebar"><p>The text</p></body>', "The text"),
            ('<main class="content with-sidebar"><p>The text</p></main>', "The text"),
            ('<div class="header-fixed"><p>The text of it</p><div class="footer">end</div></div>', "The text of it"),
            ('<div class="right-sidebar"><article><p>Text</p></article><div class="sidebar"><p>On the side</p></div></div>', "Text"),
            ('<article><p>Text</p></article><div class="comments"><article class="comment"><p>I say</p></article></div>', "Text"),
            ('<nav class="menu"><article>no</article></nav><p>Some text</p>', "Some text")]:
        assert main_text(page_lines(html), [])[0] == want


def test_benchmark_items_of_every_length_are_found():
    # Items and texts made up for the test.
    rng = np.random.default_rng(9)

    def text(n: int) -> bytes:
        return b" ".join(bytes(rng.integers(97, 117, rng.integers(2, 9)).astype(np.uint8)) for _ in range(n))[:n - 1] + b"x"

    for n in (8, 15, 30, 50, 95, 300):
        items = [text(n) for _ in range(60)]
        index = build_index(list(enumerate(items)), 0.07, 0.99)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[index.seeds >> np.uint64(64 - TABLE_BITS)] = True
        docs = [b" ".join([text(80), edited(item, index.limits[i], rng), text(80)]) for _ in range(4) for i, item in enumerate(items)]
        found = {(doc, item) for doc, item, _, _ in search_texts(index, table, docs)}
        assert sum((doc, doc % 60) in found for doc in range(len(docs))) > 0.9 * len(docs)


def test_items_in_scripts_without_blanks_and_short_ones():
    item = "中国的首都是北京，人口超过两千万人"
    index = build_index([(1, item.encode()), (2, b"yes")], 0.07, 0.99)
    table = np.ones(1 << TABLE_BITS, bool)
    docs = [f"我们知道{item}，对吗".encode(), b"yesterday", b"oh yes, indeed", b""]
    assert [(doc, item) for doc, item, _, _ in search_texts(index, table, docs)] == [(0, 0), (2, 1)]


def test_language_model_memory_follows_the_features():
    import tracemalloc

    # Features made up for the test: each of 40 languages prefers 16 of 640 places.
    rng = np.random.default_rng(1)
    labels = np.repeat(np.arange(40), 100)
    x = rng.random((4000, 640), np.float32)
    for k in range(40):
        x[labels == k, 16 * k:16 * k + 16] += 3
    x = np.sqrt(x / x.sum(axis=1, keepdims=True))
    tracemalloc.start()
    model = fit(x, labels.astype(str))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * x.nbytes
    order, _ = model.decode(x[::7])
    assert np.mean(np.array(model.languages)[order[:, 0]] == labels[::7].astype(str)) > 0.98
