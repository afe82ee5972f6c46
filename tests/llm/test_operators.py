"""The corpus operators on small tables with odd rows: nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partnerkit.llm import (decontamination, language_id, line_cleaning, packing, page_text, quality_model, queries,
                            repeats, sharding, simhash, url_filter)
from partnerkit.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label string, k1 string"


def sentence(rng, words: int) -> str:
    return " ".join("".join(rng.choice(list("abcdefghijklmno"), rng.integers(2, 9))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test, with columns whose names clash with those of results."""
    rng = np.random.default_rng(1)
    texts = [sentence(rng, 80) for _ in range(12)]
    texts += [texts[0]] * 3 + [texts[1] + " " + texts[2], texts[3].replace("a", "e", 1), None, "", "  \n ", "x", "123 !",
                               "the same " * 3000, "é" * 700, texts[4] + "\n" + texts[4]]
    rows = [(i, t, "en" if i % 2 else None, None, None, None, "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[6], None, None, None, None, None, None)], SCHEMA).cache()


def results(docs, spark):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"), "score")
    items = docs.select(F.col("doc_id").alias("item_id"), "text").filter("doc_id in (1, 17, 18)")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    lang = language_id.train_language_model(docs, "text", "lang", F.col("doc_id"))
    good = quality_model.train_quality_model(docs, labels, "doc_id", "text", "quality")
    return {
        "clean": line_cleaning.clean_lines(docs), "pages": page_text.extract_text(pages),
        "leaks": decontamination.find_contamination(docs, items), "lang": language_id.identify_languages(docs, lang),
        "shards": sharding.shard_documents(docs, 4), "quality": quality_model.score_quality(docs, good),
        "near": simhash.near_duplicates(docs), "urls": url_filter.judge_urls(pages, [("org/", "allow")], url_filter.hosts_with_words(pages, ["bets"])),
        "packed": packing.pack_documents(docs), "repeats": repeats.remove_repeats(docs, 100)}


def test_odd_and_empty_tables(spark, docs):
    n = docs.count()
    for name, df in results(docs, spark).items():
        rows = df.collect()
        assert len(rows) == n or name in ("leaks", "packed"), name
    for name, df in results(docs.limit(0), spark).items():
        assert df.collect() == [], name


@pytest.mark.parametrize("group_rows", [1, 4, 1000])  # with and without splitting large groups
def test_repeated_text_matches_brute_force(spark, docs, group_rows):
    # One passage in different surroundings, some of them shared by a few texts, and long runs of one mark.
    rng = np.random.default_rng(3)
    passage, ends = sentence(rng, 40), [sentence(rng, 9) for _ in range(3)]
    more = [ends[i % 3] * (i % 2) + sentence(rng, 20)[i:] + passage + "-" * (i % 4 * 45) + ends[i % 3][:30 + i] + sentence(rng, 20)
            for i in range(14)]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    rows = docs.select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + 100] for t in texts for i in range(len(t) - 99))
    want = Counter()
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 99):
            gone[i:i + 100] |= seen[t[i:i + 100]] > 1
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        left = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        want[r.doc_id, len(t), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()] += 1
    got = repeats.remove_repeats(docs, 100, keep=["doc_id"], with_text=False, group_rows=group_rows)
    assert Counter(map(tuple, got.collect())) == want


def test_repeat_removal_keeps_columns_of_any_name(spark):
    passage = sentence(np.random.default_rng(5), 40)
    rows = [(1, "x" + passage, 5, "a"), (2, passage + "y", 6, None), (3, None, 7, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _k1 int, _text string")
    got = repeats.remove_repeats(docs, 100).select("doc_id", "_k1", "_text", "kept_text").collect()
    assert sorted(map(tuple, got)) == [(1, 5, "a", "x"), (2, 6, None, "y"), (3, 7, "b", "")]


def test_near_duplicates_in_a_dense_cluster(spark):
    rng = np.random.default_rng(2)
    values = {int(x) for x in (np.uint64(1) << rng.integers(0, 12, 500).astype(np.uint64))
              ^ (np.uint64(1) << rng.integers(0, 12, 500).astype(np.uint64))
              ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))} | {2 ** 63 + 2 ** 40 - 1}
    ids = {v: i for i, v in enumerate(sorted(values))}
    prints = spark.createDataFrame([(v - (v >> 63 << 64), i) for v, i in ids.items()], "v long, rep long")
    near = {i: {j for w, j in ids.items() if (v ^ w).bit_count() <= 2} for v, i in ids.items()}
    want: dict[int, int] = {}
    for i in sorted(near):
        todo = [] if i in want else [i]
        while todo:
            j = todo.pop()
            if j not in want:
                want[j] = i
                todo += near[j]
    for node_rows in (4, 1000):  # with and without going down the trie in Spark
        links = simhash.fingerprint_links(prints, 2, node_rows=node_rows)
        got = {r["node"]: r["component"] for r in connected_components(links).collect()}
        assert {i: got.get(i, i) for i in near} == want


def test_components_of_a_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_shards_are_even_and_keep_copies_together(spark, docs):
    many = docs.unionByName(spark.range(100, 300).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("copy "), (F.col("id") % 50)).alias("text")), allowMissingColumns=True)
    rows = sharding.shard_documents(many, 7).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = {}
    for r in rows:
        groups.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert sum(len(g) > 1 for g in groups.values()) <= 14  # only groups at either end of a full shard are cut


def test_label_propagation_unites_copies_where_there_is_room(spark):
    # Groups of 30 copies among single texts, one group larger than a shard; all made up for the test.
    texts = [f"copy {i % 20}" for i in range(600)] + ["very common"] * 700 + [f"single {i}" for i in range(4700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {}
    for r in sharding.shard_documents(docs, 10).collect():
        places.setdefault(texts[r.doc_id], []).append(r["shard"])
    assert max(Counter(s for p in places.values() for s in p).values()) == 600
    assert all(len(set(p)) == 1 for t, p in places.items() if t != "very common")
    links = spark.createDataFrame([(i, i - 1) for i in range(1, 50)], "a long, b long")  # a chain

    def cut(rounds: int) -> int:
        label = {r.node: r.label for r in sharding.propagate_labels(links, 5, 100, rounds).collect()}
        return sum(label[i] != label[i - 1] for i in range(1, 50))
    assert cut(8) < cut(0)


def test_bloom_cascade_is_exact(spark):
    keys = spark.range(4000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed")).cache()
    levels = url_filter.build_cascade(keys, F.col("listed"), false_rate=0.1)
    assert len(levels) > 1
    assert keys.filter(url_filter.in_cascade(levels, F.col("key")) != F.col("listed")).count() == 0


def test_url_rules(spark):
    # Addresses made up for the test.
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en/12#t", "ftp://notexample.org", None, "no scheme",
            "http://free-bets.example.com/en", "http://free-bets.example.com/fr/x", "http://q.com?u=http://b.org/"]
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    blocked = spark.createDataFrame([("Free-Bets.example.com",), ("free-bets.example.com",), ("unseen.net",), ("",), (None,)], "host string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(df, rules, blocked).orderBy("page_id").collect()]
    # A list that is too long for the filters gives the same verdicts, and so does one made from words.
    for again in (url_filter.judge_urls(df, rules, blocked, max_bytes=0),
                  url_filter.judge_urls(df, rules, url_filter.hosts_with_words(df, ["bets"]))):
        assert [tuple(r)[1:] for r in again.select("page_id", "host", "path", "rule", "verdict").orderBy("page_id").collect()] == got
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "org/", "allow"),
        ("notexample.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("free-bets.example.com", "/en", None, "block"), ("free-bets.example.com", "/fr/x", "com/fr/", "allow"),
        ("q.com", "", None, "allow")]


def test_held_out_accuracy(spark, sf001):
    found = queries.document_languages(spark, sf001).filter("held_out").join(queries.read(spark, sf001, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    scored = queries.document_quality(spark, sf001).filter("held_out").join(queries.read(spark, sf001, "labels"), "doc_id")
    for row in scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect():
        assert row.right > 0.9


def test_pipeline_stages_keep_the_columns(spark, docs, sf001):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, sf001)
        assert out.columns == table.columns and out.count() > 5
        assert stage(spark, table.limit(0), sf001).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, table, sf001)
    whole = packed.filter("doc_id = 3").orderBy("piece").collect()
    assert b"".join(bytes(r.content) for r in whole).decode() == docs.filter("doc_id = 3").first().text


def test_packing_keeps_rows_without_an_id_of_their_own(spark):
    texts = [(None, "a" * 9000), (None, "b" * 50), (7, "c" * 60), (7, "d" * 9000), (7, "c" * 60), (8, None)]
    packed = corpus_pipeline.packed(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    expected = Counter((i, at // 8192, (t or "")[at:at + 8192].encode())
                       for i, t in texts for at in range(0, len(t or "") + 1, 8192))
    assert Counter((r.doc_id, r.piece, bytes(r.content)) for r in packed.collect()) == expected


def test_near_copies_and_benchmark_items_are_judged_by_row(spark, sf001):
    rng = np.random.default_rng(3)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(7, a), (7, b), (5, b), (None, b), (None, c), (None, c), (None, d)], schema)
    left = corpus_pipeline.one_of_each_group(spark, rows, sf001).collect()
    assert Counter(map(tuple, left)) == Counter([(7, a), (5, b), (None, c), (None, d)])
    item = queries.read(spark, sf001, "benchmark").orderBy("item_id").first().text
    rows = spark.createDataFrame([(None, f"{a} {item} {b}"), (None, c), (7, f"{b} {item}"), (7, d)], schema)
    left = corpus_pipeline.without_benchmarks(spark, rows, sf001).collect()
    assert Counter(map(tuple, left)) == Counter([(None, c), (7, d)])


def test_sequence_lengths_suit_the_pieces_to_come():
    for lengths in ([1100] * 700, [1100] * 700 + [900] * 5):
        _, _, used, capacity = packing.pack_block(np.array(lengths), [2048, 4096, 8192], 65536)
        assert used.sum() == sum(lengths) and (used <= capacity).all()
        assert used.sum() > 0.93 * capacity.sum()


def test_pipeline_cuts_repeated_passages_by_their_words(spark, sf001):
    rng = np.random.default_rng(8)
    words = [" ".join("".join(rng.choice(list("abcdef"), 5)) for _ in range(n)) for n in (51, 49, 60, 70, 80, 90)]
    shared, short, *own = words
    assert 250 < len(shared) < 400
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared}", f"{short} {own[3]}", f"{own[1][:90]}! {short}", None]
    left = corpus_pipeline.without_repeats(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sf001)
    got = {r.doc_id: " ".join(r.text.split()) for r in left.select("doc_id", "text").collect()}
    assert got == {0: f"{own[0]} {own[1]}", 1: own[2], 2: texts[2], 3: texts[3], 4: ""}


def test_passages_are_cut_at_words():
    data = b"ab cd ef gh ij kl"
    for a, b, words, want in ((1, 8, 1, b"cd ef "[:-1]), (0, 5, 2, b"ab cd"), (4, 7, 2, b""), (3, 17, 5, b"cd ef gh ij kl"), (3, 17, 6, b"")):
        starts, ends = repeats.long_passages(data, np.array([a]), np.array([b]), words)
        assert b"".join(data[s:e] for s, e in zip(starts, ends)).strip() == want.strip(), (a, b)


def test_page_text_is_the_same_however_pages_are_split(spark):
    # Made-up pages without any mark of what is menu and what is text; each shares its menu with its neighbour.
    rng = np.random.default_rng(6)
    rows, want = [], {}
    for i in range(40):
        text = sentence(rng, 30)
        menu = f"<div>Home {i // 10}</div><div>Contact {i // 10}</div>" if i % 10 else ""
        rows.append((i, f"http://h{i // 10}.example/{i:02d}", f"<body>{menu}<div>{text}</div></body>"))
        want[i] = text
    pages = spark.createDataFrame([*rows, (99, None, None), (7, *rows[7][1:])], "page_id int, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in (1, 7, 50):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(Counter(map(tuple, page_text.extract_text(pages).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2] and sum(results[0].values()) == 42
    texts = {r[0]: r[2] for r in results[0]}
    assert all(texts[i] == want[i] for i in range(40) if i % 10 > 1) and texts[99] == ""
