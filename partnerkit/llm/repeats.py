"""Removal of long repeated passages with suffix arrays over shards of the corpus.

A string of ``length`` bytes is repeated if it starts anywhere else too. To bring equal strings into one
shard without moving every suffix, each string is filed under its smallest hashed
32-byte gram: equal strings have the same one. Consecutive strings under the same gram make a *stretch* of
the text. Copies of a stretch are counted first, so thousands of copies cost no more than
two. The stretches that share their gram with different ones, or hold it twice, go to a shard, where a
suffix array and its common prefixes show which of their strings are repeated. A gram of a very common
passage has as many different stretches as the passage has surroundings; such a group is first
split into smaller ones that still hold all copies of a string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from partnerkit.llm.common import cut_lineage, in_parts, map_texts, stored

GRAM = 32
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
BYTES_AT_ONCE = 1 << 22
GROUP_ROWS = 2048
SHARD_BYTES = 1 << 20
BLANK = re.compile(rb"\s+")
SEPARATOR = b"\xfe"  # never in UTF-8, so no string that crosses it equals one of a text


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without copying; the last seven positions drop out."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A mixed number for the ``GRAM`` bytes from each position on."""
    w, n = _words(data), len(data) - GRAM + 1
    h = w[:n] * MIX[0]
    for i in (1, 2, 3):
        h ^= h >> np.uint64(29)
        h += w[8 * i:8 * i + n]
        h *= MIX[i]
    return h ^ (h >> np.uint64(32))


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _held_twice(h: np.ndarray, low: np.ndarray, first: np.ndarray, run: np.ndarray, width: int) -> np.ndarray:
    """Whether the grams of each stretch have its smallest one, ``low[first]``, at two places or more."""
    n, m = len(h), len(low)
    spots = np.flatnonzero((h == low[np.minimum(np.arange(n), m - 1)]) | (h == low[np.maximum(np.arange(n) - width + 1, 0)]))
    values, which = np.unique(h[spots], return_inverse=True)
    keys = np.sort(which * n + spots)
    base = np.searchsorted(values, low[first]) * n + first
    return np.searchsorted(keys, base + run + width - 1) - np.searchsorted(keys, base) > 1


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First positions, numbers of strings, grams and `gram held twice` of the stretches of a text.

    Every string of the text is in one stretch, and two equal ones can be in the same only if it holds its gram twice.
    Long texts go through in overlapping parts, and a stretch ends after ``4 * length`` strings at the
    latest, as in a text that repeats one word.
    """
    made = []
    width = length - GRAM + 1
    for at in range(0, len(data) - length + 1, BYTES_AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(len(data) - at, BYTES_AT_ONCE + length - 1), at)
        h = _gram_hashes(part)
        low = _window_minimum(h, width)
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        run = np.diff(np.r_[first, len(low)])
        parts = -(-run // (4 * length))
        if parts.max() > 1:
            back = np.repeat(np.arange(len(first)), parts)
            nth = np.arange(len(back)) - np.repeat(np.cumsum(parts) - parts, parts)
            first, run = first[back] + nth * 4 * length, np.minimum(run[back] - nth * 4 * length, 4 * length)
        made.append((first + at, run, low[first], _held_twice(h, low, first, run, width)))
    if not made:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*made))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix array by Larsson-Sadakane refinement.

    Suffixes are sorted by their first eight bytes. Then only groups that are still tied are sorted, by the
    rank of what follows, and the sorted depth doubles until no group is left. The byte 255, which
    UTF-8 never uses, must not occur.
    """
    n = len(text)
    key = _words(np.r_[text + np.uint8(1), np.zeros(8, np.uint8)])[:n].byteswap()
    sa = np.argsort(key, kind="stable")
    new = np.r_[True, key[sa[1:]] != key[sa[:-1]]]
    rank = np.zeros(n + 1, np.int64)  # rank[n] = 0: the empty suffix comes first
    rank[sa] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    spots, depth = np.flatnonzero(~(new & np.r_[new[1:], True])), 8
    while len(spots):
        at = sa[spots]
        follow = rank[np.minimum(at + depth, n)]
        order = np.argsort((rank[at] << 32) | follow, kind="stable")
        at, own, follow = at[order], rank[at][order], follow[order]
        sa[spots] = at
        new = np.r_[True, (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])]
        group = np.cumsum(new) - 1
        rank[at] = spots[np.flatnonzero(new)][group] + 1
        spots = spots[np.bincount(group)[group] > 1]
        depth *= 2
    return sa


def repeated_strings(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings that start at ``starts[i] .. starts[i] + counts[i] - 1`` occur twice; one row for each i.

    Kasai's walk over the common prefixes, for all stretches side by side: from one position to the
    next, the prefix shared with the neighbour in the suffix array is shorter by one at most.
    Both neighbours are looked at, since an equal string may sort before or after.
    """
    n = len(text)
    sa = suffix_array(text)
    words = _words(np.r_[text, np.zeros(length + 16, np.uint8)])
    hit = np.zeros((len(starts), int(counts.max())), bool)
    for order in (sa, sa[::-1]):
        before = np.full(n, -1, np.int64)
        before[order[1:]] = order[:-1]
        shared = np.zeros(len(starts), np.int64)
        for step in range(hit.shape[1]):
            lanes = np.flatnonzero(counts > step)
            p = starts[lanes] + step
            q = before[p]
            shared[lanes] = np.maximum(shared[lanes] - 1, 0)
            shared[lanes[q < 0]] = 0
            lanes, p, q = lanes[q >= 0], p[q >= 0], q[q >= 0]
            go = np.arange(len(lanes))
            while len(go):
                have = shared[lanes[go]]
                go, have = go[have < length], have[have < length]
                if not len(go):
                    break
                differ = words[p[go] + have] ^ words[q[go] + have]
                low = differ & (~differ + np.uint64(1))
                same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
                shared[lanes[go]] = have + same
                go = go[differ == 0]
            hit[lanes, step] |= (shared[lanes] >= length) & (np.maximum(p, q) + length <= n)
    return hit


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def search_shards(rows: DataFrame, length: int) -> DataFrame:
    """Repeated strings within groups of stretches that share a gram, as spans (k1, k2, start, end) of bytes.

    ``rows`` has the gram, the document key (k1, k2), the first position and the bytes of each stretch.
    A task joins whole groups into shards of about ``SHARD_BYTES`` and builds one suffix array for each.
    """
    def solve(part: pa.Table) -> pa.RecordBatch:
        pieces = part["content"].to_pylist()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes + 1) - sizes - 1
        hit = repeated_strings(np.frombuffer(SEPARATOR.join(pieces), np.uint8), starts, sizes - length + 1, length)
        row, a, b = [], [], []
        for i in np.flatnonzero(hit.any(axis=1)):
            s, e = _runs(hit[i])
            row += [i] * len(s)
            a += s.tolist()
            b += (e - 1 + length).tolist()
        at = part["start"].to_numpy()[row] if row else np.zeros(0, np.int64)
        picked = part.select(["k1", "k2"]).take(pa.array(row, pa.int64())).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [pa.array(picked[c].to_numpy(), pa.int64()) for c in ("k1", "k2")]
            + [pa.array(at + np.array(x, np.int64)) for x in (a, b)], names=["k1", "k2", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            gram = table["gram"].to_numpy()
            sizes = np.r_[0, np.cumsum(pc.binary_length(table["content"]).to_numpy())]
            starts, at = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]]), 0
            for b in starts[1:].tolist():
                if sizes[b] - sizes[at] >= SHARD_BYTES:
                    yield solve(table.slice(at, b - at))
                    at = b
            rest = table.slice(at)
        if rest is not None and len(rest):
            yield solve(rest)

    return (rows.select("gram", "k1", "k2", "start", "content").repartition("gram")
            .dropDuplicates(["gram", "k1", "k2", "start"]).sortWithinPartitions("gram")
            .mapInArrow(run, "k1 long, k2 long, start long, end long"))


def anchor_strings(rows: DataFrame, length: int) -> DataFrame:
    """Cut stretches so that all strings of a piece have their first gram at one place, the ``anchor``.

    Returns gram, k1, k2, start, end, content and anchor (from the start of the content). Equal pieces of one stretch
    are repeated text: each gives a row without content, and one of them stays with it.
    """
    names = ["gram", "k1", "k2", "start", "end", "content", "anchor"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            made: list[tuple] = []
            for gram, k1, k2, start, content in zip(*(c.to_pylist() for c in batch.columns)):
                spots = np.flatnonzero(_gram_hashes(np.frombuffer(content, np.uint8)).view(np.int64) == gram)
                first, last = np.r_[0, spots[:-1] + 1], np.minimum(spots, len(content) - length)
                places: dict[bytes, list[tuple[int, int]]] = {}
                for a, b, spot in zip(first.tolist(), last.tolist(), spots.tolist()):
                    if a <= b:
                        places.setdefault(content[a:b + length], []).append((a, spot - a))
                for piece, at in places.items():
                    made.append((gram, k1, k2, start + at[0][0], start + at[0][0] + len(piece), piece, at[0][1]))
                    if len(at) > 1:
                        made += [(gram, k1, k2, start + a, start + a + len(piece), None, None) for a, _ in at]
            columns = zip(*made) if made else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "content" else pa.int64()) for c, n in zip(columns, names)], names=names)

    return rows.select("gram", "k1", "k2", "start", "content").mapInArrow(
        run, "gram long, k1 long, k2 long, start long, end long, content binary, anchor long")


def split_groups(rows: DataFrame, length: int, group_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split large groups of stretches until none has over ``group_rows`` different ones.

    Equal strings have their gram at the same distance from their start. So a group is halved by that
    distance, and each half is divided by the bytes that all its strings must hold around the gram:
    surroundings that differ part there, and what lies within the common passage becomes equal and
    counts as copies. In the end a group is one string. Returns spans that are known to be repeated,
    and the rows of small groups, which are still to be searched.
    """
    pieces = cut_lineage(anchor_strings(rows, length))
    spans = pieces.filter("content is null").select("k1", "k2", "start", "end")
    large = pieces.filter("content is not null").select(
        F.col("gram").alias("key"), "k1", "k2", "start", "content", "anchor", F.lit(0).cast("long").alias("nearest"))
    small, width = None, 1 << (length - GRAM).bit_length()
    while True:
        width //= 2

        def half(nearest: Column, width: int = width) -> Column:
            """The strings with the anchor ``nearest`` to ``nearest + width - 1`` bytes after their start."""
            first = F.greatest(F.lit(0), F.col("anchor") - nearest - (width - 1))
            last = F.least(F.octet_length("content") - length, F.col("anchor") - nearest)
            common = F.substring("content", (F.col("anchor") - nearest + 1).cast("int"), F.lit(length - width + 1))
            return F.when(first <= last, F.struct(
                F.xxhash64("key", nearest, common).alias("key"), "k1", "k2", (F.col("start") + first).alias("start"),
                F.substring("content", (first + 1).cast("int"), (last - first + length).cast("int")).alias("content"),
                (F.col("anchor") - first).alias("anchor"), nearest.alias("nearest")))

        halves = F.array_compact(F.array(half(F.col("nearest")), half(F.col("nearest") + width)))
        parts = large.select(F.inline(halves)).withColumn("kind", F.xxhash64("content"))
        kinds = parts.groupBy("key", "kind").agg(F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "start")).alias("one"))
        sizes = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("copies").alias("found")).filter("found > 1")
        parts = cut_lineage(parts.join(kinds.join(sizes.drop("found"), "key"), ["key", "kind"]))
        spans = spans.unionByName(parts.filter("copies > 1").select(
            "k1", "k2", "start", (F.col("start") + F.octet_length("content")).alias("end")))
        single = parts.filter((F.struct("k1", "k2", "start") == F.col("one")) & (F.col("kinds") > 1))
        large = single.filter(F.col("kinds") > group_rows).drop("kind", "copies", "one", "kinds")
        last = width == 1 or large.isEmpty()
        ready = (single if last else single.filter(F.col("kinds") <= group_rows)).select(
            F.col("key").alias("gram"), "k1", "k2", "start", "content")
        small = ready if small is None else small.unionByName(ready)
        if last:
            return spans, small


def cut_stretches(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches ``chosen`` (gram, k1, k2, start, count), cut from the texts of ``docs``.

    All columns of ``docs`` go through the join, so that Spark can use one shuffle of the texts for it and for
    the later join with the spans.
    """
    names = ["gram", "k1", "k2", "start", "content"]
    parts = chosen.groupBy(F.col("k1").alias("_k1"), F.col("k2").alias("_k2")).agg(
        F.collect_list(F.struct("gram", "start", "count")).alias("_parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            made, before = [], None
            columns = [batch.column(i) for i in (0, 1, batch.num_columns - 2, batch.num_columns - 1)]
            for k1, k2, data, parts in zip(*columns):
                key = k1.as_py(), k2.as_py()
                if key != before:  # repeated rows follow each other
                    data = data.as_py()
                    made += [(p["gram"], *key, p["start"], data[p["start"]:p["start"] + p["count"] + length - 1])
                             for p in parts.as_py()]
                before = key
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "content" else pa.int64())
                                              for c, n in zip(zip(*made) if made else [()] * 5, names)], names=names)

    return docs.join(parts, ["_k1", "_k2"]).mapInArrow(run, "gram long, k1 long, k2 long, start long, content binary")


def repeated_spans(docs: DataFrame, length: int = 400, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Spans (k1, k2, start, end) that together cover every repeated string of ``docs``.

    ``docs`` has the document key _k1, _k2 and, as its last column, the text as bytes in _text.
    Groups of over ``group_rows`` different stretches are split before a task searches them.
    """
    def list_stretches(texts: list[bytes | None]) -> list:
        made: list[list] = [[], [], [], [], []]
        for data in texts:
            data = data or b""
            starts, counts, grams, twice = stretches(data, length)
            view = memoryview(data)
            contents = [xxhash.xxh64_intdigest(view[s:s + c + length - 1]) for s, c in zip(starts.tolist(), counts.tolist())]
            for m, v in zip(made, (starts, counts, grams.view(np.int64), np.array(contents, np.uint64).view(np.int64),
                                   twice.astype(np.int64))):
                m.append(v)
        return made

    names = ["start", "count", "gram", "content", "twice"]
    texts = docs.filter(F.octet_length("_text") >= length).select(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"), "_text")
    lists = map_texts(texts, "_text", ["k1", "k2"], [StructField(n, ArrayType(LongType())) for n in names], list_stretches)
    every = stored(lists.select("k1", "k2", F.explode(F.arrays_zip(*names)).alias("_")).select(
        "k1", "k2", "_.start", F.col("_.count").cast("int").alias("count"), "_.gram", "_.content", "_.twice"), "stretches")
    kinds = every.groupBy("gram", "content").agg(F.count("*").alias("copies"),
                                                 F.max("twice").alias("twice"),
                                                 F.min(F.struct("k1", "k2", "start", "count")).alias("one"))
    shared = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("copies").alias("found"),
                                       F.max("twice").alias("any_twice")).filter("found > 1 or any_twice = 1")
    kinds = stored(kinds.join(shared, "gram").select("gram", "content", "copies", "kinds", "twice", "one.*"), "stretches")
    copied = every.join(kinds.filter("copies > 1").select("gram", "content"), ["gram", "content"]).select(
        "k1", "k2", "start", (F.col("start") + F.col("count") + (length - 1)).alias("end"))
    rows = cut_stretches(docs, kinds.filter((F.col("kinds") <= group_rows) & F.expr("kinds > 1 or twice = 1")), length)
    large = kinds.filter(F.col("kinds") > group_rows)
    if not large.isEmpty():
        spans, small = split_groups(cut_stretches(docs, large, length), length, group_rows)
        copied, rows = copied.unionByName(spans), rows.unionByName(small.select(*rows.columns))
    return copied.unionByName(search_shards(rows, length))


def long_passages(data: bytes, starts: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs that have ``min_words`` whole words, without the pieces of words at their ends.

    A run counts as having a word for every eight bytes at least, since some scripts put no blanks between words.
    """
    kept = []
    for a, b in zip(starts.tolist(), ends.tolist()):
        if a and not data[a - 1:a].isspace() and (blank := BLANK.search(data, a, b)):
            a = blank.end()
        if b < len(data) and not data[b:b + 1].isspace():
            b = max(data.rfind(c, a, b) for c in (b" ", b"\n", b"\t", b"\r")) + 1 or b
        if len(data[a:b].split()) >= min_words or b - a >= 8 * min_words:
            kept.append((a, b))
    made = np.array(kept, np.int64).reshape(-1, 2)
    return made[:, 0], made[:, 1]


def remove_repeats(df: DataFrame, length: int = 400, *, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None, with_text: bool = True, group_rows: int = GROUP_ROWS,
                   min_words: int = 0) -> DataFrame:
    """Remove every byte of a repeated string of ``length`` bytes, in all places where it stands.

    Returns the columns ``keep`` (default: all but the text), n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 of what is left and, if ``with_text``, kept_text, without characters that a cut
    has split. Strings are judged on the input and never cross documents; both copies
    of a repeated row lose the text. A null text is empty. Needs ``length`` over 64. With ``min_words``, only runs with so
    many words go, whole words at a time.
    """
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = df.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("_k1"), F.crc32(text).alias("_k2"),
                     *[F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(keep)], text.alias("_text"))
    spans = repeated_spans(docs, length, group_rows).groupBy(F.col("k1").alias("_k1"), F.col("k2").alias("_k2")).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(spans, ["_k1", "_k2"], "left").select(
        *[f"_c{i}" for i in range(len(keep))], "_text", F.col("_spans.start").alias("_from"), F.col("_spans.end").alias("_to"))

    def cut(data: bytes, a: np.ndarray, b: np.ndarray) -> tuple:
        order = np.argsort(a)
        a, b = a[order], np.maximum.accumulate(b[order])
        new = np.r_[True, a[1:] > b[:-1]]
        a, b = a[new], b[np.r_[np.flatnonzero(new)[1:] - 1, len(b) - 1]]
        if min_words:
            a, b = long_passages(data, a, b, min_words)
        left = b"".join(data[s:e] for s, e in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
        return len(data), len(data) - len(left), len(a), left

    fields = [("n_bytes", LongType()), ("n_removed", LongType()), ("n_spans", LongType()), ("kept_sha256", StringType()),
              *([("kept_text", StringType())] if with_text else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            at = len(keep)
            rows = []
            for data, a, b in zip(batch.column(at), batch.column(at + 1), batch.column(at + 2)):
                data = data.as_py()
                rows.append(cut(data, a.values.to_numpy(), b.values.to_numpy()) if a.is_valid and len(a) else
                            (len(data), 0, 0, data))
            size, gone, runs, left = zip(*rows) if rows else ((),) * 4
            made = [pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())]
            if with_text:
                made.append(pa.array([x.decode("utf-8", "ignore") for x in left], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *made], names=schema.names)

    schema = StructType([*(df.schema[c] for c in keep), *(StructField(n, t) for n, t in fields)])
    return joined.mapInArrow(run, schema)
