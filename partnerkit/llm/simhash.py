"""SimHash near-duplicates: 64-bit fingerprints, joined by walking a binary trie against itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from partnerkit.llm.common import cut_lineage, map_texts
from partnerkit.llm.components import connected_components

BITS = 64
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(data: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is 1 if set in over half the shingles' XXH64."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], 42) for s, e in zip(starts[part], ends[part])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * votes > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def trie_links(values: np.ndarray, groups: np.ndarray, sides: np.ndarray, max_distance: int) -> tuple[np.ndarray, ...]:
    """Pairs of values within ``max_distance`` bits, found by walking pairs of trie nodes together.

    ``values`` are unsigned, sorted within each of the consecutive ``groups``. A group is a
    trie paired with itself or, where both ``sides`` occur in it, its side 0 paired
    with its side 1. A trie node is a run of the sorted values; each step looks at one bit more,
    splits both nodes of a pair by it, counts a difference for the children on unlike
    branches, and drops pairs that are empty or over the budget.
    """
    n = len(values)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    last = np.r_[first[1:], n]
    ones = np.r_[0, np.cumsum(sides)]
    middle = last - (ones[last] - ones[first])
    crossed = (middle > first) & (middle < last)
    a0, a1 = first.copy(), np.where(crossed, middle, last)
    b0, b1 = np.where(crossed, middle, first), last.copy()
    spent = np.zeros(len(first), np.int64)
    for depth in range(BITS):
        bit = ((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)
        ones = np.r_[0, np.cumsum(bit)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        own = a0 == b0
        parts = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1)]
        parts.append(tuple(x[~own] for x in (am, a1, b0, bm, spent + 1)))
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*parts))
        go = (a1 > a0) & (b1 > b0) & (spent <= max_distance) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = a0[go], a1[go], b0[go], b1[go], spent[go]
    return a0, b0


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest id that the links ``a``-``b`` reach."""
    low = ids.copy()
    while len(a):
        was = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        if np.array_equal(was, low):
            break
    return low


def fingerprint_links(prints: DataFrame, max_distance: int = 2, node_rows: int = 1024, step: int = 4) -> DataFrame:
    """Links that join all fingerprints within ``max_distance`` bits, as pairs of their ids.

    ``prints`` has distinct fingerprints ``v`` and an id ``rep`` for each. The bits are cut into
    ``max_distance + 1`` blocks; two near values agree on one block at least, so there is a
    trie for every block that begins with it, and only values under the same node at its end can
    be near. Pairs of nodes with more than ``node_rows`` values go down ``step`` bits further as
    Spark rows before a task walks them, so that no node is too large for its task.
    Each walk returns one link per value, not all pairs.
    """
    depth = BITS // (max_distance + 1)
    masks = F.array(*[F.lit(m).cast("long") for m in range(1 << step) if m.bit_count() <= max_distance])
    turned = [F.shiftleft("v", c).bitwiseOR(F.shiftrightunsigned("v", BITS - c)) if c else F.col("v")
              for c in range(0, depth * max_distance + 1, depth)]
    tries = F.explode(F.array(*[F.struct(F.lit(i).alias("trie"), t.alias("t")) for i, t in enumerate(turned)]))
    node = F.shiftrightunsigned("t", BITS - depth)
    # A pair (x, y) of nodes has x <= y; a value is on side 1 if it lies under y and y is not x.
    rows = (prints.select("rep", tries.alias("_")).select("rep", "_.*", F.lit(0).alias("side"))
            .withColumns({"x": node, "y": node}))
    keys, found = ["depth", "trie", "x", "y"], None
    while True:
        sizes = (rows.groupBy("trie", "x", "y").agg(F.count("*").alias("n"), F.sum("side").alias("m"))
                 .filter("n > 1 and (x = y or (m > 0 and m < n))"))
        rows = cut_lineage(rows.join(sizes.drop("m"), ["trie", "x", "y"]).withColumn("depth", F.lit(depth)))
        last = depth + step > BITS
        small = rows if last else rows.filter(F.col("n") <= node_rows)
        found = small if found is None else found.unionByName(small)
        large = rows.filter(F.col("n") > node_rows)
        if last or large.isEmpty():
            break
        own = F.shiftrightunsigned("t", BITS - depth)
        child = F.shiftrightunsigned("t", BITS - depth - step)
        other = F.shiftleft(F.col("x").bitwiseXOR(F.col("y")).bitwiseXOR(own), step).bitwiseOR(
            child.bitwiseAND(F.lit((1 << step) - 1)))
        rows = (large.select("rep", "trie", "t", child.alias("child"), other.alias("other"), F.explode(masks).alias("m"))
                .withColumn("other", F.col("other").bitwiseXOR(F.col("m")))
                .filter(F.bit_count(F.col("child").bitwiseXOR(F.col("other"))) <= max_distance)
                .select("rep", "trie", "t", F.least("child", "other").alias("x"), F.greatest("child", "other").alias("y"),
                        (F.col("child") > F.col("other")).cast("int").alias("side")))
        depth += step

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in [*batches, None]:
            table = pa.concat_tables([t for t in (rest, batch and pa.Table.from_batches([batch])) if t is not None]) \
                if rest is not None or batch is not None else None
            if table is None or not len(table):
                continue
            x = {c: table[c].to_numpy() for c in table.column_names}
            new = np.r_[True, np.any([x[c][1:] != x[c][:-1] for c in keys], axis=0)]
            end = len(table) if batch is None else int(np.flatnonzero(new)[-1])
            rest = table.slice(end)
            if not end:
                continue
            groups = np.cumsum(new[:end])
            order = np.lexsort((x["t"][:end].view(np.uint64), x["side"][:end], groups))
            t, rep = x["t"][:end].view(np.uint64)[order], x["rep"][:end][order]
            a, b = trie_links(t, groups[order], x["side"][:end][order], max_distance)
            low = smallest_linked(end, a, b, rep)
            linked = low != rep
            yield pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(low[linked])], names=["a", "b"])

    return (found.select(*keys, "side", "t", "rep").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(walk, "a long, b long"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """Give every document its SimHash fingerprint and the component of near-duplicates it is in.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    links of at most ``max_distance`` differing bits reach. Null and blank texts have the
    fingerprint zero and link like any other. Rows with equal fingerprints are one node, so a
    text with very many copies costs no more than one. Repeated rows stay; a row
    without an id keeps its fingerprint and the component of its equals. Ids are whole numbers.
    """
    def compute(texts: list[bytes | None]) -> list:
        return [np.fromiter((fingerprint(t, shingle_words) for t in texts), np.int64, len(texts))]

    docs = cut_lineage(map_texts(df.select(F.col(id_col), F.col(text_col)), text_col, [id_col],
                                 [StructField("_v", LongType())], compute))
    prints = docs.groupBy(F.col("_v").alias("v")).agg(F.min(id_col).cast("long").alias("rep"))
    parts = connected_components(fingerprint_links(prints.filter("rep is not null"), max_distance))
    labels = prints.join(parts, prints["rep"] == parts["node"], "left").select(
        F.col("v").alias("_v"), F.coalesce("component", "rep").alias("component_id"))
    return docs.join(labels, "_v").select(
        id_col, F.lpad(F.lower(F.hex("_v")), 16, "0").alias("fingerprint"), "component_id")
