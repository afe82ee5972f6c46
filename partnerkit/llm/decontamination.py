"""Finding benchmark items in documents: edit distance embedded in Hamming distance, then checked exactly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SEED_SIZES = (12, 9, 7, 5, 4, 3, 2, 1)
SHORT_ITEM = 12
MIX = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 22
TEXT_AT_ONCE = 4 << 20
WALKS = 2
SAMPLE_SIZES = (16, 12, 8, 6, 4, 3, 2, 1)
MOST_SAMPLES = 96


def normalise(data: bytes | None) -> bytes:
    """Lower-case A-Z and turn each run of white space into one blank."""
    return b" ".join((data or b"").lower().split())


def seed_keys(text: np.ndarray, size: int) -> np.ndarray:
    """One number for the ``size`` bytes from each position on, for all but the last 15 positions of the text."""
    n = len(text) - 15
    eight = np.ndarray((n,), "<u8", text, 0, (1,))
    if size < 8:
        eight = eight & np.uint64((1 << 8 * size) - 1)
    key = (eight + np.uint64(size)) * MIX
    if size > 8:
        key ^= np.ndarray((n,), "<u4", text, size - 4, (1,)).astype(np.uint64) * MIX
        key *= MIX
    return key ^ (key >> np.uint64(31))


def item_seeds(length: int, limit: int) -> tuple[int, list[int]]:
    """Size and places of an item's seeds: the beginnings of ``limit + 1`` pieces of equal length.

    Each edit spoils one piece at most, so a text within the limit has one of the seeds unchanged.
    """
    piece = length // (limit + 1)
    return next(q for q in SEED_SIZES if q <= piece), [i * piece for i in range(limit + 1)]


def embed(texts: list[bytes], steps: int, walk: int) -> np.ndarray:
    """CGK embedding: rows of ``steps`` bytes, the letters seen by a walk that stays or moves on by a coin.

    The coin depends on the step and the letter only, so two texts that differ by an edit fall into step again
    soon after it and then agree. Past its end a text reads as zeros.
    """
    coins = np.random.default_rng(100 + walk).integers(0, 2, (steps, 256), np.uint8)
    width = max(map(len, texts)) + 1
    letters = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8)
    base = np.arange(len(texts)) * width
    at, last = base.copy(), base + width - 1
    out = np.empty((steps, len(texts)), np.uint8)
    for t in range(steps):
        out[t] = seen = letters[at]
        at = np.minimum(at + coins[t][seen], last)
    return out.T


def edits_within(item: bytes, text: bytes, limit: int) -> int | None:
    """The least edit distance of the item to any part of the text, or None above the limit (Myers' bit vectors)."""
    n = len(item)
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << n - 1
    up, down, score, best = full, 0, n, n
    for left, c in zip(range(len(text), 0, -1), text):
        if score - left > limit and best > limit:
            break  # the distance falls by one a letter at most
        eq = places.get(c, 0)
        x = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(x | up) & full, up & x
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        eq |= down
        up, down = minus | ~(eq | plus) & full, plus & eq
        best = min(best, score)
    return best if best <= limit else None


def edited(text: bytes, edits: int, rng: np.random.Generator) -> bytes:
    """The text after some random replacements, insertions and deletions of letters."""
    out = bytearray(text)
    for _ in range(edits):
        i, kind = int(rng.integers(len(out) + 1)), rng.integers(3)
        out[i:i + (kind != 1)] = bytes([int(rng.integers(97, 123))]) * int(kind != 2)
        if not out:
            break
    return bytes(out)


@dataclass
class ItemIndex:
    """A block of benchmark items with their seeds and the samples of embedded letters to compare."""

    ids: list[int]
    texts: list[bytes]
    limits: list[int]
    sizes: list[int]  # of the seeds
    seeds: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    samples: list[tuple[int, np.ndarray]]  # walk, shares (0 to 1) of the embedding's length


def sampled_equal(a: list[bytes], b: list[bytes], samples: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each pair of texts and each sample, whether the embeddings agree on all sampled places.

    Places scale with the length of ``b``: two steps for each letter, in which the walk sees about
    the whole text; later ones would only compare ends.
    """
    steps = 2 * max(map(len, b))
    sizes = np.array([2 * len(t) for t in b])
    kinds = {t: i for i, t in enumerate(dict.fromkeys(b))}
    which = np.array([kinds[t] for t in b])
    same = {w: embed(a, steps, w) == embed(list(kinds), steps, w)[which] for w in {w for w, _ in samples}}
    rows = np.arange(len(a))[:, None]
    return np.array([same[w][rows, (sizes[:, None] * s).astype(int)].all(axis=1) for w, s in samples]).T


def choose_samples(texts: list[bytes], limits: list[int], recall: float) -> list[tuple[int, np.ndarray]]:
    """Samples of places such that a passage at the edit limit is found with probability ``recall``.

    Tries the most selective sample size first, and measures on items that get random edits up to their limit and then
    go through the same steps as a text: a window for each seed that is left, which agrees on one sample or not.
    An empty list means that no number of samples suffices, and every window is to be checked.
    """
    rng = np.random.default_rng(5)
    picked = np.resize(rng.permutation(len(texts))[:200], 400)
    owners, windows = [], []
    for trial, i in enumerate(picked):
        item, margin = texts[i], bytes(rng.integers(97, 123, limits[i]).astype(np.uint8))
        text = margin + edited(item, limits[i], rng) + margin
        size, places = item_seeds(len(item), limits[i])
        starts = {at - p for p in places if (at := text.find(item[p:p + size], max(0, p), p + 2 * limits[i] + size)) >= 0}
        owners += [trial] * len(starts)
        windows += [(text[max(0, s):max(0, s + len(item))], item) for s in starts]
    for size in SAMPLE_SIZES:
        samples = [(i % WALKS, rng.random(size)) for i in range(MOST_SAMPLES)]
        found = np.zeros((len(picked), MOST_SAMPLES), bool)
        np.logical_or.at(found, owners, sampled_equal(*zip(*windows), samples))
        caught = np.logical_or.accumulate(found, axis=1).mean(axis=0)
        if caught[-1] >= recall:
            return samples[:int(np.argmax(caught >= recall)) + 1]
    return []


def build_index(items: list[tuple[int, bytes]], max_edits: float, recall: float) -> ItemIndex | None:
    """Index the items that have any letters; None if there are none."""
    items = [(i, t) for i, t in items if t]
    if not items:
        return None
    ids, texts = [i for i, _ in items], [t for _, t in items]
    limits = [int(max_edits * len(t)) for t in texts]
    sizes, places = zip(*(item_seeds(len(t), e) for t, e in zip(texts, limits)))
    owners = np.repeat(np.arange(len(texts)), list(map(len, places)))
    offsets = np.concatenate([np.array(p, np.int64) for p in places])
    first = np.cumsum([0, *map(len, texts)])[owners] + offsets
    joined, size_of = np.frombuffer(b"".join(texts) + bytes(16), np.uint8), np.array(sizes)[owners]
    seeds = np.zeros(len(owners), np.uint64)
    for size in set(sizes):
        seeds[size_of == size] = seed_keys(joined, size)[first[size_of == size]]
    order = np.argsort(seeds, kind="stable")
    return ItemIndex(ids, texts, limits, sorted(set(sizes)), seeds[order], owners[order], offsets[order],
                     choose_samples(texts, limits, recall))


def find_windows(index: ItemIndex, table: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Texts, items and first positions of the item-sized windows with a seed at the item's own place for it.

    Every byte of the texts is looked up. They have no line ends, so that one search runs over all of them joined by these.
    """
    text = np.frombuffer(b"\n".join(texts) + b"\n" * 16, np.uint8)
    spots, entries = [], []
    for size in index.sizes:
        keys = seed_keys(text, size)
        near = np.flatnonzero(table[keys >> np.uint64(64 - TABLE_BITS)])
        low, high = np.searchsorted(index.seeds, keys[near]), np.searchsorted(index.seeds, keys[near], side="right")
        n = high - low
        entries.append(np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()))
        spots.append(np.repeat(near, n))
    at, entry = np.concatenate(spots), np.concatenate(entries)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.cumsum(sizes) - sizes
    doc = np.searchsorted(first, at, side="right") - 1
    item, start = index.owners[entry], at - first[doc] - index.offsets[entry]
    order = np.lexsort((start, item, doc))
    doc, item, start = doc[order], item[order], start[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] != start[:-1])][:len(doc)]
    return doc[new], item[new], start[new]


def inside_word(text: bytes, start: int, end: int) -> bool:
    """Whether a span begins or ends within a word of ASCII letters and digits."""
    return any(0 < i < len(text) and text[i - 1:i].isalnum() and text[i:i + 1].isalnum() for i in (start, end))


def search_texts(index: ItemIndex, table: np.ndarray, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
    """All (text, item, edits, passages) with an item within its edit limit; edits are those of the closest passage."""
    found: list[tuple[int, int, int]] = []
    sizes = np.cumsum([len(t) for t in texts])
    cuts = np.flatnonzero(np.diff(sizes // TEXT_AT_ONCE, prepend=0)).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        if b > a:
            doc, item, start = find_windows(index, table, texts[a:b])
            found += zip((doc + a).tolist(), item.tolist(), start.tolist())
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for at in range(0, len(found), 4096):
        part = found[at:at + 4096]
        windows = [texts[i][max(0, s):max(0, s + len(index.texts[a]))] for i, a, s in part]
        go = (sampled_equal(windows, [index.texts[a] for _, a, _ in part], index.samples).any(axis=1)
              if index.samples else np.ones(len(part), bool))
        for i, a, s in (part[x] for x in np.flatnonzero(go)):
            limit, item = index.limits[a], index.texts[a]
            least, n, last = best.get((i, a), (len(item), 0, -len(item)))
            if len(item) < SHORT_ITEM and inside_word(texts[i], s, s + len(item)):
                continue
            if s - last <= max(limit, 1) and n:
                continue  # edits shift the seeds of one passage against each other
            edits = edits_within(item, texts[i][max(0, s - 2 * limit):max(0, s + len(item) + 2 * limit)], limit)
            if edits is not None:
                best[i, a] = min(least, edits), n + 1, s
    return [(i, a, edits, n) for (i, a), (edits, n, _) in sorted(best.items())]


def find_contamination(df: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.07,
                       recall: float = 0.99, block_bytes: int = 16 << 20) -> DataFrame:
    """Benchmark items that documents contain, up to ``max_edits`` edits for each letter of the item.

    White space and the case of A-Z do not count. Returns one row for each document and item found:
    ``id_col``, ``item_col``, edits (of the closest passage), n_letters (of the item) and n_passages. A
    window as long as the item is opened wherever a document has one of its seeds, pieces so many that edits up to the limit
    leave one; it is a candidate if its CGK embedding agrees with the item's on one of several random samples,
    enough of them to reach ``recall`` at the edit limit; exact edit distance decides. Items with under 12 bytes
    count only as whole words; null and empty ones are never found; equal items are all reported. The benchmark goes to the tasks in blocks
    of about ``block_bytes``. Repeated documents are searched each; other columns are ignored.
    """
    items = benchmark.filter(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    schema = StructType([df.schema[id_col]] + [StructField(n, LongType()) for n in (item_col, "edits", "n_letters", "n_passages")])
    docs = df.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    out = df.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = build_index(sorted(((r["id"], normalise(bytes(r["text"]))) for r in rows), key=lambda x: (x[0] is None, x)),
                            max_edits, recall)
        if index is None:
            continue
        shared = df.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            index = shared.value
            table = np.zeros(1 << TABLE_BITS, bool)
            table[index.seeds >> np.uint64(64 - TABLE_BITS)] = True
            for batch in batches:
                hits = search_texts(index, table, [normalise(t) for t in batch.column(1).to_pylist()])
                doc, item, edits, n = zip(*hits) if hits else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc, pa.int64()))]
                    + [pa.array(v, pa.int64()) for v in ([index.ids[a] for a in item], edits, [len(index.texts[a]) for a in item], n)],
                    names=schema.names)

        found = docs.mapInArrow(run, schema)
        out = found if block == 0 else out.unionByName(found)
    return out
