"""URL verdicts from host rules and an exact host blocklist held in a cascade of Bloom filters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerkit.llm.common import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHUNK_BITS = 32768  # bits in one row of Spark's bitmap aggregates


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class BloomLevel:
    """One Bloom filter: its bits as bytes, their number, hash functions and seed."""

    bits: bytes
    size: int
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        """Whether all bits of a key are set."""
        bits = F.lit(self.bits)  # one literal, so that the plan holds the bits once
        return _all([self._bit(bits, p) for p in _positions(key, self.size, self.hashes, self.seed)])

    @staticmethod
    def _bit(bits: Column, position: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10)
        one = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), ((position % 8) + 1).cast("int"))
        return byte.cast("int").bitwiseAND(one) != 0


def _all(parts: list[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def _positions(key: Column, size: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * 64 + i), key), F.lit(size)) for i in range(hashes)]


def build_level(keys: DataFrame, n: int, seed: int, false_rate: float) -> BloomLevel:
    """Encode the ``n`` values of column ``key``; Spark sets the bits, the driver only joins the chunks."""
    size = max(64, math.ceil(-n * math.log(false_rate) / math.log(2) ** 2 / 8) * 8)
    hashes = max(1, round(size / n * math.log(2)))
    spots = keys.select(F.explode(F.array(*_positions(F.col("key"), size, hashes, seed))).alias("p"))
    chunks = spots.groupBy((F.col("p") / CHUNK_BITS).cast("long").alias("chunk")).agg(
        F.bitmap_construct_agg(F.col("p") % CHUNK_BITS).alias("bits"))
    bits = bytearray(math.ceil(size / CHUNK_BITS) * CHUNK_BITS // 8)
    for r in chunks.collect():
        at = r["chunk"] * CHUNK_BITS // 8
        bits[at:at + len(r["bits"])] = r["bits"]
    return BloomLevel(bytes(bits[:size // 8]), size, hashes, seed)


def build_cascade(universe: DataFrame, listed: Column, *, false_rate: float = 0.05,
                  max_bytes: int = 64 << 20) -> list[BloomLevel] | None:
    """Bloom filters that together tell exactly which keys of the universe are listed.

    ``universe`` has every distinct ``key`` that will be asked for. Level 1 encodes the listed keys,
    level 2 the other keys that level 1 lets through, level 3 the listed keys that level
    2 lets through, and so on until none is left. The filters take about 8 bits per listed key;
    every task holds them, so a list that needs over ``max_bytes`` gives None.
    """
    keys = cut_lineage(universe.select("key", F.coalesce(listed, F.lit(False)).alias("listed")))
    levels: list[BloomLevel] = []
    inside, rest = keys.filter("listed").select("key"), keys.filter("not listed").select("key")
    while n := inside.count():
        if sum(x.size for x in levels) / 8 + n * -math.log(false_rate) / 3.84 > max_bytes:
            return None
        levels.append(build_level(inside, n, len(levels) + 1, false_rate))
        inside, rest = rest.filter(levels[-1].holds(F.col("key"))), inside
    return levels


def in_cascade(levels: list[BloomLevel], key: Column) -> Column:
    """Exact membership of a key of the universe: the first level that rejects it decides."""
    out = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        out = F.when(~level.holds(key), F.lit(i % 2 == 1)).otherwise(out)
    return out


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]], value: int) -> Column:
    """The rule (or its verdict) that fits a host, its subdomains and a path start; the longest wins.

    ``rules`` are pairs (``host/path``, verdict); ``value`` is 0 for the rule and 1 for the verdict.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule[0].partition("/")
        fits = (host == name) | host.endswith("." + name)
        out = F.when(fits & path.startswith(slash + start), F.lit(rule[value])).otherwise(out)
    return out


def hosts_with_words(pages: DataFrame, words: list[str], url_col: str = "url") -> DataFrame:
    """Hosts (column ``host``) that have one of the words as a part of their name, between dots and hyphens."""
    parts = F.array(*map(F.lit, words)).cast("array<string>")
    return pages.select(url_host(F.col(url_col)).alias("host")).distinct().filter(F.arrays_overlap(F.split("host", "[.-]"), parts))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], blocked: DataFrame, *, id_col: str = "page_id",
               url_col: str = "url", max_bytes: int = 64 << 20) -> DataFrame:
    """Allow or block every URL: by the longest fitting rule, else by the host blocklist.

    ``blocked`` lists hosts in its column ``host``, in any case, repeats and nulls allowed; a host that no page has
    costs nothing later. Returns ``id_col``, host, path, rule (null if none fits) and
    verdict. A null URL or one without ``://`` has an empty host and path and is allowed.
    Repeated rows are judged one by one; other columns are ignored. A blocklist whose filters would take over
    ``max_bytes`` in every task is joined to the pages by host instead.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    names = blocked.select(F.translate("host", UPPER, LOWER).alias("key")).filter("key <> ''").distinct()
    universe = urls.select(F.col("host").alias("key")).distinct().join(names.withColumn("_listed", F.lit(True)), "key", "left")
    levels = build_cascade(universe, F.col("_listed"), max_bytes=max_bytes)
    host, path = F.col("host"), F.col("path")
    if levels is None:
        urls = urls.join(names.select(F.col("key").alias("host"), F.lit(True).alias("_listed")), "host", "left")
    listed = F.col("_listed") if levels is None else in_cascade(levels, host)
    verdict = F.coalesce(longest_rule(host, path, rules, 1), F.when(listed, F.lit("block")).otherwise(F.lit("allow")))
    return urls.select(id_col, "host", "path", longest_rule(host, path, rules, 0).alias("rule"), verdict.alias("verdict"))
