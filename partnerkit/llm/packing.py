"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerkit.llm.common import cut_lineage, number_rows


def sequence_cost(capacity: int, attention_span: int) -> float:
    """Cost of computing one sequence: linear in its length, plus attention that grows with its square."""
    return capacity * (1 + capacity / attention_span)


class FreeLengths:
    """How many pieces of each length no bin counts on yet."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.count = np.bincount(lengths).tolist()
        self.below = list(range(-1, len(self.count) - 1))  # where to look on if a length has run out

    def at_most(self, length: int) -> int:
        """The largest length up to ``length`` with pieces left, or 0."""
        found = at = min(length, len(self.count) - 1)
        while found > 0 and not self.count[found]:
            found = self.below[found]
        while at > found:
            self.below[at], at = found, self.below[at]
        return found

    def fill(self, room: int, longest: int) -> list[tuple[int, int]]:
        """Lengths and numbers of the pieces that fill ``room``, each time the longest that fits."""
        taken = []
        while length := self.at_most(min(room, longest)):
            n = min(self.count[length], room // length)
            taken.append((length, n))
            room, longest = room - n * length, length - 1
        return taken


def pack_block(lengths: np.ndarray, capacities: list[int], attention_span: int) -> tuple[np.ndarray, ...]:
    """Pack pieces, longest first, and return each one's bin, its offset there, and the bins' capacities.

    A piece goes into the open bin with the least room that still holds it, whatever that bin's
    capacity. If none does, a bin opens with the capacity that costs least for each token it will
    hold: the piece and those of the pieces still to come that fill the room and that no other bin counts on. In
    the end every bin shrinks to the smallest capacity that holds its contents.
    """
    order = np.argsort(-lengths, kind="stable")
    free, to_come = FreeLengths(lengths), np.bincount(lengths).tolist()
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    rooms: list[tuple[int, int]] = []  # (room, bin), sorted
    for i in order.tolist():
        size = int(lengths[i])
        to_come[size] -= 1
        free.count[size] = min(free.count[size], to_come[size])
        at = bisect.bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            plans = []
            for c in capacities[bisect.bisect_left(capacities, size):]:
                taken = free.fill(c - size, size)
                held = size + sum(length * n for length, n in taken)
                needed = capacities[bisect.bisect_left(capacities, held)]
                plans.append((sequence_cost(needed, attention_span) / held, c, taken))
            _, room, taken = min(plans)
            for length, n in taken:
                free.count[length] -= n
            b = len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
        if room > size:
            bisect.insort(rooms, (room - size, b))
    shrunk = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, np.array(used, np.int64), shrunk


def pack_documents(df: DataFrame, capacities: tuple[int, ...] = (2048, 4096, 8192), *, id_col: str = "doc_id",
                   text_col: str = "text", end_tokens: int = 1, attention_span: int = 65536,
                   block_pieces: int = 50_000) -> DataFrame:
    """Assign every document to training sequences of permitted lengths, with no token lost.

    Tokens are the UTF-8 bytes of the text, as for a byte-level model, and ``end_tokens`` after each
    document. A document longer than the largest capacity is cut into pieces of that length
    and a rest. Returns one row per piece: ``id_col``, piece (0, 1, ...), start and end (bytes of
    the text), n_tokens, sequence_id, capacity and used (of the sequence) and offset (the
    piece's first token in it). Pieces are dealt by hash to blocks of about ``block_pieces``, each packed in
    one task; only lengths move between machines. A null text is an empty document. Repeated
    rows are packed each; other columns are ignored.
    """
    sizes, largest = sorted(set(capacities)), max(capacities)
    bytes_ = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    docs = df.select(F.col(id_col), bytes_.alias("bytes"))
    tokens = F.col("bytes") + end_tokens
    pieces = cut_lineage(docs.filter(tokens > 0).select(
        id_col, "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((tokens - 1) / largest))).alias("piece"))
        .select(id_col, "piece", (F.col("piece") * largest).alias("first"),
                F.least(F.lit(largest).cast("long"), tokens - F.col("piece") * largest).alias("n_tokens"), "bytes"))
    blocks = max(1, -(-pieces.count() // block_pieces))
    placed = pieces.withColumn("block", F.pmod(F.xxhash64(id_col, "piece"), F.lit(blocks)))
    names = ["bin", "offset", "used", "capacity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in [*batches, None]:
            tables = ([rest] if rest is not None else []) + ([pa.Table.from_batches([batch])] if batch else [])
            if not tables:
                continue
            table = pa.concat_tables(tables).combine_chunks()
            if not len(table):
                continue
            block = table["block"].to_numpy()
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]).tolist() + [len(table)]
            whole = starts if batch is None else starts[:-1]
            for a, b in zip(whole, whole[1:]):
                part = table.slice(a, b - a)
                bins, offsets, used, shrunk = pack_block(part["n_tokens"].to_numpy(), sizes, attention_span)
                for n, v in zip(names, (bins, offsets, used[bins], shrunk[bins])):
                    part = part.append_column(n, pa.array(v))
                yield from part.combine_chunks().to_batches()
            rest = None if batch is None else table.slice(whole[-1])

    made = placed.repartition("block").sortWithinPartitions("block", F.desc("n_tokens"), id_col, "piece")
    packed = made.mapInArrow(run, ", ".join([*(f"`{c}` {t}" for c, t in made.dtypes), *(f"{n} long" for n in names)]))
    return packed.select(
        id_col, "piece", F.least("first", "bytes").alias("start"), F.least(F.col("first") + F.col("n_tokens"), "bytes").alias("end"),
        "n_tokens", F.concat_ws("-", "block", "bin").alias("sequence_id"), "capacity", "used", "offset")


def pack_with_text(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack documents and add each piece's own bytes as ``content``, so that a reader needs no documents.

    Returns the columns of ``pack_documents`` and the content. Pieces find their text by a number given to each
    row, so documents without an id and those that share one are packed like the rest.
    """
    rows = number_rows(df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text")), "_row")
    pieces = pack_documents(rows, id_col="_row", text_col="_text")
    content = F.substring("_text", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int"))
    return pieces.join(rows, "_row").select(id_col, *[c for c in pieces.columns if c != "_row"], content.alias("content"))
