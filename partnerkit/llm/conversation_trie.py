"""Prefix trie of conversations: every sequence of first turns that occurs, and what conversations share of it.

Turns become numbers, and conversations sequences of them. Spark sorts the sequences into ranges. A task sorts those of
one range as a matrix, compares each row with the one before, and finds the nodes of the trie where they first
differ. A node whose conversations lie in several ranges is added up from its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerkit.session import new_work_dir

COLUMNS_AT_ONCE = 16
TURNS_PER_RANGE = 1 << 20


def turn_sequences(df: DataFrame, conv: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, in order (nulls first), as (a, b, size).

    ``a`` and ``b`` are a 128-bit hash of role and text, ``size`` the UTF-8 bytes of the text. A null role or text is
    empty. Turns that tie in order are sorted by hash; rows without a conversation id are left out.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    turn = F.struct(F.col(order).alias("at"), F.xxhash64(*said).alias("a"), F.xxhash64(*said[::-1]).alias("b"),
                    F.octet_length(said[1]).cast("long").alias("size"))
    return (df.filter(F.col(conv).isNotNull()).groupBy(F.col(conv).cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.a, t.b, t["size"])).alias("turns")))


def columns_at(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray, at: int) -> np.ndarray:
    """The next columns of the padded matrix: the numbers of each row from place ``at`` on, 0 past its end.

    Row i has the numbers ``ids[first[i]:first[i] + sizes[i]]``; the last of ``ids`` is 0.
    """
    columns = at + np.arange(COLUMNS_AT_ONCE)
    return ids[np.where(columns < sizes[:, None], first[:, None] + columns, len(ids) - 1)]


def sort_rows(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """Order of the rows by their sequences, shorter ones first, and then by ``conv``.

    Only rows that tie so far with another, longer one go on to the next columns, so a single long
    conversation doesn't widen the matrix for all.
    """
    order, group, at = np.argsort(conv, kind="stable"), np.zeros(len(sizes), np.int64), 0
    while True:  # ``group``: for each place in the order, the first place with the same beginning
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        members = np.diff(np.r_[starts, len(order)])
        open_groups = (np.maximum.reduceat(sizes[order], starts) > at) & (members > 1)
        spots = np.flatnonzero(np.repeat(open_groups, members))
        if not len(spots):
            return order
        rows, own = order[spots], group[spots]
        matrix = columns_at(ids, first[rows], sizes[rows], at)
        by = np.lexsort((*matrix.T[::-1], own))  # stable, so ties stay in the order of ``conv``
        order[spots], matrix = rows[by], matrix[by]
        new = np.r_[True, (own[1:] != own[:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1)]
        group[spots] = spots[np.flatnonzero(new)[np.cumsum(new) - 1]]
        at += COLUMNS_AT_ONCE


def shared_beginnings(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first numbers each row from the second on has in common with the row before."""
    shared, rows, at = np.zeros(len(sizes), np.int64), np.arange(1, len(sizes)), 0
    while len(rows):
        mine = columns_at(ids, first[rows], sizes[rows], at)
        changed = (mine != columns_at(ids, first[rows - 1], sizes[rows - 1], at)) | (mine == 0)
        same = COLUMNS_AT_ONCE - np.logical_or.accumulate(changed, axis=1).sum(axis=1)
        shared[rows] += same
        rows, at = rows[same == COLUMNS_AT_ONCE], at + COLUMNS_AT_ONCE
    return shared[1:]


def common_length(a: list[tuple], b: list[tuple] | None) -> int:
    """How many first turns two sequences share; -1 if there is no second one."""
    if b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def prefix_keys(turns: list[tuple], most: int) -> list[bytes]:
    """A key for each beginning of a sequence with 0 to ``most`` turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for turn in [*turns[:most], None]:
        keys.append(state.digest())
        state.update(repr(turn).encode())
    return keys


def id_list(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


PARTS = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("end_ids", pa.list_(pa.int64()))])


def range_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """The nodes of the conversations in one range.

    ``edges`` has the turns of the conversations next to the range on both sides. A node that one of them
    is in too gets a ``key``, and its sums cover this range only; its children have it as ``parent_key``.
    """
    lists, conv = rows["turns"].combine_chunks(), rows["conv_id"].to_numpy()
    turns = lists.flatten()
    a, b, weight = (pc.struct_field(turns, c).to_numpy(zero_copy_only=False) for c in ("a", "b", "size"))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(sizes) - sizes
    by = np.lexsort((b, a))
    ids = np.zeros(len(a) + 1, np.int64)
    ids[by] = np.cumsum(np.r_[np.ones(min(len(a), 1), bool), (a[by][1:] != a[by][:-1]) | (b[by][1:] != b[by][:-1])])

    order = sort_rows(ids, first, sizes, conv)
    conv, sizes, first = conv[order], sizes[order], first[order]
    ends = [[(x["a"], x["b"]) for x in lists[int(order[i])].as_py()] for i in (0, -1)]
    before, after = ([(x["a"], x["b"]) for x in side] if (side := edges[c][0].as_py()) is not None else None for c in ("before", "after"))
    # shared[i]: turns that row i has in common with the row before it; the last entry is for the row after the range.
    shared = np.r_[common_length(ends[0], before), shared_beginnings(ids, first, sizes), common_length(ends[1], after)]
    keys = [prefix_keys(ends[0], shared[0]), prefix_keys(ends[1], shared[-1])]
    split_ends = [before is not None and before == ends[0], after is not None and after == ends[1]]

    # saved[first[i] + d - 1:] of a row: the sizes of its turns from depth d on that the row before has too.
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    total = np.r_[0, np.cumsum(np.where(place < shared[row], weight[first[row] + place], 0))]
    end = np.cumsum(sizes)
    leaf = shared[1:] < sizes
    made: list[pa.Table] = []
    rows_at, parent_rows, parents, parent_keys = np.arange(len(sizes)), np.zeros(1, np.int64), None, None
    for depth in range(int(sizes.max()) + 1):
        rows_at = rows_at[sizes[rows_at] >= depth]
        new = shared[rows_at] < depth
        new[0] = True
        starts = np.flatnonzero(new)

        def add(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), starts)

        least = np.minimum.reduceat(conv[rows_at], starts)
        stop = add(sizes[rows_at] == depth)
        no_parent = [None] * len(starts)
        key: list[bytes | None] = [None] * len(starts)
        digests: list[str | None] = [None] * len(starts)
        chunks: list[np.ndarray | None] = [None] * len(starts)
        for i in np.flatnonzero(stop).tolist():
            at = rows_at[starts[i]]
            stopped = conv[at:at + stop[i]]
            if (at == 0 and split_ends[0]) or (at + stop[i] == len(sizes) and split_ends[1]):
                chunks[i] = stopped
            else:
                digests[i] = hashlib.sha256(id_list(stopped)).hexdigest()
        if rows_at[0] == 0 and shared[0] >= depth:
            key[0] = keys[0][depth]
        if rows_at[-1] == len(sizes) - 1 and shared[-1] >= depth:
            key[-1] = keys[1][depth]
        at = rows_at[starts]
        above = np.searchsorted(parent_rows, at, side="right") - 1
        made.append(pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip([
            least, np.full(len(starts), depth), no_parent if parents is None else parents[above],
            np.diff(np.r_[starts, len(rows_at)]), add((sizes[rows_at] > depth) & (shared[rows_at] <= depth)), add(leaf[rows_at]),
            add(total[end[rows_at]] - total[end[rows_at] - sizes[rows_at] + max(depth - 1, 0)]), digests, key,
            no_parent if parents is None else [parent_keys[i] for i in above.tolist()], chunks], PARTS)], schema=PARTS))
        parent_rows, parents, parent_keys = at, least, key
    return pa.concat_tables(made)


def digest_lists(chunks: DataFrame) -> DataFrame:
    """SHA-256 of the ids in the lists of each ``key``, joined in order; a task holds one list at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(*batch.columns):
                if key.as_py() != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = key.as_py(), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(id_list(ids.values.to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                             names=["key", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends"])

    return (chunks.select("key", "end_ids").repartition("key").sortWithinPartitions("key", F.col("end_ids")[0])
            .mapInArrow(run, "key binary, ends string"))


def prefix_trie(sequences: DataFrame, turns_per_range: int = TURNS_PER_RANGE) -> DataFrame:
    """One row per node of the trie of ``sequences`` (conv_id, turns), as `turn_sequences` makes them.

    A node is a sequence of ``depth`` first turns; its members are the conversations that start with it, and its
    name is the smallest ``conv_id`` among them. Returns conv_id, depth, parent_conv_id (null for the root), n_convs
    (members), n_children, n_leaves (nodes without children at or below it), saved (bytes of text that
    need not be stored again, at or below it) and ends_sha256, a digest of the ids, ascending and comma-joined, of
    the members that end there. Conversations without turns are members of the root. Ids must be unique. The numbers of
    one conversation's turns, not their texts, must fit in a task.
    """
    spark = sequences.sparkSession
    paths = [new_work_dir(spark, "trie") for _ in range(3)]
    sequences.write.parquet(paths[0])
    sequences = spark.read.parquet(paths[0])
    turns = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(1, -(-turns // turns_per_range), min(int(spark.conf.get("spark.sql.shuffle.partitions")), turns >> 14))
    (sequences.repartitionByRange(ranges, "turns", "conv_id").withColumn("range", F.spark_partition_id()).write.parquet(paths[1]))
    rows = spark.read.parquet(paths[1])
    ends = rows.groupBy("range").agg(F.min(F.struct("turns", "conv_id")).alias("low"), F.max(F.struct("turns", "conv_id")).alias("high"))
    order = Window.orderBy("range")  # one row per range
    edges = ends.select("range", F.lag("high.turns").over(order).alias("before"), F.lead("low.turns").over(order).alias("after"))
    (rows.groupBy("range").cogroup(edges.groupBy("range"))
     .applyInArrow(range_nodes, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                   "saved long, ends_sha256 string, key binary, parent_key binary, end_ids array<long>").write.parquet(paths[2]))
    parts = spark.read.parquet(paths[2])

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    split = (parts.filter("key is not null").groupBy("key", "depth", "parent_key")
             .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
             .join(digest_lists(parts.filter("key is not null and end_ids is not null")), "key", "left")
             .withColumn("ends_sha256", F.coalesce("ends", "ends_sha256")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    below = parts.filter("key is null and parent_key is not null").drop("parent_conv_id")
    names = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    joined = (below.select("parent_key", *[c for c in columns if c != "parent_conv_id"])
              .unionByName(split.select("parent_key", *[c for c in columns if c != "parent_conv_id"])).join(names, "parent_key", "left"))
    nodes = parts.filter("key is null and parent_key is null").select(columns).unionByName(joined.select(columns))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
