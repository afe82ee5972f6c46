"""Merkle manifest of a dataset: one digest for all rows, and proofs that a row belongs to it.

Every row is a leaf. The leaves of a group are sorted, and runs of eight of them become a node, named by the
digest of its children's digests; runs of nodes become nodes in turn, until one is left for the group. The
groups' nodes are joined to one root in the same way. Stored are records by content: the digest of a
node with those of its children. A proof is found by descending these records from the root, where the digits of a
leaf's rank say which child comes next and the other children are the proof.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerkit.llm.common import stored

FAN_OUT = 8
STEP = "struct<left:string,right:string>"  # the digests before and after a node in its run


def digest(text: Column) -> Column:
    """Lower-case SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: for each value its size in bytes, a colon and the value as text, or `-` if it is null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def with_ranks(df: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, ... by ``order``, nulls first, in the column ``rank``.

    Rows are sorted into ranges, so a group of any size spreads over many tasks; each range then adds the
    number of rows that its groups have in the ranges before it.
    """
    rows = stored(df.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "ranked").withColumn(
        "part", F.shiftright("at", 33))  # the upper bits of these numbers are the partition's
    counts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("group", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(offsets, ["group", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


@dataclass
class Tree:
    """Nodes joined level by level: ``records[i]`` lists digest and children of the nodes on level i + 1.

    ``tops`` has one row per group: its last node and the number of levels below it.
    """

    records: list[DataFrame]
    tops: DataFrame


def build_tree(leaves: DataFrame) -> Tree:
    """Join the leaves (group, rank, digest) of each group into one node."""
    sizes = leaves.groupBy("group").agg((F.max("rank") + 1).alias("size"))
    most, levels = sizes.agg(F.max("size")).first()[0] or 0, 0
    while FAN_OUT ** levels < most:
        levels += 1
    depth = sum([(F.col("size") > FAN_OUT ** i).cast("int") for i in range(levels)], F.lit(0))
    sizes = stored(sizes.select("group", depth.alias("levels")), "groups")
    nodes, records = leaves.select("group", "rank", "digest"), []
    tops = nodes.join(sizes.filter("levels = 0"), "group")
    for level in range(1, levels + 1):
        joined = (nodes.join(sizes.filter(F.col("levels") >= level), "group")
                  .groupBy("group", "levels", F.floor(F.col("rank") / FAN_OUT).alias("rank"))
                  .agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("run")))
        nodes = stored(joined.select("group", "levels", "rank", F.col("run.digest").alias("children"))
                       .withColumn("digest", digest(F.array_join("children", ""))), "nodes")
        records.append(nodes.select("digest", "children"))
        tops = tops.unionByName(nodes.filter(F.col("levels") == level).select(*tops.columns))
        nodes = nodes.select("group", "rank", "digest")
    return Tree(records, stored(tops.select("group", "levels", "digest"), "tops"))


def one_step(children: Column, at: Column) -> Column:
    """The children before and after number ``at``."""
    return F.struct(F.array_join(F.slice(children, 1, at), "").alias("left"),
                    F.array_join(F.slice(children, at + 2, FAN_OUT), "").alias("right"))


def descend(tree: Tree, tops: DataFrame, leaves: DataFrame, some: bool) -> DataFrame:
    """Add to each leaf (group, rank) the ``path`` of siblings from the root down to it.

    ``tops`` are the groups' nodes with the path that leads there. All leaves below a node share its way, so each
    record is read once, however many ask for it. The last step is taken by the leaves: runs of eight meet
    their parent. With ``some``, branches without any of the leaves are left out.
    """
    tops = tops.withColumn("rank", F.lit(0).cast("long"))
    parents = tops.filter("levels = 0").withColumn("children", F.lit(None).cast("array<string>"))
    here = tops.limit(0)
    for level in range(len(tree.records), 0, -1):
        here = here.unionByName(tops.filter(F.col("levels") == level))
        if some:
            asked = leaves.select("group", F.floor(F.col("rank") / FAN_OUT ** level).alias("rank")).distinct()
            here = here.join(asked, ["group", "rank"], "left_semi")
        by_content = tree.records[level - 1].groupBy("digest").agg(F.first("children").alias("children"))
        here = here.join(by_content, "digest")
        if level > 1:
            here = here.select("group", "levels", "top", "rank", "path", "children", F.posexplode("children").alias("at", "digest")).select(
                "group", "levels", "top", (F.col("rank") * FAN_OUT + F.col("at")).alias("rank"), "digest",
                F.concat("path", F.array(one_step(F.col("children"), F.col("at")))).alias("path"))
    parents = (parents.unionByName(here) if tree.records else parents).select(
        "group", F.col("rank").alias("run"), "top", "path", "children")
    at = (F.col("rank") % FAN_OUT).cast("int")
    return (leaves.withColumn("run", F.floor(F.col("rank") / FAN_OUT)).join(parents, ["group", "run"])
            .withColumn("path", F.when(F.col("children").isNull(), F.col("path"))
                        .otherwise(F.concat("path", F.array(one_step(F.col("children"), at))))).drop("run", "children"))


@dataclass
class Manifest:
    """The leaves (kept columns in ``row``, group, rank, digest), the tree of each group, and the tree over the groups."""

    leaves: DataFrame
    groups: Tree
    whole: Tree
    group_ranks: DataFrame
    root: str | None


def build_manifest(df: DataFrame, group: Column, order: Column, leaf: Column, keep: list[Column]) -> Manifest:
    """Build the tree over all rows: ``leaf`` is a row's digest, ``keep`` the columns to store with it.

    Groups and the rows in them are sorted by ``group`` and ``order``, nulls first. Rows that tie are sorted
    by digest, so the root depends on the rows alone. It is None for a table without rows.
    """
    rows = stored(df.select(F.struct(group.alias("value")).alias("group"), order.alias("order"), leaf.alias("digest"),
                            F.struct(*keep).alias("row")), "leaves")
    leaves = stored(with_ranks(rows, ["order", "digest"]).drop("order"), "leaves")
    groups = build_tree(leaves)
    tops = groups.tops.select(F.lit(0).alias("group"), F.col("group").alias("of"), "levels", "digest")
    group_ranks = stored(with_ranks(tops, ["of"]), "groups")
    whole = build_tree(group_ranks)
    last = whole.tops.first()
    return Manifest(leaves, groups, whole, group_ranks, last and last["digest"])


def prove_rows(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Proofs of all leaves, or of ``leaves``, some rows of ``manifest.leaves``.

    Returns the kept columns, leaf, subroot (the group's node), root and proof: for each level from
    the leaf up to the root, the digests before and after the node in its run, joined.
    """
    start = manifest.whole.tops.select("group", "levels", "digest", F.col("digest").alias("top"),
                                       F.array().cast(f"array<{STEP}>").alias("path"))
    groups = stored(descend(manifest.whole, start, manifest.group_ranks.withColumnRenamed("levels", "below"), False).select(
        F.col("of").alias("group"), F.col("below").alias("levels"), "digest", F.col("digest").alias("top"), "path"), "groups")
    found = descend(manifest.groups, groups, manifest.leaves if leaves is None else leaves, leaves is not None)
    return found.select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                        F.lit(manifest.root).cast("string").alias("root"), F.reverse("path").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step.left, node, step.right)))
