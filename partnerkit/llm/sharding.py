"""Balanced label propagation: shards of equal row counts that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerkit.llm.common import cut_lineage
from partnerkit.operators.ranking import global_rank


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Links (a, b) from every document to the first one with the same text, by ``node`` and ``text_key``."""
    first = docs.groupBy("text_key").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return docs.join(first, "text_key").filter("node <> b").select(F.col("node").alias("a"), "b")


def propagate_labels(links: DataFrame, shards: int, capacity: int, rounds: int = 8) -> DataFrame:
    """Move linked nodes to their neighbours' shards while no shard takes in more than it has room for.

    Every node starts in a shard by its own hash. In each round a node wishes to go where most of its neighbours with smaller
    numbers are, so nodes never chase each other, and all copies of a text follow the first one. A shard
    with less room than applicants takes some groups of them, and the first nodes of the others try another shard.
    Returns node, label and lead, the first node of those it followed.
    """
    follows = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = cut_lineage(follows.select(F.explode(F.array("a", "b")).alias("node")).distinct().select(
        "node", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("label"), F.col("node").alias("lead")))
    for r in range(rounds):
        votes = (follows.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a", "label")
                 .agg(F.count("*").alias("n"), F.min("lead").alias("lead"))
                 .groupBy(F.col("a").alias("node")).agg(F.max(F.struct("n", (-F.col("label")).alias("low"), "lead")).alias("best")))
        wishes = cut_lineage(labels.join(votes, "node", "left").select(
            "node", "label", F.coalesce("best.lead", "lead").alias("lead"), F.coalesce(-F.col("best.low"), "label").alias("wish"),
            F.col("best").isNull().alias("first")))
        stay = wishes.groupBy("label").agg(F.sum((F.col("label") == F.col("wish")).cast("long")).alias("stay"))
        come = wishes.filter("label <> wish").groupBy(F.col("wish").alias("label")).agg(F.count("*").alias("come"))
        room = {x["label"]: max(0.0, min(1.0, (capacity - (x["stay"] or 0)) / x["come"]))
                for x in come.join(stay, "label", "left").collect()}  # one row per shard at most
        if not room:
            break
        odds = F.coalesce(F.element_at(F.create_map(*[F.lit(v) for kv in room.items() for v in kv]), F.col("wish")), F.lit(1.0))
        taken = F.pmod(F.xxhash64(F.lit(r), "lead"), F.lit(1 << 20)) < odds * (1 << 20)
        other = F.pmod(F.xxhash64("node", F.lit(r)), F.lit(shards)).cast("int")
        labels = cut_lineage(wishes.select("node", F.when(taken, F.col("wish")).when(F.col("first"), other).otherwise(F.col("label"))
                                           .alias("label"), "lead"))
    # Groups that found no room stay together all the same; the rows beyond a shard's share are dealt out in order.
    leads = labels.select(F.col("node").alias("lead"), F.col("label").alias("led_to"))
    return labels.join(leads, "lead").select("node", F.col("led_to").alias("label"), "lead")


def _pick(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), (index + 1).cast("int"))


def even_slots(labelled: DataFrame, shards: int, total: int) -> DataFrame:
    """Turn labels into shards whose row counts differ by one at most, with gapless slots from 0.

    Each label numbers its rows, linked ones first and group by group, and keeps as many as a shard
    holds. The rows beyond that fill the free slots of the other shards in order.
    """
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    held = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    held = [held.get(s, 0) for s in range(shards)]
    over, free, first = [0], [0], [0]
    for h, q in zip(held, quota):
        over.append(over[-1] + max(0, h - q))
        free.append(free[-1] + max(0, q - h))
        first.append(first[-1] + h)
    placed = global_rank(labelled, ["label", "alone", "lead", "node"]).withColumn(
        "at", F.col("rank") - 1 - _pick(first, F.col("label")))
    stays = F.col("at") < _pick(quota, F.col("label"))
    surplus = _pick(over, F.col("label")) + F.col("at") - _pick(quota, F.col("label"))
    # The shard with free slots free[s] .. free[s + 1] - 1 takes the surplus rows of those numbers.
    target = sum([(F.col("surplus") >= f).cast("int") for f in free[1:]], F.lit(0))
    return (placed.withColumn("surplus", F.when(~stays, surplus))
            .withColumn("shard", F.when(stays, F.col("label")).otherwise(target).cast("int"))
            .withColumn("slot", F.when(stays, F.col("at")).otherwise(
                F.col("surplus") - _pick(free, F.col("shard")) + _pick(held + [0], F.col("shard"))))
            .drop("rank", "at", "surplus"))


def shard_documents(df: DataFrame, shards: int = 40, *, id_col: str = "doc_id", text_col: str = "text",
                    links: DataFrame | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of equal row counts, cutting few links.

    ``links`` has pairs (a, b) of ids; by default documents with equal texts are linked. Returns
    ``id_col``, size (UTF-8 bytes of the text plus 16), text_crc32, law (`rows`: the counts
    are at most one apart), shard, slot (0, 1, ... in each shard) and grown_shard (null under
    this law). A null text has no bytes. Ids must be whole numbers; rows without one, and rows that
    repeat one, get slots of their own. A group larger than a shard spreads over several.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = cut_lineage(df.select(
        F.col(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("node"),
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash")).withColumn("text_key", F.struct("hash", "text_crc32", "size")))
    total = docs.count()
    labels = propagate_labels(equal_text_links(docs) if links is None else links.select("a", "b"), shards,
                              total // shards)
    labelled = docs.join(labels, "node", "left").select(
        id_col, "node", "size", "text_crc32", F.col("label").isNull().cast("int").alias("alone"),
        F.coalesce("lead", "node").alias("lead"),
        F.coalesce("label", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")).alias("label"))
    return even_slots(cut_lineage(labelled), shards, total).select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
