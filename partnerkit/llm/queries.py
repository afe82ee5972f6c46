"""The corpus operators applied to whole tables: each function takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerkit.llm import (decontamination, language_id, line_cleaning, packing, page_text, private_data,
                            quality_model, repeats, sharding, simhash, url_filter)
from partnerkit.llm.common import id_hash_mod

# Verdicts by host and path; a rule holds for subdomains and for paths that begin with its own.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]
# Parts of host names that put a host on the blocklist.
BLOCKED_HOST_WORDS = ["ads", "bets", "casino", "loans", "pills", "porn", "track", "xxx"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word counts, repetition, and whether it survives line-first cleaning."""
    return line_cleaning.clean_lines(read(spark, folder, "documents"), with_text=False).drop("clean_text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article."""
    return page_text.extract_text(read(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its edit distance."""
    return decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language, learned from four fifths of the labelled documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_hash_mod("doc_id", 5) == 0
    model = language_id.train_language_model(docs.filter(~held_out), "text", "lang", F.col("doc_id"))
    found = language_id.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: one of 40 shards of equal row counts, with equal texts together."""
    return sharding.shard_documents(read(spark, folder, "documents"), 40)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score, learned from two thirds of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = id_hash_mod("doc_id", 3) == 1
    model = quality_model.train_quality_model(docs, read(spark, folder, "labels").filter(~held_out), "doc_id", "text",
                                              "quality", metadata=("n_chars",))
    scored = quality_model.score_quality(docs, model, metadata=("n_chars",), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near-duplicates it is in."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its URL is allowed, by rules and by the host blocklist."""
    pages = read(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_with_words(pages, BLOCKED_HOST_WORDS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents with the training sequence that each goes to."""
    return packing.pack_documents(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it stands in repeated 400-byte strings, and a digest of the rest."""
    return repeats.remove_repeats(read(spark, folder, "documents"), 400, keep=["doc_id"], with_text=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many plain identifiers of each kind it has, a digest of their places, and all spans as text.

    Spans read kind:start:end; `spans` also has the disguised ones, of which there are `n_disguised`.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = private_data.find_private_data(read(spark, folder, "documents"), keep=["doc_id"])
    plain = F.filter("private", lambda s: ~s.disguised)
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("private")).alias("spans"), F.size(F.filter("private", lambda s: s.disguised)).alias("n_disguised"))
