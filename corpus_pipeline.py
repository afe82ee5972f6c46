"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns the documents that go on, with
the same columns; the last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerkit.llm import decontamination, language_id, packing, repeats, simhash
from partnerkit.llm.common import id_hash_mod, number_rows, text_key
from partnerkit.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose two likeliest languages are a toss-up."""
    model = language_id.train_language_model(docs.filter(id_hash_mod("doc_id", 5) != 0), "text", "lang", F.col("doc_id"))
    found = language_id.identify_languages(docs, model, ambiguity=0.02)
    rejected = (F.col("lang_pred") == language_id.UNDETERMINED) | F.col("ambiguous")
    return found.filter(~rejected if model else F.lit(True)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    rows = number_rows(docs, "_row")
    groups = simhash.near_duplicates(rows, "_row", shingle_words=3, max_distance=2)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(order).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words that stand elsewhere too; every document stays, if only with the rest.

    They are found by strings of 250 bytes, which is 50 short words with their blanks.
    """
    left = repeats.remove_repeats(docs, 250, min_words=51)
    return left.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table; rows with equal texts share the verdict."""
    rows = docs.withColumn("_key", text_key("text"))
    leaks = decontamination.find_contamination(rows, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"), id_col="_key")
    return rows.join(leaks.select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece, with its bytes."""
    return packing.pack_with_text(docs)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents table; each result is written to the shared work folder and read back."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    store = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{i}")
        docs = spark.read.parquet(f"{store}/{i}")
    return docs
