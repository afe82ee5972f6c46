"""Ingest submitted contract rows into a typed contracts table, once each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerkit import constants as C
from partnerkit.functions.text import split_list
from partnerkit.session import new_work_dir
from partnerkit.sources.tables import Tables

CONTRACT_COLUMNS = ["contract_id", "batch_id", "source_file", "row_no", "code", "supplied_name", "city",
                    "country", "field_codes", "fullname", "cancelled", "loaded_at"]


def typed_contracts(rows: DataFrame) -> DataFrame:
    """Contract rows with a code, typed: field codes as a list, a cancelled flag."""
    return rows.filter(F.col("code").isNotNull()).select(
        "contract_id", "batch_id", "source_file", "row_no", "code", "supplied_name", "city", "country",
        split_list("field_codes").alias("field_codes"), "fullname",
        F.coalesce(F.col("fullname") == C.CANCELLED, F.lit(False)).alias("cancelled"), "loaded_at")


def quarantined(rows: DataFrame) -> DataFrame:
    """Contract rows that cannot be imported, with the reason."""
    return rows.filter(F.col("code").isNull()).select("contract_id", F.lit("missing partner code").alias("reason"))


def ingest_rows(agreements: DataFrame) -> DataFrame:
    """One typed row per contract id with a code; copies of a row (identical) count once."""
    return typed_contracts(agreements.distinct())


@dataclass
class IngestResult:
    contracts: DataFrame
    quarantine: DataFrame
    path: str


def run_ingest(spark: SparkSession, folder: str, output: str | None = None) -> IngestResult:
    """Write the typed contracts table and the quarantine of rows without a code.

    Rows are read with the declared schema, so field codes keep their leading zeros.
    """
    output = output or new_work_dir(spark, "contracts")
    rows = Tables(spark, folder).agreements.distinct()
    typed_contracts(rows).write.parquet(f"{output}/contracts")
    quarantined(rows).write.parquet(f"{output}/quarantine")
    return IngestResult(spark.read.parquet(f"{output}/contracts"), spark.read.parquet(f"{output}/quarantine"),
                        output)


def ingest_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """The typed contracts table, written and read back."""
    return run_ingest(spark, folder).contracts


INGEST_AGREEMENTS_SQL = """
SELECT DISTINCT ON (contract_id) contract_id, batch_id, source_file, row_no, code, supplied_name, city, country,
       coalesce(list_filter(string_split(field_codes, ', '), lambda x: x <> ''), []) AS field_codes, fullname,
       coalesce(fullname = 'STORNO', false) AS cancelled, loaded_at
FROM agreements WHERE code IS NOT NULL
"""
