"""What happened to partners over time: their earlier listings, and exchanges that have ended."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from partnerkit.constants import CANCELLED
from partnerkit.operators.fields import new_field_codes
from partnerkit.operators.maintain import erase_by_keys
from partnerkit.plans.imports import _ALL_BATCHES, _SPLIT, batch_partners
from partnerkit.session import new_work_dir
from partnerkit.sources.catalog import READ_CATALOG_SQL, read_catalog, read_snapshot, write_snapshot
from partnerkit.sources.tables import Tables


def listing_periods(partners: DataFrame) -> DataFrame:
    """Per batch that names a partner: how the catalog listed the partner from then on, and until when.

    ``partners`` has one row per (batch, partner). A field code is listed from the first batch that brought it; each
    partner has one short list of such firsts (no longer than the classification), so no batch is replayed.
    """
    order = F.struct("submitted_at", "batch_id")
    firsts = (partners.select("code", order.alias("since"), F.explode(new_field_codes("field_codes")).alias("field"))
              .groupBy("code", "field").agg(F.min("since").alias("since"))
              .groupBy("code").agg(F.array_sort(F.collect_list(F.struct("field", "since"))).alias("firsts")))
    listed = F.transform(F.filter("firsts", lambda f: f["since"] <= order), lambda f: f["field"])
    following = Window.partitionBy("code").orderBy("submitted_at", "batch_id")
    return (partners.join(firsts, "code", "left")
            .select("code", "batch_id", "faculty", "departments",
                    F.coalesce(listed, F.array().cast("array<string>")).alias("field_codes"),
                    F.col("submitted_at").alias("valid_from"), F.lead("submitted_at").over(following).alias("valid_to")))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Under which faculty, departments and fields each partner was listed, from when to when."""
    return listing_periods(batch_partners(Tables(spark, folder)))


CATALOG_HISTORY_SQL = f"""WITH {_ALL_BATCHES},
f AS (SELECT code, fc, min((submitted_at, batch_id)) AS since
      FROM (SELECT code, submitted_at, batch_id, unnest({_SPLIT.format('field_codes')}) AS fc FROM allb) GROUP BY code, fc)
SELECT a.code, a.batch_id, a.faculty, a.departments,
       coalesce((SELECT list(f.fc ORDER BY f.fc) FROM f WHERE f.code = a.code AND f.since <= (a.submitted_at, a.batch_id)), [])
         AS field_codes,
       a.submitted_at AS valid_from,
       lead(a.submitted_at) OVER (PARTITION BY a.code ORDER BY a.submitted_at, a.batch_id) AS valid_to
FROM allb a"""


def ended_partners(agreements: DataFrame, import_batches: DataFrame) -> DataFrame:
    """Codes of partners whose exchange has ended under every faculty that had contracts with them.

    An exchange has ended when all contracts in the faculty's latest batch that names the partner are cancelled.
    Contracts without a code or an internal name say nothing.
    """
    batches = import_batches.select("batch_id", "faculty", "submitted_at")
    per_batch = (agreements.filter(F.col("code").isNotNull() & F.col("fullname").isNotNull())
                 .groupBy("code", "batch_id").agg(F.min(F.col("fullname") == CANCELLED).alias("ended")).join(batches, "batch_id"))
    latest = per_batch.groupBy("code", "faculty").agg(F.max_by("ended", F.struct("submitted_at", "batch_id")).alias("ended"))
    return latest.groupBy("code").agg(F.min("ended").alias("ended")).filter("ended").select("code")


@dataclass
class RetireResult:
    """The catalog without retired partners, where it lies, the retired codes and the number of removed rows."""

    catalog: DataFrame
    path: str
    retired: DataFrame
    removed_rows: int


def run_retire(spark: SparkSession, folder: str, catalog_path: str | None = None, output: str | None = None) -> RetireResult:
    """Write the catalog without the partners whose exchanges have all ended; rows without a code stay."""
    tables = Tables(spark, folder)
    stored = read_catalog(spark, catalog_path or tables.catalog_path)
    listed = new_work_dir(spark, "retired")
    stored.select("code").distinct().join(ended_partners(tables.agreements, tables.import_batches), "code").write.parquet(listed)
    retired = spark.read.schema("code string").parquet(listed)
    before, after = Observation("before"), Observation("after")
    kept = erase_by_keys(stored.observe(before, F.count(F.lit(1)).alias("n")), retired)
    output = write_snapshot(kept.observe(after, F.count(F.lit(1)).alias("n")), output or new_work_dir(spark, "catalog"))
    return RetireResult(read_snapshot(spark, output), output, retired, int(before.get["n"]) - int(after.get["n"]))


def retire_ended_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog without the partners whose contracts have been cancelled."""
    return run_retire(spark, folder).catalog


RETIRE_ENDED_PARTNERS_SQL = f"""WITH c AS ({READ_CATALOG_SQL}),
b AS (SELECT a.code, i.faculty, a.batch_id, i.submitted_at, bool_and(a.fullname = 'STORNO') AS ended
      FROM agreements a JOIN import_batches i USING (batch_id)
      WHERE a.code IS NOT NULL AND a.fullname IS NOT NULL GROUP BY ALL),
l AS (SELECT code, faculty, arg_max(ended, (submitted_at, batch_id)) AS ended FROM b GROUP BY code, faculty)
SELECT * FROM c WHERE code IS NULL OR code NOT IN (SELECT code FROM l GROUP BY code HAVING bool_and(ended))"""
