"""Erase jobs: read uploaded erase lists and delete the listed partners from the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partnerkit.functions.text import normalize_text
from partnerkit.operators.maintain import erase_by_keys
from partnerkit.session import new_work_dir, path_exists
from partnerkit.sources.buckets import stored_buckets
from partnerkit.sources.catalog import READ_CATALOG_SQL, read_catalog, read_snapshot, write_snapshot
from partnerkit.sources.keylists import check_list_name, key_lines_to_codes, rejected_lists
from partnerkit.sources.tables import Tables


def erase_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Partner codes of every accepted uploaded erase list (other file types are left out)."""
    return key_lines_to_codes(Tables(spark, folder).key_lines)


ERASE_KEYS_SQL = r"""
SELECT line_id, list_name, regexp_replace(line, '\r$', '') AS code
FROM key_lines WHERE ends_with(list_name, '.txt') OR ends_with(list_name, '.xlsx')
"""


@dataclass
class EraseResult:
    catalog: DataFrame
    path: str
    removed_rows: int
    rejected_lists: list[str]


def run_erase(spark: SparkSession, folder: str, list_names: Sequence[str] | None = None,
              catalog_path: str | None = None, output: str | None = None,
              keys: DataFrame | None = None) -> EraseResult:
    """Delete every partner named in the given erase lists (all accepted lists when None).

    Keys are matched exactly (blanks and case kept), an empty line matches nothing
    and rows with a null code stay. Fails when no catalog is stored; a named list of
    another file type is rejected, and when all lists are applied such lists are left
    out and reported. The new catalog goes to a new location, and the
    number of removed rows (rows, not partners) is observed during the write. A catalog in buckets
    gets a new version with deletion marks instead, where no ``output`` is given; no row is written.
    ``keys`` (a ``code`` column) replaces the uploaded lists, for example the codes of
    one key file read by :func:`partnerkit.sources.keylists.read_key_file`.
    """
    tables = Tables(spark, folder)
    catalog_path = catalog_path or tables.catalog_path
    if not path_exists(spark, catalog_path):
        raise FileNotFoundError(f"no catalog is stored at {catalog_path}")
    rejected: list[str] = []
    if keys is None:
        lines = tables.key_lines
        if list_names is None:
            rejected = sorted(r["list_name"] for r in rejected_lists(lines).collect())
        else:
            for name in list_names:
                check_list_name(name)
            lines = lines.filter(F.col("list_name").isin(list(list_names)))
        keys = key_lines_to_codes(lines)
    keys = keys.select("code").filter(F.col("code") != "")
    if not output and (buckets := stored_buckets(spark, catalog_path)):
        table, version = buckets
        removed = table.read_keys(keys, version).count()
        path = f"{table.path}/manifest/{table.erase(keys, version)}"
        return EraseResult(read_catalog(spark, path), path, removed, rejected)
    stored = read_catalog(spark, catalog_path)
    output = output or new_work_dir(spark, "catalog")
    before, after = Observation("before"), Observation("after")
    kept = erase_by_keys(stored.observe(before, F.count(F.lit(1)).alias("n")), keys)
    write_snapshot(kept.observe(after, F.count(F.lit(1)).alias("n")), output)
    removed = int(before.get["n"]) - int(after.get["n"])
    return EraseResult(read_snapshot(spark, output), output, removed, rejected)


def run_erase_file(spark: SparkSession, folder: str, key_file: str, catalog_path: str | None = None,
                   output: str | None = None) -> EraseResult:
    """Erase the partners listed in one uploaded key file (``.txt`` or ``.xlsx``)."""
    from partnerkit.sources.keylists import read_key_file

    return run_erase(spark, folder, catalog_path=catalog_path, output=output, keys=read_key_file(spark, key_file))


def erase_partners(spark: SparkSession, folder: str, list_names: Sequence[str] | None = None) -> DataFrame:
    """The catalog after erasing the partners of the given lists (every accepted list by default)."""
    return run_erase(spark, folder, list_names).catalog


def erase_list_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Erase-list lines that name no stored partner, with the likely intended code."""
    tables = Tables(spark, folder)
    lines = key_lines_to_codes(tables.key_lines)
    codes = read_catalog(spark, tables.catalog_path).select("code").filter(F.col("code").isNotNull()).distinct()
    misses = lines.join(codes, "code", "left_anti")
    near = codes.groupBy(normalize_text("code").alias("_k")).agg(F.min("code").alias("near_match"))
    keyed = misses.withColumn("_k", F.when(F.col("code") != "", normalize_text("code")))
    return keyed.join(near, "_k", "left").select("line_id", "list_name", "code", "near_match")


ERASE_LIST_MISSES_SQL = r"""
WITH l AS (SELECT line_id, list_name, regexp_replace(line, '\r$', '') AS code
           FROM key_lines WHERE ends_with(list_name, '.txt') OR ends_with(list_name, '.xlsx')),
c AS (SELECT DISTINCT code FROM partner_catalog WHERE code IS NOT NULL)
SELECT l.line_id, l.list_name, l.code,
       (SELECT min(c.code) FROM c WHERE l.code <> '' AND lower(trim(c.code)) = lower(trim(l.code))) AS near_match
FROM l WHERE l.code NOT IN (SELECT code FROM c)
"""


ERASE_PARTNERS_SQL = rf"""
WITH k AS (SELECT regexp_replace(line, '\r$', '') AS code FROM key_lines
           WHERE ends_with(list_name, '.txt') OR ends_with(list_name, '.xlsx')),
c AS ({READ_CATALOG_SQL})
SELECT * FROM c WHERE code IS NULL OR code NOT IN (SELECT code FROM k WHERE code <> '')
"""
