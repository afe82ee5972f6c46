"""Catalog upkeep: compare two versions, refresh stored partners, keep partners listed under every faculty."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partnerkit.functions.text import empty_list
from partnerkit.operators.enrich import locate, registry_by_code, with_url
from partnerkit.operators.fields import label_rows
from partnerkit.plans.contract_reports import latest_per_faculty
from partnerkit.plans.imports import (IMPORT_BATCHES_IN_ORDER_SQL, _ALL_BATCHES, _enriched, _LABELS, recorded_partners,
                                      run_batches_in_order)
from partnerkit.schemas import CATALOG_COLUMNS
from partnerkit.session import new_work_dir
from partnerkit.sources.catalog import READ_CATALOG_SQL, read_catalog, read_snapshot, write_snapshot
from partnerkit.sources.tables import Tables, table_path

ROW_KEY = ["code", "field_name"]
COMPARED_COLUMNS = [c for c in CATALOG_COLUMNS if c not in ROW_KEY]


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two typed catalogs, per (code, field_name).

    Repeats count, field codes compare as sets and null equals null. ``columns`` names, for a changed
    pair, the other columns whose distinct values differ. Equal rows are counted first, so a pair with
    very many copies costs no more than one; only the differing pairs are looked at column by column.
    """
    def comparable(catalog: DataFrame, old_row: int) -> DataFrame:
        return catalog.select(*CATALOG_COLUMNS).withColumns({
            "field_codes": F.array_sort(F.array_distinct("field_codes")),
            "longitude": F.col("longitude") + F.lit(0.0), "latitude": F.col("latitude") + F.lit(0.0),  # -0 is 0
            "_old": F.lit(old_row), "_new": F.lit(1 - old_row)})

    kinds = comparable(old, 1).unionByName(comparable(new, 0)).groupBy(*CATALOG_COLUMNS).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    pairs = kinds.groupBy(*ROW_KEY).agg(
        F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs")).filter("_differs").drop("_differs")
    both = pairs.filter("old_rows > 0 and new_rows > 0").select(*[F.col(c).alias(f"_{c}") for c in ROW_KEY])
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.to_json(F.struct(c)).alias("value")) for c in COMPARED_COLUMNS])
    same_pair = F.col("code").eqNullSafe(F.col("_code")) & F.col("field_name").eqNullSafe(F.col("_field_name"))
    columns = (kinds.join(both, same_pair, "left_semi").select(*ROW_KEY, "_old", "_new", F.inline(values))
               .groupBy(*ROW_KEY, "column", "value").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
               .filter("(_old > 0) != (_new > 0)").groupBy(*[F.col(c).alias(f"_{c}") for c in ROW_KEY])
               .agg(F.array_sort(F.collect_set("column")).alias("columns")))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return pairs.join(columns, same_pair, "left").select(
        *ROW_KEY, change.alias("change"), "old_rows", "new_rows", F.coalesce("columns", empty_list()).alias("columns"))


def catalog_snapshot_diff(spark: SparkSession, folder: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """What changed from the catalog stored at ``old`` to the one at ``new``.

    By default these are the folder's ``partner_catalog`` and ``later_catalog``.
    """
    return snapshot_diff(read_catalog(spark, old or table_path(folder, "partner_catalog")),
                         read_catalog(spark, new or table_path(folder, "later_catalog")))


@dataclass
class RefreshResult:
    """The refreshed catalog, where it lies and how many of its rows lack a coordinate."""

    catalog: DataFrame
    path: str
    rows_without_point: int


def refreshed_rows(stored: DataFrame, tables: Tables) -> DataFrame:
    """Catalog rows of every stored partner, by today's registry, gazetteer and classification.

    Faculty, departments, city and country come from the partner's least stored row, and its field
    codes are those of all its rows. What the registry or the gazetteer lacks keeps its stored value.
    """
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    own = ["faculty", "departments", "university", "city", "country", "url"]
    partners = stored.filter(F.col("code").isNotNull()).groupBy("code").agg(
        F.min(F.struct(*own)).alias("_s"), F.min(F.when(located, F.struct("latitude", "longitude"))).alias("_p"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("field_codes")))).alias("field_codes"))
    codes = partners.select("code")
    registry = locate(with_url(registry_by_code(tables.institutions.join(codes, "code", "left_semi"))), tables.places,
                      narrow=True)
    registry = registry.select("code", F.struct("legal_name", "url", "place_id", "latitude", "longitude").alias("_r"))
    known, found = F.col("_r").isNotNull(), F.col("_r.place_id").isNotNull()
    rows = partners.join(registry, "code", "left").select(
        "code", "_s.faculty", "_s.departments", F.when(known, F.col("_r.legal_name")).otherwise(F.col("_s.university")).alias("university"),
        "_s.city", "_s.country",
        *[F.when(found, F.col(f"_r.{c}")).otherwise(F.col(f"_p.{c}")).alias(c) for c in ("longitude", "latitude")],
        F.when(known, F.col("_r.url")).otherwise(F.col("_s.url")).alias("url"), "field_codes")
    return label_rows(rows, tables.field_labels).select(*CATALOG_COLUMNS)


def run_refresh(spark: SparkSession, folder: str, catalog_path: str | None = None, output: str | None = None) -> RefreshResult:
    """Refresh the stored catalog into a new location; rows without a code stay as they are."""
    tables = Tables(spark, folder)
    stored = read_catalog(spark, catalog_path or tables.catalog_path)
    watch = Observation("refresh")
    no_point = F.count_if(F.col("longitude").isNull() | F.col("latitude").isNull())
    rows = stored.filter(F.col("code").isNull()).unionByName(refreshed_rows(stored, tables)).observe(watch, no_point.alias("n"))
    output = write_snapshot(rows, output or new_work_dir(spark, "refreshed"))
    return RefreshResult(read_snapshot(spark, output), output, int(watch.get["n"]))


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog with every partner's name, website, point and field labels brought up to date."""
    return run_refresh(spark, folder).catalog


def under_every_faculty(catalog: DataFrame, stored: DataFrame, partners: DataFrame) -> DataFrame:
    """Repeat the rows of each imported partner once per faculty that it has.

    ``partners`` has one row per (batch, partner). A faculty's latest batch gives the departments; a
    faculty that only ``stored`` lists keeps those stored there (the greatest list if rows disagree).
    """
    imported = partners.select("code").distinct()
    listed = (latest_per_faculty(partners).select("code", "faculty", F.lit(1).alias("_by"), "departments").unionByName(
        stored.join(imported, "code", "left_semi").select("code", "faculty", F.lit(0).alias("_by"), "departments"))
        .groupBy("code", "faculty").agg(F.max(F.struct("_by", "departments")).alias("_d"))
        .select("code", "faculty", "_d.departments"))
    listed = listed.select("code", F.struct("faculty", "departments").alias("_l"))
    own = {c: F.when(F.col("_l").isNotNull(), F.col("_l")[c]).otherwise(F.col(c)) for c in ("faculty", "departments")}
    return catalog.join(listed, "code", "left").withColumns(own).select(*CATALOG_COLUMNS)


def shared_faculty_catalog(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Import every batch in order, with each partner listed under all its faculties (written to a new location)."""
    tables = Tables(spark, folder)
    result = run_batches_in_order(spark, folder, store or new_work_dir(spark, "ordered-import"))
    partners = recorded_partners(spark, result.store)
    if partners is None:
        return result.catalog
    output = new_work_dir(spark, "shared-faculties")
    write_snapshot(under_every_faculty(result.catalog, read_catalog(spark, tables.catalog_path), partners), output)
    return read_snapshot(spark, output)


# --------------------------------------------------------------------------- reference SQL

_COMPARED = f"""SELECT * REPLACE (list_sort(list_distinct(field_codes)) AS field_codes) FROM ({READ_CATALOG_SQL})"""
_SIDE = ", ".join(f"list_sort(list_distinct(list(coalesce({c}::VARCHAR, '<none>')))) AS {c}" for c in COMPARED_COLUMNS)
_DIFFERING = ", ".join(f"CASE WHEN o.{c} <> n.{c} THEN '{c}' END" for c in COMPARED_COLUMNS)

CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH o0 AS ({_COMPARED}), n0 AS ({_COMPARED.replace("partner_catalog", "later_catalog")}),
o AS (SELECT code, field_name, count(*) AS rows, {_SIDE} FROM o0 GROUP BY ALL),
n AS (SELECT code, field_name, count(*) AS rows, {_SIDE} FROM n0 GROUP BY ALL),
x AS (SELECT DISTINCT code, field_name FROM ((FROM o0 EXCEPT ALL FROM n0) UNION ALL (FROM n0 EXCEPT ALL FROM o0)))
SELECT x.code, x.field_name, CASE WHEN o.rows IS NULL THEN 'added' WHEN n.rows IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.rows, 0) AS old_rows, coalesce(n.rows, 0) AS new_rows,
       list_sort(list_filter([{_DIFFERING}], lambda c: c IS NOT NULL)) AS columns
FROM x LEFT JOIN o ON x.code IS NOT DISTINCT FROM o.code AND x.field_name IS NOT DISTINCT FROM o.field_name
LEFT JOIN n ON x.code IS NOT DISTINCT FROM n.code AND x.field_name IS NOT DISTINCT FROM n.field_name
"""

REFRESH_CATALOG_SQL = f"""
WITH c AS ({READ_CATALOG_SQL}),
s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY faculty NULLS FIRST, departments,
        university NULLS FIRST, city NULLS FIRST, country NULLS FIRST, url NULLS FIRST) AS rn FROM c WHERE code IS NOT NULL)
      WHERE rn = 1),
f AS (SELECT code, list_sort(list_distinct(flatten(list(field_codes)))) AS codes FROM c GROUP BY code),
p AS (SELECT code, min({{'a': latitude, 'b': longitude}}) AS pt FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY code),
{_enriched('s')}, lab AS ({_LABELS}),
e AS (SELECT code, codes, unnest(CASE WHEN len(codes) = 0 THEN [NULL::VARCHAR] ELSE codes END) AS fc FROM f)
SELECT * FROM c WHERE code IS NULL
UNION ALL
SELECT s.code, s.faculty, s.departments, CASE WHEN reg.code IS NULL THEN s.university ELSE enr.university END, s.city, s.country,
       CASE WHEN enr.place_id IS NULL THEN p.pt.b ELSE enr.longitude END, CASE WHEN enr.place_id IS NULL THEN p.pt.a ELSE enr.latitude END,
       CASE WHEN reg.code IS NULL THEN s.url ELSE enr.url END, e.codes, lab.label
FROM s JOIN e ON e.code = s.code JOIN enr ON enr.code = s.code LEFT JOIN reg ON reg.code = s.code
LEFT JOIN p ON p.code = s.code LEFT JOIN lab ON lab.field_code = e.fc
"""

SHARED_FACULTY_CATALOG_SQL = f"""
WITH final AS ({IMPORT_BATCHES_IN_ORDER_SQL}), {_ALL_BATCHES.strip()},
byf AS (SELECT code, faculty, arg_max(departments, (submitted_at, batch_id)) AS departments FROM allb GROUP BY code, faculty),
old AS (SELECT code, faculty, max(departments) AS departments FROM ({READ_CATALOG_SQL}) c
        WHERE code IN (SELECT code FROM allb)
          AND NOT EXISTS (SELECT 1 FROM byf WHERE byf.code = c.code AND byf.faculty = c.faculty) GROUP BY code, faculty),
listed AS (FROM byf UNION ALL FROM old)
SELECT * FROM final WHERE code IS NULL OR code NOT IN (SELECT code FROM allb)
UNION ALL
SELECT final.* REPLACE (listed.faculty AS faculty, listed.departments AS departments) FROM final JOIN listed ON listed.code = final.code
"""
