"""Repairs of the stored catalog: better points for the map, and the contracts behind what it lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerkit.constants import ALL_DEPARTMENTS
from partnerkit.functions.geo import map_area_reason
from partnerkit.functions.text import contract_tokens, empty_list, normalize_text, split_list, strip_spaces
from partnerkit.operators.contracts import live_contracts, roster_for
from partnerkit.plans.imports import _LIVE, _ROSTER, _TOKENS
from partnerkit.schemas import CATALOG_COLUMNS
from partnerkit.session import new_work_dir
from partnerkit.sources.catalog import READ_CATALOG_SQL, read_catalog
from partnerkit.sources.tables import Tables

# Places that may stand for an institution, best kind first: columns of the gazetteer and of the registry that must agree.
PLACE_SOURCES = {
    "name": (["name"], ["legal_name"]),
    "address": (["street", "city", "country_code"], ["street", "city", "country_cd"]),
    "city": (["city", "country_code"], ["city", "country_cd"]),
}


def on_the_map() -> Column:
    """Whether a row has a point in the map's area."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & map_area_reason().isNull()


def best_points(catalog: DataFrame, institutions: DataFrame, places: DataFrame) -> DataFrame:
    """Per catalog partner: its best valid point and where that comes from (code, point, point_source).

    The partner's own rows come first, then the gazetteer by name, by address and by city. Each kind of place is
    reduced to its best one per text before the join, so a city with very many places costs one row.
    """
    points = catalog.filter("code is not null").groupBy("code").agg(
        F.min(F.when(on_the_map(), F.struct("latitude", "longitude"))).alias("stored"))
    entries = institutions.join(points.filter("stored is null").select("code"), "code", "left_semi")
    valid = places.filter(on_the_map())
    for source, (there, here) in PLACE_SOURCES.items():
        keys = [f"_k{i}" for i in range(len(there))]
        best = valid.select(*[normalize_text(c).alias(k) for c, k in zip(there, keys)], "priority", "place_id", "latitude", "longitude")
        best = best.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct("priority", "place_id", "latitude", "longitude")).alias("_p"))
        found = entries.select("code", *[normalize_text(c).alias(k) for c, k in zip(here, keys)]).join(best, keys)
        points = points.join(found.groupBy("code").agg(F.min("_p").alias("_p")).select(
            "code", F.struct("_p.latitude", "_p.longitude").alias(source)), "code", "left")
    order = ["stored", *PLACE_SOURCES]
    return points.select("code", F.coalesce(*order).alias("point"),
                         F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in order]).alias("point_source"))


@dataclass
class RepairResult:
    """The repaired catalog, where it lies, and the number of partners per source of their point."""

    catalog: DataFrame
    path: str
    partners: dict[str | None, int]


def run_repair(spark: SparkSession, folder: str, catalog_path: str | None = None, output: str | None = None) -> RepairResult:
    """Write the catalog with the best valid point of every partner; rows without a code stay as they are."""
    tables = Tables(spark, folder)
    stored = read_catalog(spark, catalog_path or tables.catalog_path)
    rows = stored.join(best_points(stored, tables.institutions, tables.places), "code", "left").withColumns({
        c: F.when(F.col("code").isNull(), F.col(c)).otherwise(F.col(f"point.{c}")) for c in ("latitude", "longitude")})
    output = output or new_work_dir(spark, "repaired")
    rows.select(*CATALOG_COLUMNS, "point_source").write.mode("error").parquet(output)
    written = spark.read.schema(rows.select(*CATALOG_COLUMNS, "point_source").schema).parquet(output)
    counts = written.filter("code is not null").groupBy("point_source").agg(F.count_distinct("code").alias("n")).collect()
    return RepairResult(written, output, {r["point_source"]: r["n"] for r in counts})


def repair_points(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog with a valid point for every partner that the gazetteer can place."""
    return run_repair(spark, folder).catalog


_VALID = "latitude BETWEEN 33 AND 75 AND longitude BETWEEN -31 AND 65"
_POINT = "{'latitude': latitude, 'longitude': longitude}"


def _places_sql(on: str) -> str:
    return f"""SELECT i.code, arg_min({_POINT}, (priority, place_id)) AS p FROM institutions i JOIN places p ON {on}
               WHERE {_VALID} GROUP BY i.code"""


_CITY_SQL = "lower(trim(p.city)) = lower(trim(i.city)) AND lower(trim(p.country_code)) = lower(trim(i.country_cd))"
REPAIR_POINTS_SQL = f"""WITH c AS ({READ_CATALOG_SQL}),
s AS (SELECT code, arg_min({_POINT}, (latitude, longitude)) AS p FROM c WHERE {_VALID} GROUP BY code),
n AS ({_places_sql("lower(trim(p.name)) = lower(trim(i.legal_name))")}),
a AS ({_places_sql("lower(trim(p.street)) = lower(trim(i.street)) AND " + _CITY_SQL)}),
t AS ({_places_sql(_CITY_SQL)}),
j AS (SELECT c.*, coalesce(s.p, n.p, a.p, t.p) AS p,
             CASE WHEN s.p IS NOT NULL THEN 'stored' WHEN n.p IS NOT NULL THEN 'name' WHEN a.p IS NOT NULL THEN 'address'
                  WHEN t.p IS NOT NULL THEN 'city' END AS point_source
      FROM c LEFT JOIN s ON s.code = c.code LEFT JOIN n ON n.code = c.code LEFT JOIN a ON a.code = c.code
      LEFT JOIN t ON t.code = c.code)
SELECT * EXCLUDE (p) REPLACE (CASE WHEN code IS NULL THEN latitude ELSE p.latitude END AS latitude,
                              CASE WHEN code IS NULL THEN longitude ELSE p.longitude END AS longitude) FROM j"""


def listing_sources(catalog: DataFrame, contracts: DataFrame, import_batches: DataFrame, org_units: DataFrame) -> DataFrame:
    """Per partner and listed department or field: how many live contracts back it, and the latest of them.

    Departments compare without spaces; the all-departments mark on a contract backs every department of the
    faculty's list. Contracts are added up per value before they meet the catalog, so a partner with very many
    contracts is one row per value there.
    """
    def without_spaces(c: str) -> Column:
        return F.transform(c, strip_spaces)

    def pairs(departments: Column, fields: Column) -> Column:
        return F.inline(F.concat(*[F.transform(F.array_distinct(values), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
                                   for kind, values in (("department", departments), ("field", fields))]))

    listed = catalog.filter("code is not null").select("code", pairs(F.col("departments"), F.col("field_codes"))).distinct()
    batches = import_batches.select("batch_id", "faculty", "submitted_at")
    live = (live_contracts(contracts).join(batches, "batch_id").join(F.broadcast(roster_for(batches, org_units)), "faculty", "left")
            .withColumns({"tokens": contract_tokens("fullname"), "roster": without_spaces("roster")}))
    everywhere = F.when(F.array_contains("tokens", ALL_DEPARTMENTS), F.col("roster")).otherwise(empty_list())
    backed = live.select("code", "contract_id", F.struct("submitted_at", "batch_id", "contract_id").alias("_order"),
                         pairs(F.concat("tokens", everywhere), split_list("field_codes")))
    backed = backed.groupBy("code", "kind", F.col("value").alias("_key")).agg(
        F.count_distinct("contract_id").alias("contracts"), F.max("_order").alias("_last"))
    key = F.when(F.col("kind") == "department", strip_spaces("value")).otherwise(F.col("value"))
    return (listed.withColumn("_key", key).join(backed, ["code", "kind", "_key"], "left")
            .select("code", "kind", "value", F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"), "_last.contract_id"))


def trace_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The contract behind each department and field that the stored catalog lists for a partner."""
    tables = Tables(spark, folder)
    return listing_sources(read_catalog(spark, tables.catalog_path), tables.agreements, tables.import_batches, tables.org_units)


TRACE_LISTINGS_SQL = f"""WITH c AS ({READ_CATALOG_SQL}), r AS ({_ROSTER}),
v AS (SELECT code, 'department' AS kind, unnest(departments) AS value FROM c WHERE code IS NOT NULL
      UNION SELECT code, 'field', unnest(field_codes) FROM c WHERE code IS NOT NULL),
l AS (SELECT DISTINCT ON (a.contract_id) a.contract_id, a.code, a.batch_id, b.submitted_at, {_TOKENS} AS tokens,
             string_split(a.field_codes, ', ') AS fields, list_transform(r.roster, lambda d: replace(d, ' ', '')) AS roster
      FROM agreements a JOIN import_batches b USING (batch_id) LEFT JOIN r USING (faculty) WHERE a.code IS NOT NULL AND {_LIVE})
SELECT v.code, v.kind, v.value, count(l.contract_id) AS contracts,
       arg_max(l.contract_id, (l.submitted_at, l.batch_id, l.contract_id)) AS contract_id
FROM v LEFT JOIN l ON l.code = v.code AND CASE WHEN v.kind = 'field' THEN list_contains(l.fields, v.value)
     ELSE list_contains(l.tokens, replace(v.value, ' ', ''))
          OR (list_contains(l.tokens, 'všechnykatedry') AND list_contains(l.roster, replace(v.value, ' ', ''))) END
GROUP BY v.code, v.kind, v.value"""
