"""Reports over the stored catalog (read into typed columns by ``read_catalog``).

The catalog has one row per (partner, study field); per-partner reports count
distinct codes. All are single-pass aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partnerkit import constants as C
from partnerkit.functions.geo import haversine_km, map_area_reason
from partnerkit.operators.facets import facet_options as facet_options_op, facet_values, markers
from partnerkit.operators.fields import clean_field_labels, explode_department_text
from partnerkit.operators.nearest import nearest_in_groups
from partnerkit.operators.ranking import global_rank
from partnerkit.operators.tiles import on_a_tile, tile_clusters
from partnerkit.session import new_work_dir
from partnerkit.sources.catalog import READ_CATALOG_SQL as CATALOG_SQL
from partnerkit.sources.catalog import catalog_text, read_catalog, read_catalog_sheet
from partnerkit.sources.catalog import export_catalog_sheet as export_sheet
from partnerkit.sources.tables import Tables

CHECKED_COLUMNS = ["faculty", "departments", "university", "city", "country", "longitude", "latitude", "url",
                   "field_codes"]


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog of ``folder`` in typed columns (empty when none is stored)."""
    return read_catalog(spark, Tables(spark, folder).catalog_path)


def read_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog, typed: lists as arrays, coordinates as doubles."""
    return catalog(spark, folder)


def catalog_quality_by_faculty(spark: SparkSession, folder: str) -> DataFrame:
    """Per faculty: rows, partners and rows missing a point, website, label, code or departments."""
    c = catalog(spark, folder)
    return c.groupBy("faculty").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("partners"),
        F.count_if(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("no_point"),
        F.count_if(F.col("url").isNull()).alias("no_url"),
        F.count_if(F.col("field_name").isNull()).alias("no_label"),
        F.count_if(F.col("code").isNull()).alias("no_code"),
        F.count_if(F.size("departments") == 0).alias("no_departments"))


CATALOG_QUALITY_BY_FACULTY_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT faculty, count(*) AS rows, count(DISTINCT code) AS partners,
       count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS no_point,
       count(*) FILTER (WHERE url IS NULL) AS no_url,
       count(*) FILTER (WHERE field_name IS NULL) AS no_label,
       count(*) FILTER (WHERE code IS NULL) AS no_code,
       count(*) FILTER (WHERE len(departments) = 0) AS no_departments
FROM c GROUP BY faculty
"""


def points_outside_map(spark: SparkSession, folder: str) -> DataFrame:
    """Located catalog points outside the map area, per (code, point), with the reason."""
    c = catalog(spark, folder).filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    out = c.withColumn("reason", map_area_reason()).filter(F.col("reason").isNotNull())
    return (out.groupBy("code", "longitude", "latitude", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .select("code", "longitude", "latitude", "rows", "reason"))


POINTS_OUTSIDE_MAP_SQL = f"""
WITH c AS ({CATALOG_SQL}),
o AS (SELECT code, longitude, latitude,
             (latitude < 33 OR latitude > 75) AS lat_out, (longitude < -31 OR longitude > 65) AS lon_out
      FROM c WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT code, longitude, latitude, count(*) AS rows,
       CASE WHEN lat_out AND lon_out THEN 'both' WHEN lat_out THEN 'latitude_out' ELSE 'longitude_out' END AS reason
FROM o WHERE lat_out OR lon_out GROUP BY code, longitude, latitude, lat_out, lon_out
"""


def catalog_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Partners whose rows disagree on anything but the field name, or that have too many rows.

    A column disagrees when its least and greatest value differ (null counts as a
    value, arrays compare element-wise), which aggregates partially on the map side.
    """
    c = catalog(spark, folder).filter(F.col("code").isNotNull())
    aggs = []
    for col in CHECKED_COLUMNS:
        aggs += [F.min(F.struct(col)).alias(f"_min_{col}"), F.max(F.struct(col)).alias(f"_max_{col}")]
    g = c.groupBy("code").agg(F.count(F.lit(1)).alias("_rows"), F.max(F.size("field_codes")).alias("_elems"), *aggs)
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"_min_{col}").eqNullSafe(F.col(f"_max_{col}")), F.lit(col)) for col in CHECKED_COLUMNS]))
    too_many = F.col("_rows") > F.greatest(F.lit(1), F.col("_elems"))
    out = g.select("code", F.array_sort(names).alias("columns"), too_many.alias("too_many_rows"))
    return out.filter((F.size("columns") > 0) | F.col("too_many_rows"))


def _consistency_sql() -> str:
    diffs = ", ".join(
        f"CASE WHEN count(DISTINCT [{col}]) > 1 THEN '{col}' END" for col in CHECKED_COLUMNS)
    return f"""
WITH c AS ({CATALOG_SQL}),
g AS (SELECT code, list_sort(list_filter([{diffs}], lambda x: x IS NOT NULL)) AS columns,
             count(*) > greatest(1, max(len(field_codes))) AS too_many_rows
      FROM c WHERE code IS NOT NULL GROUP BY code)
SELECT * FROM g WHERE len(columns) > 0 OR too_many_rows
"""


CATALOG_CONSISTENCY_CHECK_SQL = _consistency_sql()


def partners_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, partners and located partners per catalog country."""
    c = catalog(spark, folder)
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return c.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("partners"),
        F.count_distinct(F.when(located, F.col("code"))).alias("located_partners"))


PARTNERS_PER_COUNTRY_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT country, count(*) AS rows, count(DISTINCT code) AS partners,
       count(DISTINCT code) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS located_partners
FROM c GROUP BY country
"""


def partners_per_field(spark: SparkSession, folder: str) -> DataFrame:
    """Partners and countries per study field name."""
    c = catalog(spark, folder).filter(F.col("field_name").isNotNull())
    return c.groupBy("field_name").agg(F.count_distinct("code").alias("partners"),
                                       F.count_distinct("country").alias("countries"))


PARTNERS_PER_FIELD_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT field_name, count(DISTINCT code) AS partners, count(DISTINCT country) AS countries
FROM c WHERE field_name IS NOT NULL GROUP BY field_name
"""


def department_field_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Partners per (home department, field name)."""
    c = catalog(spark, folder).filter(F.col("code").isNotNull() & F.col("field_name").isNotNull())
    d = c.select("code", "field_name", F.explode(F.array_distinct("departments")).alias("department"))
    return d.groupBy("department", "field_name").agg(F.count_distinct("code").alias("partners"))


DEPARTMENT_FIELD_MATRIX_SQL = f"""
WITH c AS ({CATALOG_SQL}),
d AS (SELECT code, field_name, unnest(list_distinct(departments)) AS department
      FROM c WHERE code IS NOT NULL AND field_name IS NOT NULL)
SELECT department, field_name, count(DISTINCT code) AS partners FROM d GROUP BY 1, 2
"""


def department_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Partners, countries and study fields per (faculty, department)."""
    c = catalog(spark, folder).filter(F.col("code").isNotNull())
    d = c.select("faculty", "code", "country", "field_name",
                 F.explode(F.array_distinct("departments")).alias("department"))
    return d.groupBy("faculty", "department").agg(
        F.count_distinct("code").alias("partners"), F.count_distinct("country").alias("countries"),
        F.count_distinct("field_name").alias("fields"))


DEPARTMENT_REACH_SQL = f"""
WITH c AS ({CATALOG_SQL}),
d AS (SELECT faculty, code, country, field_name, unnest(list_distinct(departments)) AS department
      FROM c WHERE code IS NOT NULL)
SELECT faculty, department, count(DISTINCT code) AS partners, count(DISTINCT country) AS countries,
       count(DISTINCT field_name) AS fields
FROM d GROUP BY 1, 2
"""


def field_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every classified study field with the number of catalog partners offering it, zero included."""
    t = Tables(spark, folder)
    c = catalog(spark, folder).filter(F.col("code").isNotNull())
    offered = (c.select("code", F.explode(F.array_distinct("field_codes")).alias("field_code"))
               .groupBy("field_code").agg(F.count_distinct("code").alias("partners")))
    labels = clean_field_labels(t.field_labels)
    return (labels.join(offered, "field_code", "left")
            .select("field_code", "label", F.coalesce("partners", F.lit(0)).cast("long").alias("partners")))


LABELS_SQL = r"""
SELECT field_code, regexp_replace(regexp_replace(label, '(?i)– obory [dj]\. n\.', '', 'g'),
                                  '[\t\n\x0B\f\r\x{85}\p{Z}]+$', '') AS label
FROM field_labels
"""

FIELD_LABEL_COVERAGE_SQL = f"""
WITH c AS ({CATALOG_SQL}), l AS ({LABELS_SQL}),
o AS (SELECT fc AS field_code, count(DISTINCT code) AS partners
      FROM (SELECT code, unnest(field_codes) AS fc FROM c WHERE code IS NOT NULL) GROUP BY fc)
SELECT l.field_code, l.label, coalesce(o.partners, 0) AS partners FROM l LEFT JOIN o USING (field_code)
"""


def clean_field_labels_report(spark: SparkSession, folder: str) -> DataFrame:
    """Study-field labels without 'not elsewhere classified' suffixes and trailing white space."""
    return clean_field_labels(Tables(spark, folder).field_labels)


CLEAN_FIELD_LABELS_SQL = LABELS_SQL


def facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and partners behind every facet value (null included)."""
    v = facet_values(catalog(spark, folder))
    return v.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("code").alias("partners"))


FACET_VALUES_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT 'faculty' AS facet, faculty AS value, code FROM c
UNION ALL SELECT 'departments', unnest(list_distinct(departments)), code FROM c WHERE len(departments) > 0
UNION ALL SELECT 'departments', NULL, code FROM c WHERE len(departments) = 0
UNION ALL SELECT 'field_name', field_name, code FROM c
UNION ALL SELECT 'country', country, code FROM c
"""

FACET_COUNTS_SQL = f"""
WITH v AS ({FACET_VALUES_SQL})
SELECT facet, value, count(*) AS rows, count(DISTINCT code) AS partners FROM v GROUP BY 1, 2
"""


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    """Choices offered per facet: the placeholder first, then values in code-point order, null last."""
    return facet_options_op(catalog(spark, folder))


FACET_OPTIONS_SQL = f"""
WITH v AS (SELECT DISTINCT facet, value FROM ({FACET_VALUES_SQL}))
SELECT facet, 0 AS position, '---' AS value FROM (SELECT unnest(['faculty', 'departments', 'field_name', 'country']) AS facet)
UNION ALL
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "binary" ASC NULLS LAST) AS INTEGER), value FROM v
"""


def partners_near_point(spark: SparkSession, folder: str, latitude: float = C.MAP_CENTER_LAT,
                        longitude: float = C.MAP_CENTER_LON, radius_km: float = 500.0) -> DataFrame:
    """Located partners within ``radius_km`` of a point, nearest first (ties by code)."""
    c = catalog(spark, folder).filter(F.col("code").isNotNull() & F.col("longitude").isNotNull()
                                      & F.col("latitude").isNotNull())
    p = c.groupBy("code").agg(F.min(F.struct("latitude", "longitude", "university")).alias("_p")).select(
        "code", "_p.university", "_p.latitude", "_p.longitude")
    near = p.withColumn("distance_km", haversine_km("latitude", "longitude", latitude, longitude)).filter(
        F.col("distance_km") <= radius_km)
    return global_rank(near, ["distance_km", "code"]).select(
        "code", "university", "latitude", "longitude", "distance_km", F.col("rank").cast("int").alias("rank"))


PARTNERS_NEAR_POINT_SQL = f"""
WITH c AS ({CATALOG_SQL}),
p AS (SELECT code, university, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY latitude, longitude, university NULLS FIRST) AS rn
        FROM c WHERE code IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL) WHERE rn = 1),
d AS (SELECT *, 2 * 6371.0088 * asin(sqrt(least(1.0,
          pow(sin(radians(50.5 - latitude) / 2), 2)
          + cos(radians(latitude)) * cos(radians(50.5)) * pow(sin(radians(14.25 - longitude) / 2), 2)))) AS distance_km
      FROM p)
SELECT code, university, latitude, longitude, distance_km,
       CAST(row_number() OVER (ORDER BY distance_km, code) AS INTEGER) AS rank
FROM d WHERE distance_km <= 500
"""


def substitute_partners(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each located partner, the ``k`` nearest others that take students of a department of its in a field of its.

    Departments and fields are those of all rows of a partner; its point is that of its southernmost located
    row, the westernmost of these. A partner without a substitute has no row.
    """
    point = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    partners = (catalog(spark, folder).filter("code is not null").groupBy("code").agg(
        F.array_distinct(F.flatten(F.collect_set("departments"))).alias("departments"),
        F.array_distinct(F.flatten(F.collect_set("field_codes"))).alias("fields"), F.min(point).alias("point"))
        .filter("point is not null"))
    offers = F.flatten(F.transform("departments", lambda d: F.transform("fields", lambda f: F.struct(d.alias("department"), f.alias("field")))))
    near = nearest_in_groups(partners.select(F.col("code").alias("id"), "point.*", offers.alias("groups")), k)
    fields = partners.select("code", "fields")
    return (near.select(F.col("id").alias("code"), F.col("rank").cast("int").alias("rank"), F.col("neighbour").alias("substitute"), "distance_km")
            .join(fields, "code").join(fields.select(F.col("code").alias("substitute"), F.col("fields").alias("theirs")), "substitute")
            .select("code", "rank", "substitute", "distance_km",
                    F.size(F.array_intersect("fields", "theirs")).cast("long").alias("shared_fields")))


SUBSTITUTE_PARTNERS_SQL = f"""
WITH p AS (SELECT code, list_distinct(flatten(list(departments))) AS d, list_distinct(flatten(list(field_codes))) AS f,
                  min({{'lat': latitude, 'lon': longitude}}) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS pt
           FROM ({CATALOG_SQL}) WHERE code IS NOT NULL GROUP BY code),
pairs AS (SELECT a.code, b.code AS substitute, len(list_intersect(a.f, b.f)) AS shared_fields,
                 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.pt.lat - a.pt.lat) / 2), 2)
                   + cos(radians(a.pt.lat)) * cos(radians(b.pt.lat)) * pow(sin(radians(b.pt.lon - a.pt.lon) / 2), 2)))) AS distance_km
          FROM p a JOIN p b ON a.code <> b.code AND list_has_any(a.d, b.d) AND list_has_any(a.f, b.f)
          WHERE a.pt IS NOT NULL AND b.pt IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY distance_km, substitute) AS rank FROM pairs)
SELECT code, CAST(rank AS INTEGER) AS rank, substitute, distance_km, CAST(shared_fields AS BIGINT) AS shared_fields
FROM ranked WHERE rank <= 3
"""


def marker_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Located catalog rows per one-degree cell, with partners and the mean point."""
    c = catalog(spark, folder).filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return c.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                     F.floor("longitude").cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("markers"), F.count_distinct("code").alias("partners"),
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))


MARKER_GRID_COUNTS_SQL = f"""
WITH c AS ({CATALOG_SQL})
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS markers, count(DISTINCT code) AS partners, avg(latitude) AS center_lat,
       avg(longitude) AS center_lon
FROM c WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2
"""


def catalog_partners(spark: SparkSession, folder: str) -> DataFrame:
    """One row per partner with its row count, field names and its values (rows normally agree)."""
    c = catalog(spark, folder).filter(F.col("code").isNotNull())
    one = F.min(F.struct("faculty", "departments", "university", "country", "url", "longitude", "latitude",
                         "field_codes"))
    g = c.groupBy("code").agg(F.count(F.lit(1)).alias("rows"),
                              F.array_sort(F.collect_set("field_name")).alias("field_names"), one.alias("_o"))
    return g.select("code", "rows", "field_names", "_o.faculty", "_o.departments", "_o.university", "_o.country",
                    "_o.url", "_o.longitude", "_o.latitude", "_o.field_codes")


def explode_departments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per department of the stored text, parsed the old way (only the first space goes)."""
    text = Tables(spark, folder).partner_catalog.select("code", "faculty", "field_name", "departments")
    return explode_department_text(text)


EXPLODE_DEPARTMENTS_SQL = """
SELECT code, faculty, field_name, unnest(CASE WHEN departments IS NULL THEN [NULL]
       ELSE string_split(regexp_replace(departments, '^([^ ]*) ', '\\1'), ',') END) AS department
FROM partner_catalog
"""


def export_catalog_sheet(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the stored catalog as one delimited sheet in its text layout; return the sheet's rows.

    The rows are read back through the catalog reader and shown in the text layout,
    so an empty department or field list shows as an empty string.
    """
    output = output or new_work_dir(spark, "catalog-sheet")
    export_sheet(catalog(spark, folder), output)
    return catalog_text(read_catalog_sheet(spark, output))


@dataclass
class MapTiles:
    """The written marker clusters, where they lie and how many markers are on no tile."""

    tiles: DataFrame
    path: str
    markers_off_the_map: int


def run_map_tiles(catalog: DataFrame, output: str | None = None) -> MapTiles:
    """Write the marker clusters of all zoom levels, in folders by zoom, so that a map view reads its own level only."""
    spark = catalog.sparkSession
    watch = Observation("tiles")
    shown = markers(catalog, None).observe(watch, F.count_if(~on_a_tile()).alias("off"))
    output = output or new_work_dir(spark, "tiles")
    tiles = tile_clusters(shown)
    tiles.write.partitionBy("zoom").parquet(output)
    return MapTiles(spark.read.schema(tiles.schema).parquet(output).select(*tiles.columns), output, int(watch.get["off"]))


def map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Marker clusters of the stored catalog for every zoom level of a web map."""
    return run_map_tiles(catalog(spark, folder)).tiles


MAP_TILES_SQL = f"""
WITH c AS ({CATALOG_SQL}),
m AS (SELECT code, latitude, longitude, radians(latitude) AS p FROM c
      WHERE latitude BETWEEN -85.0511 AND 85.0511 AND longitude >= -180 AND longitude < 180),
z AS (SELECT unnest(range(0, 19)) AS zoom)
SELECT zoom::INT AS zoom, floor(2 ** zoom * (longitude + 180) / 360)::INT AS x,
       floor(2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2)::INT AS y,
       count(*) AS markers, count(DISTINCT code) AS partners, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM m, z GROUP BY ALL
"""
