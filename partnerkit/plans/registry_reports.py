"""Reports over the institution registry and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from partnerkit.functions.text import ensure_scheme
from partnerkit.sources.tables import Tables


def duplicate_registry_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Registry codes entered more than once, with their names and number of websites."""
    t = Tables(spark, folder)
    g = t.institutions.groupBy("code").agg(
        F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_set("legal_name")).alias("legal_names"),
        F.count_distinct("website_url").alias("websites"))
    return g.filter(F.col("entries") >= 2)


DUPLICATE_REGISTRY_CODES_SQL = """
SELECT code, count(*) AS entries, coalesce(list_sort(list_distinct(list(legal_name))), []) AS legal_names,
       count(DISTINCT website_url) AS websites
FROM institutions GROUP BY code HAVING count(*) >= 2
"""


BEST_PLACES_SQL = """
bn AS (SELECT lower(trim(name)) AS k, arg_min(place_id, (priority, place_id)) AS place_id
       FROM places WHERE name IS NOT NULL GROUP BY 1),
ba AS (SELECT lower(trim(street)) AS s, lower(trim(city)) AS c, lower(trim(country_code)) AS cc,
              arg_min(place_id, (priority, place_id)) AS place_id
       FROM places WHERE street IS NOT NULL AND city IS NOT NULL AND country_code IS NOT NULL GROUP BY 1, 2, 3)
"""

LOCATED_SQL = f"""
WITH {BEST_PLACES_SQL},
i AS (SELECT *, row_number() OVER () AS rid FROM institutions),
m AS (SELECT i.*, bn.place_id AS name_place_id, ba.place_id AS address_place_id
      FROM i LEFT JOIN bn ON bn.k = lower(trim(i.legal_name))
             LEFT JOIN ba ON ba.s = lower(trim(i.street)) AND ba.c = lower(trim(i.city))
                         AND ba.cc = lower(trim(i.country_cd))),
located AS (SELECT m.*, coalesce(name_place_id, address_place_id) AS place_id,
                   CASE WHEN name_place_id IS NOT NULL THEN 'name'
                        WHEN address_place_id IS NOT NULL THEN 'address' END AS match_method
            FROM m)
"""

GEOCODE_RESOLUTION_REPORT_SQL = f"""
{LOCATED_SQL}
SELECT l.country_cd, count(*) AS entries,
       count(*) FILTER (WHERE match_method = 'name') AS by_name,
       count(*) FILTER (WHERE match_method = 'address') AS by_address,
       count(*) FILTER (WHERE match_method IS NULL) AS unresolved,
       count(*) FILTER (WHERE match_method IS NOT NULL AND (p.latitude < -90 OR p.latitude > 90
              OR p.longitude < -180 OR p.longitude > 180 OR (p.latitude = 0 AND p.longitude = 0))) AS out_of_range
FROM located l LEFT JOIN places p ON p.place_id = l.place_id
GROUP BY l.country_cd
"""


def registry_url_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Registry websites that the scheme rule turns into broken links."""
    t = Tables(spark, folder)
    r = t.institutions.filter(F.col("website_url").isNotNull()).withColumn("url", ensure_scheme("website_url"))
    u = F.col("url")
    has_sep = F.instr(u, "://") > 0
    after = F.when(has_sep, F.expr("substr(url, instr(url, '://') + 3)"))
    host = F.substring_index(after, "/", 1)
    no_scheme = ~(u.startswith("http://") | u.startswith("https://"))
    bad_host = host.isNull() | (host == "") | F.contains(host, F.lit(":"))
    problem = F.when(no_scheme, F.lit("no_scheme")).when(bad_host, F.lit("bad_host"))
    return (r.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("code", "website_url", "url", "problem"))


REGISTRY_URL_AUDIT_SQL = """
WITH r AS (SELECT code, website_url,
                  CASE WHEN starts_with(website_url, 'http') THEN website_url ELSE 'https://' || website_url END AS url
           FROM institutions WHERE website_url IS NOT NULL),
h AS (SELECT *, CASE WHEN strpos(url, '://') > 0
                     THEN split_part(substr(url, strpos(url, '://') + 3), '/', 1) END AS host FROM r)
SELECT code, website_url, url,
       CASE WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'no_scheme'
            ELSE 'bad_host' END AS problem
FROM h
WHERE NOT (starts_with(url, 'http://') OR starts_with(url, 'https://'))
   OR host IS NULL OR host = '' OR contains(host, ':')
"""


GEOCODE_CONFLICTS_SQL = f"""
{LOCATED_SQL}
SELECT * FROM (
  SELECT l.code, l.name_place_id, l.address_place_id,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin(radians(a.latitude - n.latitude) / 2), 2)
           + cos(radians(n.latitude)) * cos(radians(a.latitude))
             * pow(sin(radians(a.longitude - n.longitude) / 2), 2)))) AS distance_km
  FROM located l JOIN places n ON n.place_id = l.name_place_id JOIN places a ON a.place_id = l.address_place_id)
WHERE distance_km > 1
"""


def registry_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Registry names shared by two or more codes once normalised, which geocode to one point.

    The name geocoder matches trimmed, lower-cased names, so such codes get the same
    place even when they are different institutions.
    """
    t = Tables(spark, folder)
    named = t.institutions.filter(F.col("legal_name").isNotNull() & F.col("code").isNotNull())
    g = named.groupBy(F.lower(F.trim("legal_name")).alias("name_key")).agg(
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.array_sort(F.collect_set("legal_name")).alias("legal_names"))
    return g.filter(F.size("codes") >= 2)


REGISTRY_NAME_COLLISIONS_SQL = """
SELECT lower(trim(legal_name)) AS name_key, list_sort(list_distinct(list(code))) AS codes,
       list_sort(list_distinct(list(legal_name))) AS legal_names
FROM institutions WHERE legal_name IS NOT NULL AND code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT code) >= 2
"""
